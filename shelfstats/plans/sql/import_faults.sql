WITH quarantine AS (
    SELECT line_id, CASE WHEN json_valid(json_text) THEN json_text END AS doc
    FROM record_lines JOIN {{import_records_json}} USING (line_id)
    WHERE NOT valid
),
-- Each field is judged in a document of its own, beside a sound id.
alone AS (
    SELECT {'line': line_id, 'place': place, 'name': name} AS line_id,
           CASE place WHEN 1 THEN '{' ELSE '{"Biblionumber":0,' END
               || '"' || name || '":' || coalesce((doc -> name)::VARCHAR, 'null') || '}' AS json_text
    FROM quarantine,
         unnest(['Biblionumber', 'Updated', 'ItemsTotal', 'Checkouts1m', 'Checkouts6m', 'Branches', 'Availability'])
             WITH ORDINALITY AS names(name, place)
    WHERE json_type(doc) = 'OBJECT'
),
wrong AS (
    WITH record_lines AS (FROM alone)
    SELECT line_id['line'] AS line, list(line_id['name'] ORDER BY line_id['place']) AS faults
    FROM {{import_records_json}}
    WHERE NOT valid
    GROUP BY ALL
)
SELECT line_id, coalesce(faults, ['document']) AS faults FROM quarantine LEFT JOIN wrong ON line = line_id
