WITH retracted AS {{retracted_subjects}},
changed AS (
    SELECT subject, items_total, branches, availability
    FROM {{record_links}} JOIN {{changed_records}} ON record_id = biblionumber::VARCHAR
    QUALIFY biblionumber = max(biblionumber) OVER (PARTITION BY subject)
),
publications AS (FROM changed ANTI JOIN retracted USING (subject) UNION ALL BY NAME FROM retracted)
SELECT * FROM {{updated_graph}}
