WITH documents AS (
    SELECT line_id, CASE WHEN json_valid(json_text) THEN json_text END AS doc FROM record_lines
),
fields AS (
    SELECT line_id, doc,
           regexp_extract(
               doc ->> '$.Updated',
               '^(\d{4}-\d\d-\d\d)[Tt]((?:[01]\d|2[0-3]):\d\d:\d\d)(\.\d+)?([Zz]|[+-](?:[01]\d|2[0-3]):[0-5]\d)$',
               ['day', 'time', 'fraction', 'zone']
           ) AS t,
           try_cast(t['day'] || ' ' || t['time'] || left(t['fraction'], 7) || upper(t['zone']) AS TIMESTAMPTZ)
               AS instant
    FROM documents
),
good AS (
    SELECT line_id,
           try_cast(doc ->> '$.Biblionumber' AS BIGINT) AS biblionumber,
           instant AS updated,
           coalesce(try_cast(doc ->> '$.ItemsTotal' AS BIGINT), 0) AS items_total,
           coalesce(try_cast(doc ->> '$.Checkouts1m' AS BIGINT), 0) AS checkouts_1m,
           coalesce(try_cast(doc ->> '$.Checkouts6m' AS BIGINT), 0) AS checkouts_6m,
           doc ->> '$.Branches[*]' AS branches,
           doc ->> '$.Availability[*]' AS availability
    FROM fields
    WHERE json_type(doc, '$.Biblionumber') IN ('BIGINT', 'UBIGINT')
      AND biblionumber BETWEEN 0 AND 4294967295
      AND ((doc ->> '$.Updated') IS NULL OR instant IS NOT NULL)
      AND list_bool_and([
          (doc ->> path) IS NULL
          OR (json_type(doc, path) IN ('BIGINT', 'UBIGINT') AND try_cast(doc ->> path AS BIGINT) IS NOT NULL)
          FOR path IN ['$.ItemsTotal', '$.Checkouts1m', '$.Checkouts6m']
      ])
      AND list_bool_and([
          (doc ->> path) IS NULL
          OR (json_type(doc, path) = 'ARRAY' AND list_has_all(['VARCHAR'], [
              json_type(doc, path || '[' || n || ']') FOR n IN range(json_array_length(doc, path)::BIGINT)
          ]))
          FOR path IN ['$.Branches', '$.Availability']
      ])
)
SELECT line_id, biblionumber IS NOT NULL AS valid, good.* EXCLUDE (line_id)
FROM record_lines LEFT JOIN good USING (line_id)
