SELECT *
FROM (FROM {{stream_record_import}} UNION ALL BY NAME FROM {{write_snapshot}})
QUALIFY row_number() OVER (PARTITION BY biblionumber ORDER BY updated DESC NULLS LAST, line_id DESC NULLS FIRST) = 1
