SELECT * EXCLUDE (line_id, valid), line_id
FROM {{import_records_json}}
WHERE valid
QUALIFY row_number() OVER (PARTITION BY biblionumber ORDER BY updated DESC NULLS LAST, line_id DESC) = 1
