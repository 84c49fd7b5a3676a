WITH updates AS (SELECT biblionumber, '' AS insert_clause FROM {{deleted_keys}})
SELECT * FROM {{update_statements}}
