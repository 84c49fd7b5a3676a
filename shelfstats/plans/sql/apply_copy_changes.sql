WITH cycle AS (SELECT TIMESTAMPTZ 'infinity' AS as_of)
SELECT * FROM {{copies_at_cycle}}
