WITH cycle AS (SELECT TIMESTAMPTZ '2017-03-31 12:00:00+00' AS as_of)
SELECT * FROM {{checkouts_at_cycle}}
