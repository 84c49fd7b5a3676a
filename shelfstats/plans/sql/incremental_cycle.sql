WITH cycle AS (SELECT TIMESTAMPTZ '2017-04-03 12:00:00+00' AS as_of), changed_copies AS {{copies_at_cycle}}
SELECT * FROM (WITH copies AS (FROM changed_copies) SELECT * FROM {{summary_at_cycle}})
