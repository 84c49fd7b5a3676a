SELECT 'created' AS stage, NULL::TIMESTAMPTZ AS last_updated, 0::BIGINT AS num_records
UNION ALL
SELECT 'written', TIMESTAMPTZ '2017-03-24 12:15:00+00', count(*) FROM stored_records
