SELECT subject, records.*
FROM {{record_links}} JOIN {{write_snapshot}} AS records ON record_id = biblionumber::VARCHAR
