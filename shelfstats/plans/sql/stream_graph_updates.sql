WITH publications AS (
    SELECT subject,
           CASE WHEN request_kind = 'notify' THEN num_items END AS items_total,
           [code FOR code IN string_split(home_branches, ',') IF code <> '' AND request_kind = 'notify'] AS branches,
           [code FOR code IN string_split(available_branches, ',') IF code <> '' AND request_kind = 'notify']
               AS availability
    FROM {{record_links}} JOIN {{delivery_attempts}} ON record_id = biblionumber::VARCHAR
    WHERE ok
    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY sent_at DESC, attempt_id DESC) = 1
)
SELECT * FROM {{updated_graph}}
