WITH routed AS (
    SELECT DISTINCT request_id, string_split(url_path, '/') AS pieces FROM lookup_requests
),
parsed AS (
    SELECT request_id,
           CASE WHEN pieces[2] = 'record' THEN pieces[3] END AS id_text,
           CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN try_cast(id_text AS BIGINT) END AS biblionumber
    FROM routed
)
SELECT request_id,
       CASE WHEN id_text IS NULL THEN 'no_route'
            WHEN biblionumber IS NULL THEN 'invalid'
            WHEN items_total IS NULL THEN 'not_found'
            ELSE 'found' END AS status,
       CASE status WHEN 'found' THEN 200 WHEN 'invalid' THEN 400 ELSE 404 END AS http_status,
       biblionumber, updated, items_total, checkouts_1m, checkouts_6m, branches, availability
FROM parsed LEFT JOIN {{write_snapshot}} USING (biblionumber)
