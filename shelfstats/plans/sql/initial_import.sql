WITH records AS {{title_summary}},
requests AS (
    SELECT 1 AS turn, 'delete' AS phase, 1::BIGINT AS n_titles,
           biblionumber AS first_id, biblionumber AS last_id, statement AS body
    FROM {{render_graph_deletes}}
    UNION ALL
    SELECT 2, 'clear', 0, NULL, NULL,
           'DELETE WHERE { ?p <http://catalog.example/ontology#hasNumItems> ?n }; '
           || 'DELETE WHERE { ?p <http://catalog.example/ontology#hasHomeBranch> ?b }; '
           || 'DELETE WHERE { ?p <http://catalog.example/ontology#hasAvailableBranch> ?b };'
    UNION ALL
    SELECT 3, 'load', n_titles, first_id, last_id, body FROM {{statement_batches}}
)
SELECT row_number() OVER (ORDER BY turn, first_id) AS request_no, * EXCLUDE (turn)
FROM requests
