WITH RECURSIVE links AS (FROM {{record_links}} WHERE record_id <> ''),
bridges AS (SELECT DISTINCT a.record_id AS one, b.record_id AS other FROM links AS a JOIN links AS b USING (subject)),
reach AS (FROM bridges UNION SELECT reach.one, bridges.other FROM reach JOIN bridges ON reach.other = bridges.one),
labelled AS (
    FROM links JOIN (SELECT one AS record_id, min(other) AS component FROM reach GROUP BY one) USING (record_id)
),
components AS (
    SELECT component, min(subject) AS group_id,
           count(DISTINCT subject) AS n_publications, count(DISTINCT record_id) AS n_record_ids
    FROM labelled
    GROUP BY component
)
SELECT DISTINCT subject, group_id, n_publications, n_record_ids FROM labelled JOIN components USING (component)
