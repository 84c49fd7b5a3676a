WITH matches AS (SELECT subject, biblionumber, biblionumber::VARCHAR AS record_id FROM {{stored_matches}})
SELECT 'no_publication' AS finding, NULL AS subject, biblionumber::VARCHAR AS record_id
FROM stored_records ANTI JOIN matches USING (biblionumber)
UNION
SELECT 'dangling_link', subject, object
FROM triples
WHERE predicate = 'recordId' AND (object_type <> 'string' OR object NOT IN (SELECT record_id FROM matches))
UNION
SELECT 'shared_title', subject, record_id FROM matches QUALIFY count(*) OVER (PARTITION BY record_id) > 1
UNION
SELECT 'several_titles', subject, record_id FROM matches QUALIFY count(*) OVER (PARTITION BY subject) > 1
UNION
SELECT 'orphan_values', subject, NULL FROM {{managed_triples}} ANTI JOIN matches USING (subject)
