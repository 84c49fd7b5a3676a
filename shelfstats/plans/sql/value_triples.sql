-- The managed triples for a table publications(subject, items_total, branches, availability).
SELECT subject, 'hasNumItems' AS predicate, items_total::VARCHAR AS object, 'integer' AS object_type
FROM publications
WHERE items_total IS NOT NULL
UNION SELECT subject, 'hasHomeBranch', unnest(branches), 'string' FROM publications
UNION SELECT subject, 'hasAvailableBranch', unnest(availability), 'string' FROM publications
