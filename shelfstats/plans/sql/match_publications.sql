SELECT subject, biblionumber, predicate, object, object_type
FROM {{stored_matches}} LEFT JOIN {{managed_triples}} USING (subject)
