SELECT DISTINCT subject, object AS record_id FROM triples WHERE predicate = 'recordId' AND object_type = 'string'
