WITH publications AS {{publication_records}}
SELECT * FROM {{updated_graph}}
