SELECT DISTINCT subject FROM {{stored_matches}} SEMI JOIN {{deleted_keys}} USING (biblionumber)
