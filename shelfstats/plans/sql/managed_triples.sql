SELECT DISTINCT * FROM triples WHERE predicate IN ('hasNumItems', 'hasHomeBranch', 'hasAvailableBranch')
