FROM triples EXCEPT FROM {{managed_triples}}
