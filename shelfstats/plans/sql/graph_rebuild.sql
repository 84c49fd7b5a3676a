FROM {{graph_clear}} UNION FROM {{record_triples}}
