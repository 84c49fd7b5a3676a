-- The graph after the subjects in a table named publications have received their values.
FROM {{graph_clear}}
UNION FROM {{managed_triples}} ANTI JOIN publications USING (subject)
UNION FROM {{value_triples}}
