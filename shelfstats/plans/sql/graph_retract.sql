FROM {{graph_clear}}
UNION FROM {{managed_triples}} ANTI JOIN {{retracted_subjects}} USING (subject)
