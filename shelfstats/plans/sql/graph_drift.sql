WITH wanted AS {{record_triples}}, present AS {{managed_triples}}
SELECT *, 'add' AS patch_action FROM (FROM wanted EXCEPT FROM present)
UNION ALL
SELECT *, 'remove' FROM (FROM present EXCEPT FROM wanted)
