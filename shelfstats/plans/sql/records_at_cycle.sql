WITH earlier AS {{write_snapshot}}, later AS {{summary_at_cycle}}
SELECT biblionumber,
       CASE WHEN change_type = 'unchanged' THEN updated ELSE (SELECT as_of FROM cycle) END AS updated,
       later.* EXCLUDE (biblionumber), change_type
FROM later JOIN {{record_differences}} USING (biblionumber) LEFT JOIN earlier USING (biblionumber)
