WITH earlier AS {{write_snapshot}}, later AS {{title_summary}}
SELECT * FROM {{record_differences}}
