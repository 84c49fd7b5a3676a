SELECT * FROM {{title_summary}}
