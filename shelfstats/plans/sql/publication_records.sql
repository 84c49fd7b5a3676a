SELECT * FROM {{stored_matches}} QUALIFY biblionumber = max(biblionumber) OVER (PARTITION BY subject)
