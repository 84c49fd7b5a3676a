SELECT * FROM {{refresh_cycle}}
