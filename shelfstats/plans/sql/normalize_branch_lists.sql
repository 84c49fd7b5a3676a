SELECT DISTINCT attempt_id,
       coalesce(list_sort(string_split(home_branches, ',')), []) AS branches,
       coalesce(list_sort(string_split(available_branches, ',')), []) AS availability
FROM delivery_log
