SELECT biblionumber, count(*) AS available_copies, list_sort(list(DISTINCT homebranch)) AS availability
FROM {{copy_status}}
WHERE available
GROUP BY ALL
