SELECT biblionumber, list_sort(list(DISTINCT homebranch)) AS branches FROM {{holding_items}} GROUP BY ALL
