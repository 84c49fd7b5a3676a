SELECT biblionumber, count(*) AS items_total FROM copies GROUP BY ALL
