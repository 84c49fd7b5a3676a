SELECT homebranch AS branch,
       count(*) AS n_copies,
       count(*) FILTER (held) AS held_copies,
       count(*) FILTER (available) AS available_copies,
       count(DISTINCT biblionumber) FILTER (held) AS titles_held,
       count(DISTINCT biblionumber) FILTER (available) AS titles_available,
       count(DISTINCT biblionumber) FILTER (held AND len(branches) = 1) AS sole_titles
FROM {{copy_status}} LEFT JOIN {{home_branches}} USING (biblionumber)
WHERE homebranch IS NOT NULL
GROUP BY ALL
