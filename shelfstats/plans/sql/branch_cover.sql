WITH RECURSIVE picks AS (
    SELECT []::VARCHAR[] AS chosen, 0::BIGINT AS new_titles
    UNION ALL (
        SELECT list_append(chosen, branch), count(*)
        FROM (
            SELECT chosen, unnest(list_distinct(availability)) AS branch
            FROM picks JOIN stored_records ON NOT list_has_any(availability, chosen)
        )
        GROUP BY chosen, branch
        ORDER BY count(*) DESC, branch
        LIMIT 1
    )
)
SELECT len(chosen)::INT AS round_no, chosen[-1] AS branch, new_titles,
       (sum(new_titles) OVER (ORDER BY len(chosen)))::BIGINT AS covered_titles
FROM picks
WHERE len(chosen) > 0
