WITH texts AS (
    SELECT subject,
           list_sort(list(DISTINCT object) FILTER (predicate = 'title')) AS titles,
           list_sort(list(DISTINCT object) FILTER (predicate = 'summary')) AS summaries
    FROM triples
    GROUP BY subject
)
SELECT subject, biblionumber, coalesce(titles, []) AS titles, coalesce(summaries, []) AS summaries,
       items_total, checkouts_1m, checkouts_6m, branches, availability, len(availability) > 0 AS is_available
FROM {{publication_records}} LEFT JOIN texts USING (subject)
