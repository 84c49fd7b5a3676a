WITH RECURSIVE edges AS (SELECT subject, object FROM triples WHERE predicate = 'belongsTo' AND object_type = 'iri'),
members AS (
    SELECT object AS node, object AS subject FROM edges
    UNION
    SELECT node, edges.subject FROM members JOIN edges ON members.subject = edges.object
),
titles AS (
    SELECT DISTINCT node, biblionumber, items_total, checkouts_6m, availability
    FROM members JOIN {{stored_matches}} USING (subject)
)
SELECT node, n_members,
       count(biblionumber) AS n_titles,
       coalesce(sum(items_total), 0)::BIGINT AS items_total,
       coalesce(sum(checkouts_6m), 0)::BIGINT AS checkouts_6m,
       list_sort(list_distinct(flatten(list(coalesce(availability, []))))) AS availability
FROM (SELECT node, count(*) AS n_members FROM members GROUP BY node) LEFT JOIN titles USING (node)
GROUP BY node, n_members
