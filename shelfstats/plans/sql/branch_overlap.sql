WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY branch) AS titles
    FROM (SELECT DISTINCT biblionumber, unnest(branches) AS branch FROM stored_records)
)
SELECT a.branch AS branch_a, b.branch AS branch_b, a.titles AS titles_a, b.titles AS titles_b,
       count(*) AS shared_titles, count(*) / (a.titles + b.titles - count(*)) AS jaccard
FROM held AS a JOIN held AS b USING (biblionumber)
WHERE a.branch < b.branch
GROUP BY a.branch, b.branch, a.titles, b.titles
