WITH last_changes AS (
    SELECT *
    FROM copy_changes
    WHERE changed_at <= (SELECT as_of FROM cycle)
    QUALIFY row_number() OVER (PARTITION BY itemnumber ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM copies ANTI JOIN last_changes USING (itemnumber)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, change_kind) FROM last_changes WHERE change_kind <> 'delete'
