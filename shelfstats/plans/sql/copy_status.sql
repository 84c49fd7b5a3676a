WITH judged AS (
    SELECT itemnumber, biblionumber, homebranch,
           itemnumber IN (SELECT itemnumber FROM {{holding_items}}) AS held,
           list_filter([
               CASE WHEN onloan IS NOT NULL THEN 'on_loan' END,
               CASE WHEN (homebranch = holdingbranch) IS NOT TRUE THEN 'away' END,
               CASE WHEN notforloan IS DISTINCT FROM 0 THEN 'not_for_loan' END,
               CASE WHEN itemlost IS DISTINCT FROM 0 THEN 'lost' END,
               CASE WHEN deleted_on IS NOT NULL THEN 'deleted' END,
               CASE WHEN biblionumber NOT IN {{live_titles}} THEN 'title_not_live' END,
               CASE WHEN itemnumber IN (SELECT itemnumber FROM reserves) THEN 'reserved' END,
               CASE WHEN itemnumber IN (SELECT itemnumber FROM {{open_transfers}}) THEN 'in_transit' END
           ], lambda blocker: blocker IS NOT NULL) AS blockers
    FROM copies
)
SELECT itemnumber, biblionumber, homebranch, held, len(blockers) = 0 AS available, blockers
FROM judged
