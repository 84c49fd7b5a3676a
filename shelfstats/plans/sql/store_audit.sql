WITH lists AS (SELECT *, unnest([branches, availability]) AS codes FROM {{write_snapshot}})
SELECT biblionumber, 'no_copies' AS violation FROM lists WHERE items_total < 1
UNION SELECT biblionumber, 'month_above_half_year' FROM lists WHERE checkouts_1m > checkouts_6m
UNION SELECT biblionumber, 'unsorted_list' FROM lists
    WHERE list_bool_or([codes[n] > codes[n + 1] FOR n IN range(1, len(codes))])
UNION SELECT biblionumber, 'repeated_code' FROM lists WHERE list_unique(codes) < len(codes)
UNION SELECT biblionumber, 'list_too_long' FROM lists WHERE len(codes) > items_total
