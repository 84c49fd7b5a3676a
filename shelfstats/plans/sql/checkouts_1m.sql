SELECT biblionumber, checkouts_1m FROM {{checkout_counts}} WHERE checkouts_1m > 0
