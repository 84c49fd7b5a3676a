SELECT biblionumber, checkouts_6m FROM {{checkout_counts}}
