SELECT biblionumber,
       json_object(
           'Biblionumber', biblionumber,
           'Updated', strftime(timezone('UTC', updated), '%Y-%m-%dT%H:%M:%S.%fZ'),
           'ItemsTotal', items_total,
           'Checkouts1m', checkouts_1m,
           'Checkouts6m', checkouts_6m,
           'Branches', nullif(branches, []),
           'Availability', nullif(availability, [])
       )::VARCHAR AS json_text
FROM stored_records
