SELECT *, TIMESTAMPTZ '2017-03-24 12:00:00+00' AS cycle_time FROM {{write_snapshot}}
