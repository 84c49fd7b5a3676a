SELECT * FROM {{loan_rows}} WHERE issuedate > TIMESTAMPTZ '2016-09-30 12:00:00+00'
