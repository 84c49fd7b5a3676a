SELECT itemnumber, issue_id, issuedate, is_current, returndate, biblionumber
FROM {{loan_rows}} JOIN copies USING (itemnumber)
