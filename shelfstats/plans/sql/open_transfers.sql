SELECT * FROM branchtransfers WHERE datearrived IS NULL
