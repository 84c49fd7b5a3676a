SELECT * FROM copies ANTI JOIN reserves USING (itemnumber)
