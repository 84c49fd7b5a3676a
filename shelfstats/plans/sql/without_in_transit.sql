SELECT * FROM copies ANTI JOIN {{open_transfers}} USING (itemnumber)
