SELECT * FROM copies SEMI JOIN {{live_titles}} USING (biblionumber)
