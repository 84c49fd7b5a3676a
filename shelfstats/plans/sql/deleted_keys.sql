SELECT biblionumber FROM stored_records ANTI JOIN copies USING (biblionumber)
