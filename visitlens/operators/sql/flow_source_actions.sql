SELECT * FROM raw_acts WHERE page_id IN (1, 2, 3, 4, 5, 6)
