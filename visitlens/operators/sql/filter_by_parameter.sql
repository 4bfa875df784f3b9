SELECT * FROM raw_acts WHERE search_keyword IS NOT NULL AND search_keyword = 'laptop'
