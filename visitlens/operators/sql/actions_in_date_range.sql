SELECT * FROM raw_acts WHERE date BETWEEN DATE '2025-06-03' AND DATE '2025-06-26'
