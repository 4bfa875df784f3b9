SELECT * FROM raw_acts
