SELECT * EXCLUDE (kind) FROM acts
