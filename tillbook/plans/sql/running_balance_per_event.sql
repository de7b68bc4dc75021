SELECT * EXCLUDE (event_date) FROM instants
