SELECT user_id, date, CAST(exact_change AS DOUBLE) + special_change AS daily_change FROM history
