SELECT row_number() OVER (ORDER BY date, user_id) AS position, user_id, date, balance FROM history
