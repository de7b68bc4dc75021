SELECT user_id, date, balance FROM history
