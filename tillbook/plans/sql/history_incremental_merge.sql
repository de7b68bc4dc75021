SELECT user_id, date, balance FROM versioned_history WHERE version = 2
