SELECT user_id, date, balance, daily_rate, used_default, interest_amount FROM payouts
