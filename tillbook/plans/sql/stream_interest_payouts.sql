SELECT user_id, date, interest_amount FROM payouts
