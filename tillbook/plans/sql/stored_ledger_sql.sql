SELECT user_id, date, interest_amount, balance,
    balance > 100 AND NOT EXISTS (
        SELECT 1
        FROM history tomorrow
        WHERE tomorrow.user_id = today.user_id AND tomorrow.date = today.date + 1
            AND tomorrow.balance <> today.balance
    ) AS is_stable
FROM default_transactions JOIN history today USING (user_id, date)
WHERE interest_amount > 100
