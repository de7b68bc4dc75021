WITH levels AS (
    SELECT user_id, date, lag(balance, 1, 0) OVER (PARTITION BY user_id ORDER BY date) AS level
    FROM every_day
    UNION ALL
    SELECT user_id, event_date, balance_after FROM instants
)
SELECT user_id, date, held_balance, held_balance * coalesce(rate, 0.001) AS interest_amount
FROM (SELECT user_id, date, min(level) AS held_balance FROM levels GROUP BY ALL)
LEFT JOIN rates USING (date)
WHERE held_balance > 100
