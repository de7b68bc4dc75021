SELECT *
FROM (
    SELECT user_id, max(date) AS last_active,
        CAST((SELECT max(date) FROM calendar) - max(date) AS INTEGER) AS idle_days,
        arg_max(balance, date) AS balance
    FROM history
    GROUP BY user_id
)
WHERE idle_days >= 30 AND balance > 100
