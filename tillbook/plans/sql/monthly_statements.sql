WITH closings AS (
    SELECT user_id, CAST(date_trunc('month', date) AS DATE) AS month,
        arg_max(balance, date) AS closing_balance
    FROM every_day
    GROUP BY ALL
),
flows AS (
    SELECT user_id, CAST(date_trunc('month', event_date) AS DATE) AS month,
        sum(amount) FILTER (amount > 0) AS money_in, sum(amount) FILTER (amount < 0) AS money_out
    FROM feed
    GROUP BY ALL
),
earned AS (
    SELECT user_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(interest_amount) AS interest
    FROM payouts
    GROUP BY ALL
)
SELECT user_id, month,
    lag(closing_balance, 1, 0) OVER (PARTITION BY user_id ORDER BY month) AS opening_balance,
    coalesce(money_in, 0) AS money_in, coalesce(money_out, 0) AS money_out, closing_balance,
    coalesce(interest, 0) AS interest_total
FROM closings LEFT JOIN flows USING (user_id, month) LEFT JOIN earned USING (user_id, month)
