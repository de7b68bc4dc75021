WITH bills AS (
    SELECT date, count(*) AS active_users, count(*) FILTER (pays) AS paid_users,
        coalesce(sum(balance) FILTER (pays), 0) AS paid_balance, daily_rate
    FROM history
    GROUP BY ALL
)
SELECT *, paid_balance * daily_rate AS interest_total,
    sum(paid_balance * daily_rate) OVER (PARTITION BY date_trunc('month', date) ORDER BY date)
        AS month_to_date
FROM bills
