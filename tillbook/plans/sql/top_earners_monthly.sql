WITH earned AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, user_id,
        sum(interest_amount) AS interest_total, count(*) AS paid_days
    FROM payouts
    GROUP BY ALL
)
SELECT month,
    CAST(row_number() OVER (PARTITION BY month ORDER BY round(interest_total, 10) DESC, user_id)
        AS INTEGER) AS place,
    user_id, interest_total, paid_days
FROM earned
QUALIFY place <= 10
