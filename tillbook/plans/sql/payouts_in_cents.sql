WITH accrued AS (
    SELECT user_id, date, sum(exact_balance * 0.1) OVER (PARTITION BY user_id ORDER BY date) AS cents
    FROM payouts
    WHERE isfinite(balance)
)
SELECT user_id, date,
    CAST(floor(cents) - lag(floor(cents), 1, 0) OVER (PARTITION BY user_id ORDER BY date) AS BIGINT)
        AS paid_cents,
    CAST(cents - floor(cents) AS DOUBLE) AS carried_cents
FROM accrued
