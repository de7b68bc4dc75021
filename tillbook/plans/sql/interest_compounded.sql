WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date) AS step FROM history
),
replay AS (
    SELECT DISTINCT user_id, CAST(0 AS BIGINT) AS step, CAST(NULL AS DATE) AS date,
        CAST(0 AS DOUBLE) AS balance, false AS paid, CAST(0 AS DOUBLE) AS interest_amount,
        CAST(0 AS DOUBLE) AS interest_to_date
    FROM history
    UNION ALL
    SELECT d.user_id, d.step, d.date, d.balance + r.interest_to_date AS credited,
        round(credited, 8) > 100 AND d.prev_movement IS NOT TRUE AS earns,
        if(earns, credited * d.daily_rate, 0) AS earned, r.interest_to_date + earned
    FROM replay r JOIN numbered d ON d.user_id = r.user_id AND d.step = r.step + 1
)
SELECT user_id, date, balance, interest_amount, interest_to_date FROM replay WHERE paid
