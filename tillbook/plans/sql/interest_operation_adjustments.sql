WITH applied_days AS (
    SELECT user_id, date,
        CAST(sum(exact_change) OVER user_days AS DOUBLE)
            + sum(special_change) OVER user_days AS applied_balance,
        coalesce(lag(moved) OVER user_days, false) AS moved_before
    FROM (
        SELECT user_id, event_date AS date, sum(exact) AS exact_change,
            sum(special) AS special_change, bool_or(outflow) AS moved
        FROM standing
        GROUP BY ALL
    )
    WINDOW user_days AS (PARTITION BY user_id ORDER BY date)
)
SELECT user_id, date,
    if(pays, balance * daily_rate, 0) AS paid,
    if(applied_balance > 100 AND NOT moved_before, applied_balance * daily_rate, 0) AS due,
    due - paid AS adjustment
FROM history LEFT JOIN applied_days USING (user_id, date)
WHERE paid <> due
