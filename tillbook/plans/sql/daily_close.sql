SELECT *
FROM (
    SELECT user_id, event_date AS date, amount AS interest_amount FROM both_feeds
    UNION ALL
    SELECT user_id, date, balance * coalesce(rate, 0.001)
    FROM versioned_history LEFT JOIN rates USING (date)
    WHERE version = 2 AND pays
)
WHERE date BETWEEN DATE '2025-06-01' AND DATE '2025-06-03'
