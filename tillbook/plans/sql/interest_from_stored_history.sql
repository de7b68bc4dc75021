WITH flagged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM feed WHERE outflow AND feed.user_id = h.user_id AND event_date = h.date
    ) AS moved
    FROM stored_history h
)
SELECT user_id, date, balance, balance * coalesce(rate, 0.001) AS interest_amount
FROM flagged LEFT JOIN rates USING (date)
QUALIFY (balance > 100 OR isnan(balance))
    AND NOT coalesce(lag(moved) OVER (PARTITION BY user_id ORDER BY date), false)
