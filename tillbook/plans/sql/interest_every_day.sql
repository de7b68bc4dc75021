SELECT user_id, date, balance, balance * coalesce(rate, 0.001) AS interest_amount
FROM every_day d LEFT JOIN rates USING (date)
WHERE balance > 100 AND NOT EXISTS (
    SELECT 1 FROM feed WHERE outflow AND feed.user_id = d.user_id AND event_date = d.date - 1
)
