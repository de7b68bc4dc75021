SELECT user_id, date, balance, balance * daily_rate AS interest_amount
FROM history h
WHERE balance > 100 AND NOT EXISTS (
    SELECT 1 FROM feed WHERE outflow AND feed.user_id = h.user_id AND event_date = h.date - 1
)
