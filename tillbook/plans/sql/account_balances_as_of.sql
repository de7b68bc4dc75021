SELECT user_id, account_id, CAST(sum(exact) AS DOUBLE) + sum(special) AS account_balance,
    count(*) AS row_count, max(event_time) AS last_event_time,
    CAST(sum(sum(exact)) OVER wallet AS DOUBLE) + sum(sum(special)) OVER wallet AS wallet_balance
FROM feed
WHERE event_time <= TIMESTAMP '2025-05-01 10:00:00'
GROUP BY user_id, account_id
WINDOW wallet AS (PARTITION BY user_id)
