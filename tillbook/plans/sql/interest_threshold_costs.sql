SELECT threshold, count(user_id) AS payout_rows, count(DISTINCT user_id) AS user_count,
    coalesce(sum(balance * daily_rate), 0) AS interest_total
FROM (SELECT unnest([0, 50, 100, 250, 500, 1000]) AS threshold)
LEFT JOIN history ON balance > threshold AND prev_movement IS NOT TRUE
GROUP BY threshold
