SELECT today.pays AS by_previous_row,
    yesterday.has_movement IS NOT TRUE AS by_calendar_day,
    coalesce(tomorrow.balance = today.balance, true) AS by_next_day,
    count(*) AS user_days, count(DISTINCT today.user_id) AS user_count,
    sum(today.balance) * 0.001 AS interest_total
FROM history today
LEFT JOIN history yesterday ON yesterday.user_id = today.user_id AND yesterday.date = today.date - 1
LEFT JOIN history tomorrow ON tomorrow.user_id = today.user_id AND tomorrow.date = today.date + 1
WHERE today.balance > 100
GROUP BY ALL
