SELECT user_id, CAST(sum(exact) AS DOUBLE) + sum(special) AS balance, count(*) AS row_count,
    max(event_time) AS last_event_time,
    max(event_time) FILTER (outflow) + INTERVAL 24 HOUR AS unmoved_from
FROM feed
GROUP BY user_id
