WITH starts AS (
    SELECT user_id, event_time AS period_start
    FROM (SELECT DISTINCT user_id, event_time FROM feed WHERE outflow)
    QUALIFY coalesce(
        event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 24 HOUR,
        true)
)
SELECT feed.user_id, period_start, max(event_time) + INTERVAL 24 HOUR AS period_end,
    count(*) AS outflow_rows, CAST(sum(exact) AS DOUBLE) + sum(special) AS net_amount
FROM feed ASOF JOIN starts ON feed.user_id = starts.user_id AND event_time >= period_start
WHERE outflow
GROUP BY feed.user_id, period_start
