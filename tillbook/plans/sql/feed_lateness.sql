SELECT source_system, CAST(latest - event_date AS INTEGER) AS days_late, count(*) AS row_count,
    count(DISTINCT user_id) AS user_count
FROM (
    SELECT *, max(event_date) OVER (ORDER BY cdc_sequence_num) AS latest
    FROM feed
    WHERE cdc_sequence_num IS NOT NULL
)
GROUP BY ALL
