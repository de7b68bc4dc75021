SELECT CAST(time_read AS DATE) AS event_date, count(*) AS row_count
FROM faults
WHERE event_time IS NOT NULL
GROUP BY ALL
