WITH source_days AS (
    SELECT source_system, unnest((SELECT list(date) FROM calendar)) AS date
    FROM (SELECT DISTINCT source_system FROM feed WHERE source_system IS NOT NULL)
),
volumes AS (
    SELECT s.source_system, date, count(event_date) AS row_count,
        avg(count(event_date)) OVER (
            PARTITION BY s.source_system ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
        ) AS baseline
    FROM source_days s LEFT JOIN feed ON feed.source_system = s.source_system AND event_date = date
    GROUP BY s.source_system, date
)
SELECT *,
    CASE WHEN row_count < baseline / 2 THEN 'low' WHEN row_count > baseline * 2 THEN 'high' END AS alert
FROM volumes
WHERE alert IS NOT NULL AND date >= (SELECT min(date) + 7 FROM calendar)
