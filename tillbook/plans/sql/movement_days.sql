SELECT user_id, event_date AS date, count(*) AS movements FROM feed WHERE outflow GROUP BY ALL
