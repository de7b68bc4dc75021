WITH lots AS (
    SELECT user_id, event_date AS deposit_date, sum(exact) AS size,
        sum(sum(exact)) OVER (PARTITION BY user_id ORDER BY event_date) AS deposited
    FROM feed
    WHERE exact > 0
    GROUP BY user_id, event_date
),
spending AS (SELECT user_id, sum(least(exact, 0)) AS spent FROM feed GROUP BY user_id)
SELECT user_id, deposit_date, CAST(size AS DOUBLE) AS paid_in,
    CAST(least(size, deposited + spent) AS DOUBLE) AS remaining,
    CAST((SELECT max(date) FROM calendar) - deposit_date AS INTEGER) AS age_days
FROM lots JOIN spending USING (user_id)
WHERE deposited + spent > 0
