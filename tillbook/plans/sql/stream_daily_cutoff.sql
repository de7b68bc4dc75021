-- The outcome when the whole feed arrives in one batch: each day is worked out from the rows that
-- were logged before it closed.
WITH log AS (
    SELECT cdc_sequence_num, min(CAST(event_time - INTERVAL 15 MINUTE AS DATE)) AS opens
    FROM feed
    WHERE cdc_sequence_num IS NOT NULL
    GROUP BY cdc_sequence_num
),
runs AS (
    SELECT cdc_sequence_num, if(count(*) OVER run = 5, min(opens) OVER run, NULL) AS opens
    FROM log
    WINDOW run AS (ORDER BY cdc_sequence_num ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
),
closings AS (
    SELECT event_date AS date, min(cdc_sequence_num) AS closed_at
    FROM (SELECT DISTINCT event_date FROM feed) JOIN runs ON event_date < opens
    GROUP BY event_date
),
days AS (
    SELECT user_id, date, CAST(sum(exact) AS DOUBLE) + sum(special) AS balance,
        arg_max(outflow, (event_date, outflow)) FILTER (event_date < date) AS prev_movement
    FROM closings JOIN feed ON event_date <= date AND (cdc_sequence_num >= closed_at) IS NOT TRUE
    GROUP BY user_id, date
    HAVING max(event_date) = date
)
SELECT 'payout' AS record_type, user_id, date, balance * coalesce(rate, 0.001) AS amount
FROM days LEFT JOIN rates USING (date)
WHERE balance > 100 AND prev_movement IS NOT TRUE
UNION ALL
SELECT 'late_row', user_id, event_date, amount
FROM feed JOIN closings ON event_date = date AND cdc_sequence_num >= closed_at
