SELECT CAST(3 - grouping(month) - grouping(source_system) - grouping(transaction_type) AS INTEGER)
        AS level,
    month, source_system, transaction_type, count(*) AS row_count,
    count(DISTINCT user_id) AS user_count,
    CAST(sum(greatest(exact, 0)) AS DOUBLE) + sum(greatest(special, 0)) AS money_in,
    CAST(sum(least(exact, 0)) AS DOUBLE) + sum(least(special, 0)) AS money_out
FROM (SELECT *, CAST(date_trunc('month', event_date) AS DATE) AS month FROM feed)
GROUP BY ROLLUP (month, source_system, transaction_type)
HAVING count(*) > 0
