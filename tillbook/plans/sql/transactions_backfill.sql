SELECT date, count(*) AS row_count, count(DISTINCT user_id) AS user_count,
    CAST(sum(exact) AS DOUBLE) + sum(special) AS total
FROM versioned_transactions
WHERE version = if(date BETWEEN DATE '2025-05-01' AND DATE '2025-05-15', 2, 1)
GROUP BY date
