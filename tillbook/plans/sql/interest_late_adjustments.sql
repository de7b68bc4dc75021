SELECT *, due - paid AS adjustment
FROM (
    SELECT user_id, date,
        coalesce(max(balance * 0.001) FILTER (version = 1 AND pays), 0) AS paid,
        coalesce(max(balance * 0.001) FILTER (version = 2 AND pays), 0) AS due
    FROM versioned_history
    WHERE date <= (SELECT max(date) FROM calendar)
    GROUP BY user_id, date
)
WHERE paid <> due
