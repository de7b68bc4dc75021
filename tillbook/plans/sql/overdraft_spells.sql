WITH overdrawn AS (
    SELECT *, (
        SELECT min(later.date)
        FROM history later
        WHERE later.user_id = h.user_id AND later.date > h.date AND later.balance >= 0
    ) AS recovered_on
    FROM history h
    WHERE balance < 0
)
SELECT user_id, min(date) AS start_date, recovered_on, min(balance) AS lowest_balance,
    CAST(coalesce(recovered_on, (SELECT max(date) + 1 FROM calendar)) - min(date) AS INTEGER)
        AS days_overdrawn
FROM overdrawn
GROUP BY user_id, recovered_on
