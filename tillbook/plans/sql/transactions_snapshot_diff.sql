WITH earlier AS (SELECT user_id, date, exact, special FROM versioned_transactions WHERE version = 1),
later AS (SELECT user_id, date, exact, special FROM versioned_transactions WHERE version = 2)
SELECT user_id, date, CAST(exact AS DOUBLE) + special AS interest_amount, change_type
FROM (
    SELECT *, 'insert' AS change_type FROM (FROM later EXCEPT ALL FROM earlier)
    UNION ALL
    SELECT *, 'delete' FROM (FROM earlier EXCEPT ALL FROM later)
)
