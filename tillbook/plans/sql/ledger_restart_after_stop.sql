SELECT *
FROM (
    SELECT user_id, count(*) AS history_rows, arg_max(balance, date) AS last_balance
    FROM versioned_history
    WHERE version = 2
    GROUP BY user_id
) JOIN (
    SELECT user_id, count(*) AS transaction_rows,
        CAST(sum(exact) AS DOUBLE) + sum(special) AS transactions_total
    FROM versioned_transactions
    WHERE version = 2
    GROUP BY user_id
) USING (user_id)
