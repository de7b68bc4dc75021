WITH counted AS (
    SELECT (SELECT count(*) FROM wallet_cdc) AS raw_rows,
        (SELECT count(*) FROM feed) AS clean_rows,
        (SELECT count(DISTINCT user_id) FROM feed) AS users,
        (SELECT count(*) FROM history) AS history_rows,
        (SELECT count(*) FROM usable_rates WHERE NOT corrected) AS rate_rows,
        (SELECT count(*) FROM payouts) AS payout_rows,
        (SELECT coalesce(sum(interest_amount), 0) FROM payouts) AS payout_total,
        (SELECT coalesce(CAST(sum(exact) AS DOUBLE) + sum(special), 0) FROM feed) AS feed_total
)
SELECT raw_rows, clean_rows, raw_rows - clean_rows AS dropped_rows, users, history_rows, rate_rows,
    payout_rows, clean_rows + payout_rows AS transaction_rows, payout_total,
    payout_total + feed_total AS transactions_total
FROM counted
