-- A ledger that has just been built has no fault.
SELECT date,
    count(*) FILTER (isfinite(balance) AND (isfinite(daily_rate) OR NOT pays)) AS agreeing,
    0 AS disagreeing, 0 AS missing_payouts, count(*) - agreeing AS not_finite, 0 AS only_in_history,
    0 AS only_in_transactions, 0 AS undue_payouts, true AS in_order
FROM history
GROUP BY date
