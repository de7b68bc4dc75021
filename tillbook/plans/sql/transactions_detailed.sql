SELECT user_id, event_date AS date, event_time, account_id, amount, transaction_type AS entry_type,
    false AS is_payout
FROM feed
UNION ALL
SELECT user_id, date, NULL, NULL, interest_amount, 'INTEREST', true FROM payouts
