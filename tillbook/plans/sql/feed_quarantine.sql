SELECT event_time, user_id, account_id, amount, transaction_type, cdc_operation, cdc_sequence_num,
    source_system,
    CASE
        WHEN bad_time THEN 'bad_time'
        WHEN no_user THEN 'no_user'
        WHEN bad_amount THEN 'bad_amount'
        WHEN bad_type THEN 'bad_type'
        WHEN wrong_sign THEN 'wrong_sign'
    END AS reason
FROM faults
WHERE reason IS NOT NULL
