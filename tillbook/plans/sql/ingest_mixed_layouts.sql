SELECT * EXCLUDE (delivery) FROM clean_rows WHERE delivery = 1
UNION ALL
SELECT make_timestamp(epoch_us(event_time)), user_id, account_id, amount, transaction_type,
    cdc_operation, cdc_sequence_num, source_system, CAST(make_timestamp(epoch_us(event_time)) AS DATE)
FROM kiosk_cdc
WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND amount IS NOT NULL
