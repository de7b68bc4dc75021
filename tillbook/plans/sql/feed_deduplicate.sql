SELECT * EXCLUDE (delivery),
    if(cdc_sequence_num IS NULL, 1, count(*) OVER (PARTITION BY cdc_sequence_num)) AS copies
FROM clean_rows
WHERE delivery = 1
QUALIFY cdc_sequence_num IS NULL OR row_number() OVER (
    PARTITION BY cdc_sequence_num
    ORDER BY event_time DESC, amount DESC, user_id DESC, account_id DESC NULLS LAST,
        transaction_type DESC NULLS LAST, cdc_operation DESC NULLS LAST,
        source_system DESC NULLS LAST
) = 1
