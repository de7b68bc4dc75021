SELECT column_name, value, count(*) AS row_count
FROM (
    UNPIVOT wallet_cdc ON transaction_type, cdc_operation, source_system
    INTO NAME column_name VALUE value
)
GROUP BY ALL
