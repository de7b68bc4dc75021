WITH missing AS (
    UNPIVOT (
        SELECT 'wallet_cdc' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS(*))
        FROM wallet_cdc
        UNION ALL BY NAME
        SELECT 'kiosk_cdc' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS(*))
        FROM (SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount) FROM kiosk_cdc)
    ) ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE null_count
),
types AS (
    SELECT 'wallet_cdc' AS table_name, column_name, column_type FROM (DESCRIBE wallet_cdc)
    UNION ALL
    SELECT 'kiosk_cdc', column_name, column_type FROM (DESCRIBE kiosk_cdc)
)
SELECT table_name, column_name,
    replace(lower(split_part(column_type, ' ', 1)), 'varchar', 'string') AS data_type,
    row_count, null_count, row_count - null_count AS non_null_count
FROM missing JOIN types USING (table_name, column_name)
