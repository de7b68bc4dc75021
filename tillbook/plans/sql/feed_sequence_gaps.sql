WITH neighbours AS (
    SELECT number, lead(number) OVER (ORDER BY number) AS next_number
    FROM (SELECT DISTINCT cdc_sequence_num AS number FROM wallet_cdc WHERE number IS NOT NULL)
)
SELECT number + 1 AS first_missing, next_number - 1 AS last_missing,
    next_number - number - 1 AS missing_count
FROM neighbours
WHERE next_number - 1 > number
