WITH judged AS (
    SELECT *, user_id IS NOT NULL AND time_read IS NOT NULL AND amount_read IS NOT NULL AS kept
    FROM faults
)
SELECT date_trunc('hour', time_read) AS hour_start, source_system, count(*) AS raw_rows,
    count(*) FILTER (NOT kept) AS dropped_rows,
    count(*) FILTER (kept AND transaction_type IN ('WITHDRAWAL', 'TRANSFER_OUT')) AS outflow_rows,
    CAST(sum(if(kept, exact, 0)) AS DOUBLE) + sum(if(kept AND bad_amount, amount_read, 0)) AS net_amount
FROM judged
GROUP BY ALL
