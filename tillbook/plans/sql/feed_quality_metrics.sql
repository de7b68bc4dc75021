SELECT CAST(time_read AS DATE) AS event_date, source_system, count(*) AS raw_rows,
    count(*) FILTER (f.bad_time) AS bad_time,
    count(*) FILTER (f.no_user) AS no_user,
    count(*) FILTER (f.bad_amount) AS bad_amount,
    count(*) FILTER (f.bad_type) AS bad_type,
    count(*) FILTER (f.wrong_sign) AS wrong_sign,
    count(*) FILTER (f.bad_time OR f.no_user OR f.bad_amount OR f.bad_type OR f.wrong_sign)
        AS invalid_rows,
    invalid_rows / raw_rows AS invalid_share
FROM faults f
GROUP BY 1, 2
