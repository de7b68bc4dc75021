-- Tables that the other files build on. Money is an exact decimal plus a double for NaN and the
-- infinities, which is otherwise 0.
WITH deliveries AS (
    SELECT *, 1 AS delivery FROM wallet_cdc
    UNION ALL BY NAME
    SELECT *, 2 AS delivery FROM wallet_cdc_next
),
tokens AS (
    SELECT *,
        regexp_extract(
            trim(event_time, ' '),
            '^(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):(\d\d))?)?$',
            ['day', 'clock', 'sign', 'hours', 'minutes']
        ) AS time_parts,
        regexp_extract(
            trim(amount, ' '), '^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)$'
        ) AS number
    FROM deliveries
),
readings AS (
    SELECT * EXCLUDE (time_parts, number),
        TRY_CAST(trim(time_parts.day || ' ' || time_parts.clock) AS TIMESTAMP) - to_minutes(coalesce(
            TRY_CAST(time_parts.sign || time_parts.hours AS INTEGER) * 60
            + TRY_CAST(time_parts.sign || time_parts.minutes AS INTEGER), 0)) AS time_read,
        TRY_CAST(number AS DOUBLE) AS amount_read,
        coalesce(TRY_CAST(number AS DECIMAL(28, 10)), 0) AS exact
    FROM tokens
),
both_feeds AS (
    SELECT time_read AS event_time, user_id, account_id, amount_read AS amount, transaction_type,
        cdc_operation, cdc_sequence_num, source_system, CAST(time_read AS DATE) AS event_date,
        delivery, exact, if(isfinite(amount_read), 0, amount_read) AS special,
        coalesce(transaction_type IN ('WITHDRAWAL', 'TRANSFER_OUT'), false) AS outflow
    FROM readings
    WHERE user_id IS NOT NULL AND time_read IS NOT NULL AND amount_read IS NOT NULL
),
feed AS (SELECT * FROM both_feeds WHERE delivery = 1),
clean_rows AS (SELECT * EXCLUDE (exact, special, outflow) FROM both_feeds),
calendar AS (
    SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM feed
),
faults AS (
    SELECT *,
        time_read IS NULL AS bad_time,
        user_id IS NULL AS no_user,
        NOT coalesce(isfinite(amount_read), false) AS bad_amount,
        coalesce(
            transaction_type NOT IN ('DEPOSIT', 'TRANSFER_IN', 'WITHDRAWAL', 'TRANSFER_OUT'), true
        ) AS bad_type,
        coalesce(isfinite(amount_read) AND (
            transaction_type IN ('DEPOSIT', 'TRANSFER_IN') AND amount_read < 0
            OR transaction_type IN ('WITHDRAWAL', 'TRANSFER_OUT') AND amount_read > 0
        ), false) AS wrong_sign
    FROM readings
    WHERE delivery = 1
),
usable_rates AS (
    SELECT corrected, TRY_CAST(date AS DATE) AS date, TRY_CAST(trim(rate, ' ') AS DOUBLE) AS rate
    FROM (
        SELECT date, rate, false AS corrected FROM daily_rates
        UNION ALL
        SELECT date, rate, true FROM rate_corrections
    ) AS published
    WHERE regexp_full_match(published.date, '\d{4}-\d\d-\d\d')
        AND TRY_CAST(published.date AS DATE) IS NOT NULL
        AND regexp_full_match(
            trim(published.rate, ' '), '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)')
),
rates AS (SELECT date, max(rate) AS rate FROM usable_rates WHERE NOT corrected GROUP BY date),
-- Version 1 of the ledger comes from the first delivery, version 2 from both.
versioned_feed AS (SELECT *, unnest(range(delivery, 3)) AS version FROM both_feeds),
versioned_days AS (
    SELECT *,
        sum(exact_change) OVER user_days AS exact_balance,
        CAST(sum(exact_change) OVER user_days AS DOUBLE) + sum(special_change) OVER user_days AS balance,
        lag(has_movement) OVER user_days AS prev_movement
    FROM (
        SELECT version, user_id, event_date AS date, sum(exact) AS exact_change,
            sum(special) AS special_change, bool_or(outflow) AS has_movement
        FROM versioned_feed
        GROUP BY ALL
    )
    WINDOW user_days AS (PARTITION BY version, user_id ORDER BY date)
),
versioned_history AS (
    SELECT *, balance > 100 AND NOT coalesce(prev_movement, false) AS pays FROM versioned_days
),
versioned_transactions AS (
    SELECT version, user_id, event_date AS date, amount AS interest_amount,
        CAST(exact AS DECIMAL(38, 13)) AS exact, special
    FROM versioned_feed
    UNION ALL
    SELECT version, user_id, date, balance * 0.001,
        if(isfinite(balance), exact_balance * 0.001, 0), if(isfinite(balance), 0, balance)
    FROM versioned_history
    WHERE pays
),
history AS (
    SELECT * EXCLUDE (rate), coalesce(rate, 0.001) AS daily_rate, rate IS NULL AS used_default
    FROM versioned_history LEFT JOIN rates USING (date)
    WHERE version = 1
),
payouts AS (SELECT *, balance * daily_rate AS interest_amount FROM history WHERE pays),
default_transactions AS (
    SELECT user_id, date, interest_amount FROM versioned_transactions WHERE version = 1
),
rated_transactions AS (
    SELECT user_id, event_date AS date, amount AS interest_amount FROM feed
    UNION ALL
    SELECT user_id, date, interest_amount FROM payouts
),
updated_ledger AS (
    SELECT 'wallet_history' AS table_name, user_id, date, balance AS value
    FROM versioned_history
    WHERE version = 2
    UNION ALL
    SELECT 'transactions', user_id, event_date, amount FROM both_feeds
    UNION ALL
    SELECT 'transactions', user_id, date, balance * coalesce(rate, 0.001)
    FROM versioned_history LEFT JOIN rates USING (date)
    WHERE version = 2 AND pays
),
wallet_calendar AS (
    SELECT user_id, date
    FROM (SELECT user_id, min(event_date) AS first_day FROM feed GROUP BY user_id)
    JOIN calendar ON date >= first_day
),
every_day AS (
    SELECT c.user_id, c.date, h.balance, h.date = c.date AS active
    FROM wallet_calendar c ASOF JOIN history h ON c.user_id = h.user_id AND c.date >= h.date
),
instants AS (
    SELECT user_id, event_time, event_date, cdc_sequence_num, amount,
        CAST(sum(exact) OVER so_far AS DOUBLE) + sum(special) OVER so_far AS balance_after
    FROM feed
    WINDOW so_far AS (PARTITION BY user_id ORDER BY event_time)
),
standing AS (
    SELECT *
    FROM (SELECT *, coalesce(upper(trim(cdc_operation, ' ')) = 'DELETE', false) AS deleted FROM feed)
    QUALIFY NOT deleted AND row_number() OVER (
        PARTITION BY user_id, account_id, event_time
        ORDER BY cdc_sequence_num DESC NULLS LAST, deleted DESC, amount DESC, outflow DESC) = 1
),
transfers AS (
    SELECT event_time, abs(feed.amount) AS amount,
        count(DISTINCT user_id) FILTER (feed.amount < 0) AS senders,
        count(DISTINCT user_id) FILTER (feed.amount > 0) AS receivers,
        if(senders = 1, min(user_id) FILTER (feed.amount < 0), NULL) AS sender_id,
        if(receivers = 1, min(user_id) FILTER (feed.amount > 0), NULL) AS receiver_id
    FROM feed
    WHERE isfinite(feed.amount) AND (
        transaction_type = 'TRANSFER_OUT' AND feed.amount < 0
        OR transaction_type = 'TRANSFER_IN' AND feed.amount > 0)
    GROUP BY event_time, abs(feed.amount)
),
row_states AS (
    SELECT *,
        lead(commit_version) OVER versions AS next_version,
        coalesce(lag(present) OVER versions, false) AS was_present
    FROM (
        SELECT user_id, date, balance, true AS present, 0 AS commit_version, NULL AS committed_at
        FROM stored_history
        UNION
        SELECT user_id, date, balance, change_type <> 'delete', commit_version,
            make_timestamp(epoch_us(committed_at))
        FROM history_changes
        WHERE commit_version > 0
    )
    WINDOW versions AS (PARTITION BY user_id, date ORDER BY commit_version)
),
message_rows AS (
    SELECT *, document ->> '$.op' AS op,
        if((document ->> '$.op') = 'delete', document -> '$.before', document -> '$.after') AS changed
    FROM (
        SELECT DISTINCT message_id, make_timestamp(epoch_us(sent_at)) AS sent_at, payload,
            TRY_CAST(payload AS JSON) AS document
        FROM change_messages
    )
),
valid_messages AS (
    SELECT message_id, op, TRY_CAST(changed ->> '$.user_id' AS BIGINT) AS user_id,
        TRY_CAST(changed ->> '$.date' AS DATE) AS date,
        if(op = 'delete', NULL, TRY_CAST(changed ->> '$.balance' AS DOUBLE)) AS balance
    FROM message_rows
    WHERE op IN ('insert', 'update', 'delete')
        AND json_type(changed, '$.user_id') IN ('BIGINT', 'UBIGINT') AND user_id IS NOT NULL
        AND regexp_full_match(changed ->> '$.date', '\d{4}-\d\d-\d\d') AND date IS NOT NULL
        AND (op = 'delete' OR json_type(changed, '$.balance') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
)
