SELECT message_id, sent_at,
    CASE WHEN v.op IS NOT NULL THEN 'ok' WHEN payload IS NULL THEN 'empty' ELSE 'invalid' END AS status,
    v.op, user_id, date, balance
FROM message_rows LEFT JOIN valid_messages v USING (message_id)
