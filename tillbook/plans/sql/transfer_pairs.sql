SELECT *,
    CASE
        WHEN senders = 0 OR receivers = 0 THEN 'one_sided'
        WHEN senders = 1 AND receivers = 1 THEN 'matched'
        ELSE 'ambiguous'
    END AS status
FROM transfers
