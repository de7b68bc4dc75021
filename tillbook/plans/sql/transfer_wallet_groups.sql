WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([sender_id, receiver_id]) AS user_id, unnest([receiver_id, sender_id]) AS partner
    FROM transfers
    WHERE sender_id <> receiver_id
),
labels(user_id, group_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM links
    UNION ALL
    SELECT partner, min(labels.group_id)
    FROM labels JOIN links USING (user_id) JOIN recurring.labels known ON known.user_id = partner
    WHERE labels.group_id < known.group_id
    GROUP BY partner
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
