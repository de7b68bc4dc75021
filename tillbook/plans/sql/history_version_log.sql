SELECT commit_version, min(committed_at) AS committed_at,
    count(*) FILTER (present AND NOT was_present) AS inserted,
    count(*) FILTER (present AND was_present) AS updated,
    count(*) FILTER (was_present AND NOT present) AS deleted,
    count(DISTINCT user_id) AS user_count,
    (
        SELECT count(*)
        FROM row_states s
        WHERE s.present AND s.commit_version <= c.commit_version
            AND coalesce(s.next_version > c.commit_version, true)
    ) AS table_rows
FROM row_states c
WHERE commit_version > 0
GROUP BY commit_version
