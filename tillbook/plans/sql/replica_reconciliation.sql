WITH source AS (SELECT * FROM row_states WHERE present AND next_version IS NULL)
SELECT date,
    count(*) FILTER (source.balance = replica.balance) AS matching,
    count(*) FILTER (present AND replica.balance IS NOT NULL) - matching AS differing,
    count(*) FILTER (replica.balance IS NULL) AS missing,
    count(*) FILTER (present IS NULL) AS surplus,
    differing + missing + surplus = 0 AS in_sync
FROM source FULL JOIN stored_history replica USING (user_id, date)
GROUP BY date
