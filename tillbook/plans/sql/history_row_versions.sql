SELECT user_id, date, balance, commit_version AS from_version, next_version AS to_version
FROM row_states
WHERE present
