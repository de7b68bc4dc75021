SELECT user_id, date, balance, commit_version
FROM row_states
WHERE present AND commit_version <= 25 AND coalesce(next_version > 25, true)
