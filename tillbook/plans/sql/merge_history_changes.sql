SELECT user_id, date, balance, commit_version FROM row_states WHERE present AND next_version IS NULL
