SELECT user_id, date, balance, message_id
FROM valid_messages
QUALIFY op <> 'delete' AND message_id = max(message_id) OVER (PARTITION BY user_id, date)
