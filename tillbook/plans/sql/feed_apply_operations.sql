SELECT user_id, account_id, event_time, amount, cdc_sequence_num FROM standing
