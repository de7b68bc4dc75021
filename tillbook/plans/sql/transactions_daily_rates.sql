SELECT * FROM rated_transactions
