SELECT * FROM default_transactions
