SELECT * FROM default_transactions WHERE interest_amount > 100
