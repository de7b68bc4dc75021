SELECT * FROM default_transactions WHERE date = DATE '2025-05-02'
