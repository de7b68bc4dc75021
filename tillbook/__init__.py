"""Wallet balances, daily interest and ledger reports from a change feed, on Apache Spark."""
