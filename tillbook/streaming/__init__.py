"""Structured Streaming jobs. Each resumes from its checkpoint without losing or duplicating rows.

A ledger must accept arbitrarily late data, so there are no watermarks. Unbounded state
(deduplication history, daily balances, tombstones) is kept in the output tables rather than in a
state store.
"""
