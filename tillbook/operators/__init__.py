"""DataFrame-to-DataFrame transforms for all ledger logic, independent of storage locations.

Terminology:

* *feed*: the nine clean columns that :func:`tillbook.operators.cleaning.clean_feed` returns.
* *active day*: a UTC date on which a user has a feed row.
* *history*: one row per user and active day, with the closing ``balance``.
* *outflow*: a feed row whose type is a withdrawal or an outgoing transfer, regardless of sign.
"""
