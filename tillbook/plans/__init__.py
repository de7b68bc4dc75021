"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

They connect operators, jobs and streams to the standard input directory (see
:mod:`tillbook.sources.inputs`). Queries that write output use a new scratch path and return the
data read back from it. Dates and other options are keyword arguments.
"""
