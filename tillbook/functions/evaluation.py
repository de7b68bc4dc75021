"""Helpers to avoid repeated evaluation of column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def evaluate_once(*columns: Column) -> Column:
    """Project named ``columns`` so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it, which doubles the
    cost of work such as parsing. It does not inline through a generator, so the columns are wrapped
    in a single-row generator. Filters on other columns are still pushed down.

    This also splits the generated code, which matters because the JVM does not JIT-compile methods
    larger than 8,000 bytes.
    """
    return inline(array(struct(*columns)))
