"""Document deduplication and text normalization shared by all operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
    translate,
)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Deduplicate rows by ``key``, as required by operators that compare rows with each other.

    Rows with a null key are dropped. Among duplicates, the row with the greatest ``content_col`` is
    kept. Content is shuffled only if a check on the keys alone finds duplicates.
    """
    df = df.where(col(key).isNotNull())
    if df.groupBy(key).count().where("count > 1").count() == 0:
        return df
    row_struct = struct("*")
    selected_row = max_by(row_struct, struct(content_col, to_json(row_struct)))
    return df.groupBy(key).agg(selected_row.alias("chosen")).select("chosen.*")


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Return one ``doc_id`` and ``text`` row per document, treating null text as empty."""
    text = coalesce("text", lit("")).alias("text")
    return deduplicate_by_id(documents.select(col("doc_id").cast("long"), text))


def sanitize_utf8(text: Column | str) -> Column:
    """Make text decodable in Python: nulls become empty and malformed bytes become U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
