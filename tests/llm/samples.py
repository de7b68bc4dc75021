"""Synthetic text and DataFrame builders for the corpus operator tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne", "sha", "ri", "po"],
    "bb": ["str", "üng", "ber", "ach", "keit", "öl", "pf", "zw"],
    "cc": ["да", "но", "ви", "ст", "ра", "ко", "ли", "жу"],
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "anchor bytes count fingerprint host label lane length offset position rank risk route row "
    "score shard size span spans start term verdict"
).split()


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    rng = random.Random(f"{seed}")
    syllables = SYLLABLES[language]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def create_labels_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), label=pa.int32())


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(missing_columns, lit("x")))


def get_texts_by_id(rows: Iterable[tuple[int | None, str | None]]) -> dict[int, str]:
    """Map each non-null document ID to its text, ordered by ID.

    Null text becomes an empty string. Duplicate IDs keep the lexicographically greatest text.
    """
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
