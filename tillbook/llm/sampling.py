"""Holdout folds and deterministic, size-bounded training samples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    floor,
    lit,
    log2,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from tillbook.llm.corpus import sanitize_utf8
from tillbook.llm.execution import store

_LEVELS_PER_HALVING = 64


def in_fold(key: str, num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of ``key`` as a string, mod ``num_folds``, is ``fold``. False if null."""
    return (crc32(col(key).cast("string").cast("binary")) % num_folds).eqNullSafe(fold)


def bounded_sample(
    df: DataFrame, key: str, budget: int, cost: Column | None = None
) -> DataFrame:
    """Sample rows up to a total cost of ``budget`` per ``label``. Each row costs 1 by default.

    A label within the budget keeps all its rows. Otherwise rows are selected in hash order of
    ``key``, so the sample does not depend on partitioning. The cutoff comes from a histogram of
    the hashes with about 4,000 buckets per label, which avoids sorting a label's rows or collecting
    them in one task. Rows that individually exceed the budget are always excluded.
    """
    cost = lit(1) if cost is None else cost
    key_hash = shiftrightunsigned(xxhash64(key), 1).cast("double") + 1
    bucketed = df.where(cost <= budget).withColumn(
        "sample_level", floor(log2(key_hash) * _LEVELS_PER_HALVING)
    )
    cumulative_cost = F.sum("cost").over(
        Window.partitionBy("label").orderBy("sample_level")
    )
    cutoffs = (
        bucketed.groupBy("label", "sample_level")
        .agg(F.sum(cost).alias("cost"))
        .withColumn("so_far", cumulative_cost)
        .where(col("so_far") <= budget)
        .groupBy("label")
        .agg(F.max("sample_level").alias("sample_cut"))
    )
    sampled = bucketed.join(broadcast(cutoffs), "label").where(
        "sample_level <= sample_cut"
    )
    return sampled.drop("sample_level", "sample_cut")


def binary_labels(labels: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``label`` from rows with a non-null id and a label of 0 or 1."""
    is_valid = col("doc_id").isNotNull() & col("label").isin(0, 1)
    return labels.select("doc_id", col("label").cast("int")).where(is_valid)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, rows_per_label: int, bytes_per_label: int
) -> DataFrame:
    """Sample documents with their ``label``, capping both row count and text bytes per label.

    Labels are sampled first, so the corpus is scanned once and never shuffled.
    """
    sampled_labels = bounded_sample(binary_labels(labels), "doc_id", rows_per_label)
    labelled = documents.withColumn("text", sanitize_utf8("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    cost = octet_length("text") + 1
    return bounded_sample(store(labelled, "labelled"), "doc_id", bytes_per_label, cost)
