"""Readers for the wallet change feed."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.cleaning import clean_feed, require_feed_columns


def read_raw_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw Parquet file or directory. Marker files such as ``_SUCCESS`` are ignored.

    Raises:
        MissingColumnsError: if any of the eight feed columns are missing, listing each one.
    """
    raw_df = spark.read.parquet(path)
    require_feed_columns(raw_df, path)
    return raw_df


def read_feed(spark: SparkSession, *paths: str) -> DataFrame:
    """Read, clean and union one or more feeds.

    Each feed is cast separately, so the feeds may differ in column order, in extra columns and in
    whether they store time and amount as strings.
    """
    return reduce(
        DataFrame.unionByName, (clean_feed(read_raw_feed(spark, p)) for p in paths)
    )
