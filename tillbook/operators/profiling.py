"""Data profiling for raw feeds. Each profile uses a single scan and aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import DoubleType, FloatType, StructField, TimestampNTZType

from tillbook.functions import utc
from tillbook.functions.parsing import read_instant

CATEGORY_COLUMNS = ("transaction_type", "cdc_operation", "source_system")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Return the data type and null count of each column in any table. NaN counts as null."""
    profiles = [
        struct(
            lit(field.name).alias("column_name"),
            lit(_type_name(field)).alias("data_type"),
            count("*").alias("row_count"),
            count_if(_is_missing(field)).alias("null_count"),
        )
        for field in df.schema
    ]
    return (
        df.agg(array(*profiles).alias("profiles"))
        .select(lit(table_name).alias("table_name"), inline("profiles"))
        .withColumn("non_null_count", col("row_count") - col("null_count"))
    )


def value_counts(
    raw: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Count rows per distinct value in each of the given string columns, excluding nulls."""
    return (
        raw.unpivot([], list(columns), "column_name", "value")
        .where(isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
    )


def daily_counts(raw: DataFrame) -> DataFrame:
    """Count rows per UTC date, in date order. Unparseable timestamps count under a null date."""
    date = utc.to_utc_date(read_instant(raw, "event_time"))
    return (
        raw.where(isnotnull("event_time"))
        .groupBy(date.alias("event_date"))
        .agg(count("*").alias("row_count"))
        .orderBy("event_date")
    )


def _is_missing(field: StructField) -> Column:
    value = col("`" + field.name.replace("`", "``") + "`")
    if isinstance(field.dataType, DoubleType | FloatType):
        return isnull(value) | isnan(value)
    return isnull(value)


def _type_name(field: StructField) -> str:
    if isinstance(field.dataType, TimestampNTZType):
        return "timestamp"
    return field.dataType.simpleString()
