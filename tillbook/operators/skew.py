"""Utilities for handling key skew in operations that cannot pre-aggregate before the shuffle.

Adaptive query execution (AQE) splits skewed shuffle partitions by compressed size, so it misses
even millions of duplicates of one row. Such keys are salted here using the ``lane`` column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

SALT = "lane"
# A user is a hot key if its row count exceeds the average per task, clamped to these bounds.
CROWDED_ROWS = (100_000, 500_000)
# Target number of rows per salt bucket for a single key.
LANE_ROWS = 25_000
# Maximum number of hot keys to track. Any other key holds less than 0.1% of the rows.
LISTED_GROUPS = 1_000
# Target number of rows per task for operations that keep state for nearly every row.
TASK_ROWS = 400_000


def lane(lanes: Column | int) -> Column:
    """Return a salt in ``[0, lanes)`` derived from the row's partition ID.

    Unlike a hash, it separates duplicate rows. Unlike a random number, it is stable across retries.
    """
    return pmod(spark_partition_id(), lanes)


def with_lane(rows: DataFrame, lanes: int = 16) -> DataFrame:
    """Add a :func:`lane` salt column, which ``Table`` uses to write each partition in parallel."""
    return rows.withColumn(SALT, lane(lanes))


def group_sizes(rows: DataFrame, *keys: str) -> DataFrame:
    """Count ``rows`` grouped by ``keys``, excluding rows with a null in any key."""
    return rows.dropna(subset=keys).groupBy(*keys).agg(count("*").alias("rows"))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    sizes: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting skewed keys in ``rows`` across multiple tasks.

    ``sizes`` is the output of :func:`group_sizes` for some or all of the ``keys``. It determines
    each key's number of salt buckets, and thus how often its ``lookup`` rows are replicated, but
    never affects the result. The join keys must have the same types on both sides.
    """
    hot_keys = sizes.where(col("rows") > LANE_ROWS)
    if hot_keys.isEmpty():
        return rows.join(lookup, keys, how)
    num_partitions = get_shuffle_partitions(rows)
    size_keys = [name for name in sizes.columns if name in keys]
    required_buckets = (
        least(ceil(col("rows") / LANE_ROWS), lit(num_partitions))
        .cast("int")
        .alias("lanes")
    )
    top_keys = hot_keys.orderBy(desc("rows"), *size_keys).limit(LISTED_GROUPS)
    num_buckets = coalesce("lanes", lit(1))

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Assign a key's salt buckets to consecutive partitions, since hashed salts could collide.
        partition_id = pmod(
            F.hash(*keys).cast("long") + col("salt"), num_partitions
        ).cast("int")
        return (
            df.join(
                broadcast(top_keys.select(*size_keys, required_buckets)),
                size_keys,
                "left",
            )
            .withColumn("salt", salt)
            .select(*df.columns, partition_id.alias(SALT))
            .repartitionById(num_partitions, SALT)
        )

    replicated_lookup = repartition_with_salt(
        lookup, explode(sequence(lit(0), num_buckets - 1))
    )
    has_null_key = array_contains(array(*map(isnull, keys)), True)
    salted_rows = repartition_with_salt(
        rows, lane(when(has_null_key, num_partitions).otherwise(num_buckets))
    )
    return salted_rows.join(replicated_lookup.hint("merge"), [*keys, SALT], how).drop(
        SALT
    )


def count_rows_and_find_hot_keys(rows: DataFrame, limit: int) -> tuple[int, list]:
    """Return the total row count and the top user IDs with over ``limit`` rows, in one scan."""
    user_counts = rows.groupBy("user_id").agg(count("*").alias("rows"))
    hot_key = when(
        isnotnull("user_id") & (col("rows") > limit), struct("rows", "user_id")
    )
    top_keys = F.slice(sort_array(collect_list(hot_key), asc=False), 1, LISTED_GROUPS)
    row_count, hot_keys = user_counts.agg(F.sum("rows"), top_keys).first()
    return row_count or 0, [row.user_id for row in hot_keys]


def split_hot_keys(
    feed: DataFrame,
    limit: int | None = None,
    sized_by: DataFrame | None = None,
    hot_keys: list | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split the feed into regular users and users with over ``limit`` rows (None if none exist).

    ``limit`` defaults to the average rows per task, clamped to ``CROWDED_ROWS``. ``sized_by`` is an
    optional superset of the feed to count instead, typically the raw feed, which needs no parsing.
    To skip that count, pass the ``hot_keys`` that :func:`count_rows_and_find_hot_keys` returned
    for the same ``limit``.
    """
    sizing_df = feed if sized_by is None else sized_by
    if limit is None:
        min_rows, max_rows = CROWDED_ROWS
        limit = min(
            max(sizing_df.count() // get_shuffle_partitions(feed), min_rows), max_rows
        )
    hot_key_counts = group_sizes(sizing_df, "user_id").where(col("rows") > limit)
    if hot_keys is None:
        hot_keys = [
            row.user_id
            for row in hot_key_counts.orderBy(desc("rows")).take(LISTED_GROUPS)
        ]
    if not hot_keys:
        return feed, None
    is_hot_key = col("user_id").isin(hot_keys)
    regular_df = feed.where(~is_hot_key | isnull("user_id"))
    hot_df = feed.where(is_hot_key)
    if len(hot_keys) < LISTED_GROUPS:
        return regular_df, hot_df
    remaining_hot_df = regular_df.join(hot_key_counts, "user_id", "left_semi")
    return regular_df.join(hot_key_counts, "user_id", "left_anti"), hot_df.unionByName(
        remaining_hot_df
    )


def aggregate_by_user(
    rows: DataFrame,
    group_cols: Sequence[str],
    *aggregates: Column,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute ``aggregates`` by ``group_cols`` and user, with the result partitioned by user.

    Map-side aggregation would keep state for nearly every row a task reads. Instead, rows are
    first repartitioned, with the partition count scaled to the row count, and only hot keys are
    aggregated before the shuffle. See :func:`split_hot_keys` for ``sized_by``.
    """
    row_count, hot_keys = count_rows_and_find_hot_keys(
        rows if sized_by is None else sized_by, TASK_ROWS
    )
    num_partitions = max(
        row_count // TASK_ROWS + 1, rows.sparkSession.sparkContext.defaultParallelism
    )
    regular_df, hot_df = split_hot_keys(rows, TASK_ROWS, sized_by, hot_keys)

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*dict.fromkeys([*group_cols, "user_id"])).agg(*aggregates)

    aggregated_df = aggregate(regular_df.repartition(num_partitions, "user_id"))
    if hot_df is None:
        return aggregated_df
    return aggregated_df.unionByName(aggregate(hot_df)).repartition(
        num_partitions, "user_id"
    )


def repeat_rows(rows: DataFrame, times: Column, share: int = LANE_ROWS) -> DataFrame:
    """Replicate each row a positive number of ``times``, spreading large counts across tasks."""
    chunks = rows.withColumn("done", explode(sequence(lit(0), times - 1, lit(share))))
    copy_indices = sequence(lit(1), least(times - col("done"), lit(share)))
    repartitioned_df = chunks.repartition(get_shuffle_partitions(rows))
    return repartitioned_df.withColumn("copy", explode(copy_indices)).select(
        *rows.columns
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the shuffle partition count. Passing it to ``repartition`` prevents AQE coalescing."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
