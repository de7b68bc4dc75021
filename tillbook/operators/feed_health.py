"""Feed completeness and timeliness checks: volume anomalies, sequence gaps and late arrivals."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    collect_list,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    get,
    getbit,
    inline_outer,
    isnotnull,
    lag,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_add,
    try_subtract,
    when,
)

from tillbook.functions.arrays import count_at_most
from tillbook.sources.scratch import materialize

# Sequence ranges are compared hierarchically: within blocks of 2^22 numbers, then within blocks
# of 2^44, then globally. This caps every window partition at 2^22 rows.
_BLOCK_BITS = (22, 44)


def volume_alerts(
    feed: DataFrame, baseline_days: int = 7, factor: int = 2
) -> DataFrame:
    """Return dates when a source's row count is over ``factor`` times above or below its baseline.

    ``baseline`` is the source's mean over the preceding ``baseline_days``, including empty days.
    """
    counts = materialize(
        feed.groupBy("source_system", "event_date").count(), "source-volumes"
    )
    start_date = counts.agg(date_add(F.min("event_date"), baseline_days)).scalar()
    end_date = counts.agg(F.max("event_date")).scalar()
    # Explode each count to its own date and the dates whose baseline includes it. Any other date
    # has no rows and no baseline, so it cannot trigger an alert.
    is_same_day = col("days_on") == 0
    daily_volumes = (
        counts.where(isnotnull("source_system"))
        .withColumn("days_on", explode(sequence(lit(0), lit(baseline_days))))
        .groupBy("source_system", date_add("event_date", "days_on").alias("date"))
        .agg(
            F.sum(when(is_same_day, col("count")).otherwise(0)).alias("row_count"),
            F.sum(when(is_same_day, 0).otherwise(col("count"))).alias("earlier_rows"),
        )
    )
    scaled_count = col("row_count") * baseline_days
    baseline_total = col("earlier_rows")
    alert = when(scaled_count * factor < baseline_total, "low").when(
        scaled_count > baseline_total * factor, "high"
    )
    return daily_volumes.select(
        "source_system",
        "date",
        "row_count",
        (baseline_total / baseline_days).alias("baseline"),
        alert.alias("alert"),
    ).where(isnotnull("alert") & col("date").between(start_date, end_date))


def sequence_gaps(raw: DataFrame) -> DataFrame:
    """Return the missing ranges between observed ``cdc_sequence_num`` values."""
    ranges = _sequence_runs(raw)
    gap_candidates = []
    for bits in _BLOCK_BITS:
        blocks = ranges.withColumn("block", shiftright("low", bits)).repartition(
            "block"
        )
        gap_candidates.append(_with_previous_high(blocks, "block"))
        ranges = blocks.groupBy("block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    gap_candidates.append(_with_previous_high(ranges))
    gap_start = try_add("previous_high", lit(1))
    gap_end = try_subtract("low", lit(1))
    return (
        reduce(DataFrame.unionByName, gap_candidates)
        .where(gap_start <= gap_end)
        .select(
            gap_start.alias("first_missing"),
            gap_end.alias("last_missing"),
            try_subtract(gap_end, "previous_high").alias("missing_count"),
        )
    )


def _sequence_runs(raw: DataFrame) -> DataFrame:
    """Return contiguous sequence ranges from ``low`` to ``high``, each within one 64-bit bitmap.

    Sequence numbers are packed into bitmaps for the shuffle, which also deduplicates them.
    """
    seq_num = col("cdc_sequence_num").cast("long")
    bit = call_function(
        "shiftleft", lit(1).cast("long"), seq_num.bitwiseAND(63).cast("int")
    )
    bitmaps = (
        raw.where(isnotnull("cdc_sequence_num"))
        .groupBy(seq_num.bitwiseAND(-64).alias("base"))
        .agg(bit_or(bit).alias("present"))
    )

    def find_run_boundaries(shifted_bitmap: Column) -> Column:
        mask = col("present").bitwiseAND(bitwise_not(shifted_bitmap))
        positions = F.filter(
            sequence(lit(0), lit(63)), lambda pos: getbit(mask, pos) == 1
        )
        return transform(positions, lambda pos: col("base") + pos)

    return bitmaps.select(
        find_run_boundaries(shiftleft("present", 1)).alias("low"),
        find_run_boundaries(shiftrightunsigned("present", 1)).alias("high"),
    ).select(inline_outer(arrays_zip("low", "high")))


def _with_previous_high(ranges: DataFrame, *partition_cols: str) -> DataFrame:
    previous_high = lag("high").over(Window.partitionBy(*partition_cols).orderBy("low"))
    return ranges.select("low", previous_high.alias("previous_high"))


def log_positions(feed: DataFrame) -> DataFrame:
    """Return the CDC log positions for each ``event_date``, without sorting the feed.

    ``reached_at`` is the minimum sequence number on that date, and ``overtaken_at`` is the minimum
    across all later dates.
    """
    later_dates = Window.orderBy(desc("event_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        feed.groupBy("event_date")
        .agg(F.min("cdc_sequence_num").alias("reached_at"))
        .withColumn("overtaken_at", F.min("reached_at").over(later_dates))
    )


def with_overtaken(feed: DataFrame, positions: DataFrame) -> DataFrame:
    """Add ``overtaken`` to flag late rows, captured after the CDC log reached a later date.

    ``positions`` is the output of :func:`log_positions`.
    """
    # One row per calendar date, so it is safe to broadcast.
    cutoffs = broadcast(positions.select("event_date", "overtaken_at"))
    is_late = (col("cdc_sequence_num") >= col("overtaken_at")).eqNullSafe(True)
    return feed.join(cutoffs, "event_date", "left").select(
        *feed.columns, is_late.alias("overtaken")
    )


def lateness(feed: DataFrame) -> DataFrame:
    """Count rows and users by source system and number of days behind the CDC log.

    The log's high-water mark advances at most once per calendar date. Only late rows, which are
    rare, need their sequence number looked up in the list of high-water marks.
    """
    sequenced = feed.where(isnotnull("cdc_sequence_num"))
    positions = log_positions(sequenced)
    high_water_marks = (
        positions.where("overtaken_at IS NULL OR overtaken_at > reached_at")
        .agg(
            sort_array(collect_list(struct("reached_at", "event_date"))).alias("steps")
        )
        .selectExpr(
            "named_struct('numbers', steps.reached_at, 'dates', steps.event_date)"
        )
        .scalar()
    )
    num_marks_reached = count_at_most(col("steps.numbers"), col("cdc_sequence_num"))
    days_late = datediff(get("steps.dates", num_marks_reached - 1), "event_date")

    def null_unless_late(name: str) -> Column:
        return when(col("overtaken"), col(name)).alias(name)

    return (
        with_overtaken(sequenced, positions)
        .groupBy(
            "source_system",
            "user_id",
            *map(null_unless_late, ("event_date", "cdc_sequence_num"))
        )
        .count()
        .withColumn("steps", when(isnotnull("event_date"), high_water_marks))
        .withColumn("days_late", when(isnotnull("event_date"), days_late).otherwise(0))
        .groupBy("source_system", "days_late")
        .agg(
            F.sum("count").alias("row_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )
