"""Parse raw CDC records into the typed feed used by all downstream jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillbook.errors import MissingColumnsError
from tillbook.functions import utc
from tillbook.functions.evaluation import evaluate_once
from tillbook.functions.parsing import read_instant, read_number

# Required input columns, in the order they appear in the clean feed.
RAW_COLUMNS = (
    "event_time",
    "user_id",
    "account_id",
    "amount",
    "transaction_type",
    "cdc_operation",
    "cdc_sequence_num",
    "source_system",
)
FEED_COLUMNS = (*RAW_COLUMNS, "event_date")

_IS_CLEAN = "user_id IS NOT NULL AND time_read IS NOT NULL AND amount_read IS NOT NULL"


def require_feed_columns(raw: DataFrame, source: str = "the feed") -> None:
    """Raise :class:`MissingColumnsError` unless all eight feed columns are present."""
    present = {name.lower() for name in raw.columns}
    missing = [name for name in RAW_COLUMNS if name not in present]
    if missing:
        raise MissingColumnsError(source, missing)


def with_parsed_columns(raw: DataFrame) -> DataFrame:
    """Return the eight raw columns plus ``time_read``, ``amount_read`` and ``event_date``.

    The added columns are null where parsing fails. ``is_clean`` flags rows that have a user, a
    timestamp and an amount.
    """
    require_feed_columns(raw)
    parsed_cols = [
        read_instant(raw, "event_time").alias("time_read"),
        read_number(raw, "amount").alias("amount_read"),
    ]
    # Typed input needs no parsing, so skip evaluate_once to keep predicate pushdown on timestamps.
    if not {("event_time", "timestamp"), ("amount", "double")} <= set(raw.dtypes):
        parsed_cols = [evaluate_once(*parsed_cols)]
    return (
        raw.selectExpr(*RAW_COLUMNS)
        .select("*", *parsed_cols)
        .withColumns(
            {"event_date": utc.to_utc_date("time_read"), "is_clean": expr(_IS_CLEAN)}
        )
    )


def as_feed(parsed: DataFrame) -> DataFrame:
    """Project the output of :func:`with_parsed_columns` to the nine typed feed columns."""
    typed_exprs = {
        "event_time": "time_read AS event_time",
        "amount": "amount_read AS amount",
    }
    return parsed.selectExpr(*(typed_exprs.get(name, name) for name in FEED_COLUMNS))


def clean_feed(raw: DataFrame) -> DataFrame:
    """Parse time and amount, add the UTC date, and drop rows that lack a time, user or amount.

    Duplicates, updates and deletes pass through as ordinary rows. Also supports streaming
    DataFrames.
    """
    return as_feed(with_parsed_columns(raw).where("is_clean"))
