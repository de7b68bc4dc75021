"""Parse timestamps, dates and numbers from columns of any type. Invalid values become null.

Spark's casts are too permissive for a ledger (they accept ``1d`` and ``0x1p3`` as numbers, and a
time without a date as today), so strings are validated with a regex first. Results are independent
of the session time zone and ANSI mode.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DataType,
    FloatType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tillbook.functions import utc

_UTC_NAMES = ("UTC", "Etc/UTC", "GMT", "Z", "+00:00")
_DATE = r"^(?!0000)\d{4}-\d\d-\d\d"
_ZONE = r"[+-]\d\d(?::?\d\d)?| ?[A-Za-z][A-Za-z_/]*"
_DATE_PATTERN = rf"{_DATE}\z"
_TIMESTAMP_PATTERN = rf"{_DATE}(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?(?:{_ZONE})?)?)?\z"
# Checks only the characters; the cast validates their order. An explicit list is fastest in Java.
_NUMBER_PATTERN = r"^[-+.0123456789eE]+\z"
_NON_FINITE_LITERALS = "'NaN', '+NaN', '-NaN', 'Infinity', '+Infinity', '-Infinity'"


def read_instant(rows: DataFrame, column: str) -> Column:
    """Parse ISO dates with optional time and zone, or epoch seconds. The zone defaults to UTC."""
    data_type = _get_column_type(rows, column)
    if isinstance(data_type, TimestampType | NumericType):
        return expr(f"try_cast(`{column}` AS TIMESTAMP_LTZ)")
    if isinstance(data_type, TimestampNTZType):
        return expr(_to_utc_sql(f"`{column}`"))
    text = _trim_sql(column)
    timestamp = f"try_cast({text} AS TIMESTAMP_LTZ)"
    if rows.sparkSession.conf.get("spark.sql.session.timeZone") not in _UTC_NAMES:
        has_zone = f"right({text}, 1) > '9' OR contains({text}, '+') OR locate('-', {text}, 11) > 0"
        timestamp_ntz = f"try_cast({text} AS TIMESTAMP_NTZ)"
        timestamp = f"if({has_zone}, {timestamp}, {_to_utc_sql(timestamp_ntz)})"
    return expr(f"CASE WHEN {text} RLIKE r'{_TIMESTAMP_PATTERN}' THEN {timestamp} END")


def read_date(rows: DataFrame, column: str) -> Column:
    """Parse valid dates in strict ``yyyy-MM-dd`` format, or convert timestamps to UTC dates."""
    if isinstance(_get_column_type(rows, column), TimestampType | TimestampNTZType):
        return utc.to_utc_date(read_instant(rows, column))
    text = f"CAST(`{column}` AS STRING)"
    return expr(
        f"CASE WHEN {text} RLIKE r'{_DATE_PATTERN}' THEN try_cast({text} AS DATE) END"
    )


def read_number(rows: DataFrame, column: str) -> Column:
    """Parse decimal numbers with optional sign and exponent, NaN or Infinity as doubles."""
    data_type = _get_column_type(rows, column)
    # Cast floats via string; a direct cast would turn 0.1 into 0.10000000149.
    if isinstance(data_type, NumericType) and not isinstance(data_type, FloatType):
        return expr(f"CAST(`{column}` AS DOUBLE)")
    text = _trim_sql(column)
    is_number = (
        f"{text} RLIKE r'{_NUMBER_PATTERN}' OR {text} IN ({_NON_FINITE_LITERALS})"
    )
    return expr(f"CASE WHEN {is_number} THEN try_cast({text} AS DOUBLE) END")


def _get_column_type(rows: DataFrame, column: str) -> DataType:
    return {field.name.lower(): field.dataType for field in rows.schema}[column.lower()]


def _trim_sql(column: str) -> str:
    return f"trim(CAST(`{column}` AS STRING))"


def _to_utc_sql(timestamp_ntz: str) -> str:
    since_epoch = f"({timestamp_ntz} - TIMESTAMP_NTZ '1970-01-01')"
    return f"timestamp_micros({since_epoch} DIV INTERVAL 1 MICROSECOND)"
