"""Reader for the optional table of published daily rates."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.rates import RATE_COLUMNS, empty_rates, clean_rates
from tillbook.sources.files import Folder

log = logging.getLogger(__name__)


def read_rates(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the valid ``(date, rate)`` rows at ``path``.

    If the directory or a column is missing, log a warning and return an empty DataFrame so that
    the default rate applies. Other failures, such as a corrupt file, are raised: paying the default
    rate because the published one could not be read would be a silent error.
    """
    if not path:
        return _warn_and_return_empty_rates(spark, "no rates location is set")
    if not Folder(spark, path).has_data():
        return _warn_and_return_empty_rates(spark, f"no rates found at {path}")
    raw_df = spark.read.parquet(path)
    missing = [name for name in RATE_COLUMNS if name not in raw_df.columns]
    if missing:
        return _warn_and_return_empty_rates(
            spark, f"rates at {path} lack {', '.join(missing)}"
        )
    return clean_rates(raw_df)


def load_rates(spark: SparkSession, path: str | None) -> DataFrame:
    """Like :func:`read_rates`, but also log the valid row count and any duplicate dates."""
    rates_df = read_rates(spark, path)
    rows_per_date = dict(rates_df.groupBy("date").count().collect())
    log.info(
        "loaded %d usable rates for %d dates",
        sum(rows_per_date.values()),
        len(rows_per_date),
    )
    duplicate_dates = sorted(
        str(date) for date, count in rows_per_date.items() if count > 1
    )
    if duplicate_dates:
        log.warning(
            "the highest rate applies on repeated dates: %s", ", ".join(duplicate_dates)
        )
    return rates_df


def _warn_and_return_empty_rates(spark: SparkSession, reason: str) -> DataFrame:
    log.warning("%s; going on without them", reason)
    return empty_rates(spark)
