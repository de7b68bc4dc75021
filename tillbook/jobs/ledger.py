"""Full ledger rebuild: compute both tables from the raw feed and copy them to the database."""

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager, nullcontext
from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, isnull

from tillbook.errors import InconsistentStateError
from tillbook.functions.money import Money
from tillbook.jobs.state import LedgerState
from tillbook.jobs.steps import step
from tillbook.operators.history import FLAGGED_COLUMNS, HISTORY_COLUMNS, flagged_days
from tillbook.operators.interest import is_unmoved, payouts
from tillbook.operators.transactions import transactions_to_store
from tillbook.session import preferring
from tillbook.sources.database import Database
from tillbook.sources.feed import read_feed
from tillbook.sources.files import Folder
from tillbook.sources.rates import load_rates
from tillbook.sources.scratch import cached, cached_on_disk, is_cached
from tillbook.sources.tables import Table
from tillbook.terms import STANDARD_TERMS, InterestTerms

log = logging.getLogger(__name__)

HISTORY = "wallet_history"
TRANSACTIONS = "transactions"
_STATE = "state"


class Ledger:
    """The history and transactions tables, stored under one directory and partitioned by date."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = path
        self.history = Table(spark, f"{path}/{HISTORY}", file_format=file_format)
        self.transactions = Table(
            spark, f"{path}/{TRANSACTIONS}", file_format=file_format
        )
        self.tables = {HISTORY: self.history, TRANSACTIONS: self.transactions}

    def state(self) -> LedgerState:
        """Return the state from the last full run and later deliveries; empty for a new ledger.

        Raises:
            InconsistentStateError: if the tables were populated without persisting their state.
        """
        state = self.state_of(get_run_id(self.history))
        if state.days.is_new() and not (
            self.history.is_new() and self.transactions.is_new()
        ):
            raise InconsistentStateError(
                f"the last full run of {self.path} kept no state"
            )
        return state

    def state_of(self, run_id: str | None) -> LedgerState:
        """Return a run's state. Each full run has its own, since it replaces all earlier data."""
        return LedgerState(
            self.spark, f"{self.path}/state/run-{quote(run_id or '', safe='')}"
        )

    def sql(self, query: str) -> DataFrame:
        """Run Spark SQL with the tables registered as ``wallet_history`` and ``transactions``."""
        for name, table in self.tables.items():
            if table.exists():
                table.read().createOrReplaceTempView(name)
            else:
                self.spark.catalog.dropTempView(name)
        return self.spark.sql(query)


@dataclass(frozen=True)
class LedgerSources:
    """The input paths and interest terms used to compute a ledger."""

    feed_paths: Sequence[str] = ()
    rates_path: str | None = None
    terms: InterestTerms = STANDARD_TERMS

    def load(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Load and validate the feed and the interest rates."""
        return self.feed(spark), self.rates(spark)

    def feed(self, spark: SparkSession) -> DataFrame:
        """Read and clean the feed."""
        with step("read feed"):
            return read_feed(spark, *self.feed_paths)

    def rates(self, spark: SparkSession) -> DataFrame:
        """Load the valid interest rates."""
        with step("load rates"):
            return load_rates(spark, self.rates_path)


@dataclass
class RunReport:
    """Per-table write metrics (``written``) and row counts copied to the database (``copied``)."""

    run_id: str
    written: dict[str, dict] = field(default_factory=dict)
    copied: dict[str, int] = field(default_factory=dict)


def get_run_id(table: Table) -> str | None:
    """Return the id of the run that finished writing the table, if any."""
    return table.read_stamp().get("run_id")


@contextmanager
def computed_once(
    feed: DataFrame, for_state: bool = False
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Cache and yield the required columns of a clean ``feed`` and its flagged daily balances.

    Spark looks up cached data by query plan, so all writes from the same files, including retries,
    share the cache until the outermost block exits. ``for_state`` also caches the exact daily sums.
    """
    feed, days_df = _prepare_feed_and_days(feed)
    # Spark prunes cached batches by their max statistic, which would miss NaN balances.
    pruning_key = "spark.sql.inMemoryColumnarStorage.partitionPruning"
    with preferring(feed.sparkSession, pruning_key, "false"), ExitStack() as stack:
        if not is_cached(feed):
            stack.enter_context(cached_on_disk(feed))
            stack.enter_context(
                cached_on_disk(flagged_days(feed)) if for_state else cached(days_df)
            )
        yield feed, days_df


def write_history(table: Table, days_df: DataFrame) -> dict:
    """Overwrite the history with flagged daily balances. Returns ``row_count`` and ``user_count``."""
    with step(f"write {HISTORY}"):
        # Each user has exactly one row with no previous day, which avoids a distinct count.
        user_count = count_if(isnull("prev_movement"))
        history_df = days_df.select(*HISTORY_COLUMNS, "prev_movement")
        metrics = table.overwrite(history_df, HISTORY_COLUMNS, user_count=user_count)
    log.info(
        "%s holds %d rows of %d users",
        HISTORY,
        metrics["row_count"],
        metrics["user_count"],
    )
    return metrics


def write_transactions(table: Table, transactions_df: DataFrame) -> dict:
    """Overwrite the transactions table. Returns ``row_count`` and ``total`` (0 if empty)."""
    with step(f"write {TRANSACTIONS}"):
        metrics = table.overwrite(
            transactions_df, total=Money.of("interest_amount").sum().double()
        )
    log.info(
        "%s holds %d rows worth %.2f",
        TRANSACTIONS,
        metrics["row_count"],
        metrics["total"],
    )
    return metrics


def store_transactions(sources: LedgerSources, table: Table) -> dict:
    """Rebuild only the transactions table. Returns the metrics from :func:`write_transactions`."""
    feed, rates_df = sources.load(table.spark)
    feed, days_df = _prepare_feed_and_days(feed)
    payouts_df = payouts(days_df, rates_df, sources.terms)
    return write_transactions(table, transactions_to_store(feed, payouts_df))


def require_consistent_ledger(
    ledger: Ledger, current_delivery_id: str | None = None
) -> None:
    """Raise if a run or update is incomplete, except the update for ``current_delivery_id``."""
    with step("check stored tables"):
        run_ids = {name: get_run_id(table) for name, table in ledger.tables.items()}
        if len(set(run_ids.values())) > 1:
            raise InconsistentStateError(
                f"the tables come from different runs: {run_ids}"
            )
        if any(table.has_unfinished_overwrite() for table in ledger.tables.values()):
            raise InconsistentStateError("the last run did not finish: run it again")
        if (pending_id := ledger.history.read_stamp().get("updating")) not in (
            None,
            current_delivery_id,
        ):
            raise InconsistentStateError(
                f"the update from {pending_id} did not finish: run it again"
            )


def copy_to_database(ledger: Ledger, database: Database) -> dict[str, int]:
    """Overwrite both database tables from the stored tables and return the row counts."""
    require_consistent_ledger(ledger)
    row_counts = {}
    for name, table in ledger.tables.items():
        with step(f"copy {name}"):
            row_counts[name] = database.replace_rows(name, table.read())
        log.info("copied %d rows of %s", row_counts[name], name)
    return row_counts


def run_ledger(
    sources: LedgerSources,
    ledger: Ledger,
    database: Database | None = None,
    run_id: str | None = None,
    stop_after: str | None = None,
    keep_state: bool = False,
) -> RunReport:
    """Rebuild both tables from the feed and copy them to ``database`` if one is given.

    Args:
        run_id: identifies a run over one snapshot of the inputs. Resuming with the same id skips
            the tables that are already complete. Without an id, everything is rebuilt.
        stop_after: the table to stop after, for example to inspect balances before paying interest.
            Stopping after the history saves the inactive days, so resuming need not recompute them.
        keep_state: also persist the state for incremental updates, so this feed is never reread.

    Raises:
        StepFailedError: if a step fails; the error names the step.
    """
    report = RunReport(run_id or uuid.uuid4().hex)
    tables = {HISTORY: ledger.history} if stop_after == HISTORY else ledger.tables
    pending = [
        name
        for name, table in tables.items()
        if get_run_id(table) != report.run_id or table.has_unfinished_overwrite()
    ]
    log.info("run %s has to write: %s", report.run_id, ", ".join(pending) or "nothing")
    if keep_state:
        pending.append(_STATE)
    if pending:
        _write_tables(sources, ledger, pending, report.run_id)
    report.written = {
        name: table.read_stamp()["figures"] for name, table in tables.items()
    }
    if stop_after is not None:
        log.warning("run %s stops after %s", report.run_id, stop_after)
    elif database is not None:
        report.copied = copy_to_database(ledger, database)
    return report


def _write_tables(
    sources: LedgerSources, ledger: Ledger, pending: list[str], run_id: str
) -> None:
    """Write the ``pending`` outputs, recording the run id in each table's metadata on completion."""
    full_feed, rates_df = sources.load(ledger.spark)
    feed, days_df = _prepare_feed_and_days(full_feed)
    if len(pending) > 1:
        cache_context = computed_once(full_feed, for_state=_STATE in pending)
    else:
        cache_context = (
            cached(days_df)
            if HISTORY in pending and not is_cached(days_df)
            else nullcontext()
        )
    with cache_context:
        if HISTORY in pending:
            metrics = write_history(ledger.history, days_df)
            ledger.history.stamp({"run_id": run_id, "figures": metrics})
            if TRANSACTIONS not in pending:
                _store_inactive_days(ledger, full_feed, days_df)
        elif path := _find_stored_inactive_days(ledger, full_feed):
            days_df = ledger.spark.read.schema(days_df.schema).parquet(path)
        if TRANSACTIONS in pending:
            transactions_df = transactions_to_store(
                feed, payouts(days_df, rates_df, sources.terms)
            )
            metrics = write_transactions(ledger.transactions, transactions_df)
            ledger.transactions.stamp({"run_id": run_id, "figures": metrics})
        if _STATE in pending:
            with step("keep state"):
                ledger.state_of(run_id).receive(feed, "the full run")


def _prepare_feed_and_days(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the required columns of a clean ``feed`` and its flagged daily balances."""
    feed = feed.select("user_id", "event_date", "amount", "transaction_type")
    return feed, flagged_days(feed).select(*FLAGGED_COLUMNS)


def _store_inactive_days(ledger: Ledger, feed: DataFrame, days_df: DataFrame) -> None:
    """Write the inactive days and record their path in the history table's metadata.

    Only these days can earn interest, regardless of the interest terms.
    """
    relative_path = f"state/unmoved-{uuid.uuid4().hex}"
    with step("keep unmoved days"):
        days_df.where(is_unmoved()).write.parquet(f"{ledger.path}/{relative_path}")
    ledger.history.stamp(
        ledger.history.read_stamp()
        | {"unmoved": relative_path, "feed": _hash_input_file_names(feed)}
    )


def _find_stored_inactive_days(ledger: Ledger, feed: DataFrame) -> str | None:
    """Return the path of a stopped run's inactive days, or None if missing or ``feed`` changed."""
    metadata = ledger.history.read_stamp()
    if "unmoved" not in metadata or metadata["feed"] != _hash_input_file_names(feed):
        return None
    folder = Folder(ledger.spark, f"{ledger.path}/{metadata['unmoved']}")
    return folder.path if folder.has("_SUCCESS") else None


def _hash_input_file_names(feed: DataFrame) -> str:
    """Return a hash of the input file names of ``feed``."""
    return uuid.uuid5(uuid.NAMESPACE_URL, "\n".join(sorted(feed.inputFiles()))).hex
