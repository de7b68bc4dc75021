"""The ``tillbook`` command.

Paths and terms are arguments. Database settings come from the environment, which keeps passwords
out of process lists: see :meth:`tillbook.sources.database.Database.from_environment`.
"""

import argparse
import dataclasses
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.errors import InconsistentStateError, MissingColumnsError, StepFailedError
from tillbook.jobs import (
    closing,
    compaction,
    deliveries,
    ledger,
    quarantine,
    replication,
    updates,
)
from tillbook.jobs.state import IncrementalHistory
from tillbook.operators.comparison import audit_ledger
from tillbook.operators.history import movement_days
from tillbook.plans.catalog import named_queries
from tillbook.session import build_session
from tillbook.sources.database import URL_ENV_VAR, Database
from tillbook.sources.feed import read_feed, read_raw_feed
from tillbook.sources.rates import read_rates
from tillbook.sources.tables import Table
from tillbook.streaming.catalog import DATABASE_JOB, STREAM_JOBS, StreamSettings
from tillbook.streaming.runner import Runner, await_termination
from tillbook.terms import STANDARD_CUTOFF, STANDARD_TERMS, Cutoff, InterestTerms

log = logging.getLogger(__name__)

Arguments = argparse.Namespace


class UsageError(ValueError):
    """The arguments or the environment do not allow the command to run."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 0 if it succeeded, 1 if it failed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(
        filename=args.log_file, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger(__package__).setLevel(logging.INFO)
    if args.command is None:
        for name, query in named_queries().items():
            print(f"{name:32}{_get_doc_summary(query)}")
        return 0
    try:
        _output_result(args.command(build_session(dict(args.conf)), args), args)
    except (
        UsageError,
        MissingColumnsError,
        InconsistentStateError,
        StepFailedError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _run(spark: SparkSession, args: Arguments) -> dict:
    """Rebuild both ledger tables, and copy them to the database if one is set."""
    stored = _get_ledger(spark, args)
    database = Database.from_environment()
    report = ledger.run_ledger(
        _get_sources(args),
        stored,
        database,
        args.run_id,
        args.stop_after,
        args.keep_state,
    )
    return dataclasses.asdict(report)


def _update(spark: SparkSession, args: Arguments) -> dict:
    """Bring both tables up to date from a new delivery alone."""
    return updates.update_ledger(
        _get_sources(args), _get_ledger(spark, args), args.delivery_id
    )


def _receive(spark: SparkSession, args: Arguments) -> dict:
    """Take a delivery into the ledger's state, for days that are closed or backfilled later."""
    delivery = read_feed(spark, *args.feed)
    changed = updates.receive_delivery(
        _get_ledger(spark, args), delivery, args.delivery_id
    )
    return {"changed_days": changed.count()}


def _sync(spark: SparkSession, args: Arguments) -> dict:
    """Replace the database's rows by those of the stored tables."""
    return ledger.copy_to_database(_get_ledger(spark, args), _get_database())


def _publish(spark: SparkSession, args: Arguments) -> dict:
    """Replace only a range of dates in the database, in one transaction."""
    return closing.copy_dates(
        _get_ledger(spark, args), _get_database(), *_get_date_range(args)
    )


def _close(spark: SparkSession, args: Arguments) -> dict:
    """Close each open day of a range in both tables."""
    return {
        "closed": closing.close_days(
            _get_sources(args), _get_ledger(spark, args), *_get_date_range(args)
        )
    }


def _backfill(spark: SparkSession, args: Arguments) -> dict:
    """Recompute the transactions of a range of dates."""
    written = closing.backfill_transactions(
        _get_sources(args), _get_ledger(spark, args), *_get_date_range(args)
    )
    return {"written": written}


def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check the two stored tables against each other and the interest rule, date by date."""
    stored = _get_ledger(spark, args)
    rates = read_rates(spark, args.rates)
    if args.feed:
        movements = movement_days(read_feed(spark, *args.feed))
    else:
        movements = stored.state().days.current().where("has_movement")
    history = stored.history.read()
    booked = stored.transactions.read()
    return audit_ledger(
        history, booked, movements, rates, _get_interest_terms(args)
    ).orderBy("in_order", "date")


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run Spark SQL over the stored tables wallet_history and transactions."""
    return _get_ledger(spark, args).sql(args.statement)


def _validate(spark: SparkSession, args: Arguments) -> dict:
    """Store a feed's valid rows and its faulty rows in separate tables."""
    valid = Table(spark, args.valid, "event_date")
    faulty = Table(spark, args.quarantine, "reason")
    return quarantine.quarantine_feed(read_raw_feed(spark, args.feed), valid, faulty)


def _append(spark: SparkSession, args: Arguments) -> dict:
    """Add a delivery to a stored clean feed without loading any row twice."""
    table = Table(spark, args.table, "event_date")
    return {"appended": deliveries.append_delivery(table, read_feed(spark, *args.feed))}


def _merge(spark: SparkSession, args: Arguments) -> dict:
    """Add a delivery to a wallet history that stands alone. A ledger takes it with update."""
    changed = IncrementalHistory(spark, args.table).merge(
        read_feed(spark, *args.feed), args.delivery_id
    )
    return {"changed_days": changed.count()}


def _compact(spark: SparkSession, args: Arguments) -> dict:
    """Merge the small files of a stored table without changing a row."""
    table = Table(spark, args.table, args.partition)
    return {"compacted": compaction.compact(table, args.target_mb << 20)}


def _export(spark: SparkSession, args: Arguments) -> dict:
    """Send the database what changed in a versioned history; the first export sends all of it."""
    copy = replication.DatabaseCopy(spark, _get_database(), args.database_table)
    base = spark.read.parquet(args.base)
    changes = spark.read.parquet(args.changes)
    if copy.version() is None:
        copy.load(base, changes, version=0)
    return {"changes": copy.export(base, changes).count(), "version": copy.version()}


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job over the files that land in a folder."""
    settings = StreamSettings(
        sources=args.source,
        target=args.target,
        runner=Runner(args.checkpoint, args.interval),
        files_per_batch=args.files_per_batch,
        rates_path=args.rates,
        terms=_get_interest_terms(args),
        schema=args.schema,
        cutoff=Cutoff(args.grace_minutes, args.support),
        database=_get_database() if args.job == DATABASE_JOB else None,
    )
    await_termination(STREAM_JOBS[args.job](spark, settings).query)


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query over a folder of input tables."""
    query = named_queries()[args.name]
    defaults = query.__kwdefaults__ or {}
    choices = {}
    for name, text in args.set:
        if name not in defaults:
            raise UsageError(
                f"{args.name} has no setting {name}; it has {sorted(defaults)}"
            )
        try:
            choices[name] = _parse_as_type_of(defaults[name], text)
        except ValueError as error:
            raise UsageError(f"{name}: {error}") from error
    return query(spark, args.data, **choices)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(
        prog="tillbook", description="A wallet ledger on Spark."
    )
    _add_key_value_arg(
        parser, "--conf", "a Spark setting, such as spark.hadoop.fs.s3a.endpoint=..."
    )
    parser.add_argument(
        "--log-file", help="write the log here instead of to standard error"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(handler: Callable, *groups: Callable) -> argparse.ArgumentParser:
        summary = _get_doc_summary(handler)
        added = commands.add_parser(
            handler.__name__.lstrip("_"), help=summary, description=summary
        )
        added.set_defaults(command=handler)
        for add_arguments in groups:
            add_arguments(added)
        return added

    run = command(_run, _add_feed, _add_terms, _add_ledger)
    run.add_argument(
        "--run-id", help="restarted with the same id, a run keeps its finished tables"
    )
    run.add_argument("--stop-after", choices=(ledger.HISTORY, ledger.TRANSACTIONS))
    run.add_argument(
        "--keep-state", action="store_true", help="prepare for later deliveries"
    )
    command(_update, _add_delivery, _add_terms, _add_ledger)
    command(_receive, _add_delivery, _add_ledger)
    command(_sync, _add_ledger)
    command(_publish, _add_ledger, _add_range)
    command(_close, _add_optional_feed, _add_terms, _add_ledger, _add_range)
    command(_backfill, _add_optional_feed, _add_terms, _add_ledger, _add_range)
    command(_audit, _add_optional_feed, _add_terms, _add_ledger, _add_output)
    command(_sql, _add_ledger, _add_output).add_argument("statement")

    validate = command(_validate)
    validate.add_argument("--feed", required=True, help="a raw feed")
    validate.add_argument("--valid", required=True, help="the table for valid rows")
    validate.add_argument(
        "--quarantine", required=True, help="the table for faulty rows"
    )
    command(_append, _add_feed).add_argument(
        "--table", required=True, help="the stored feed"
    )
    command(_merge, _add_delivery).add_argument(
        "--table", required=True, help="the history"
    )
    compact = command(_compact)
    compact.add_argument("--table", required=True, help="such as the stored feed")
    compact.add_argument(
        "--partition", default="event_date", help="its partition column"
    )
    compact.add_argument(
        "--target-mb", type=int, default=compaction.TARGET_FILE_BYTES >> 20
    )
    export = command(_export)
    export.add_argument("--base", required=True, help="version 0 of the history")
    export.add_argument("--changes", required=True, help="its log of changes")
    export.add_argument("--database-table", default=replication.COPY_TABLE)

    stream = command(_stream, _add_terms)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("--source", required=True, nargs="+", help="folders to watch")
    stream.add_argument(
        "--target", required=True, help="the folder for the job's tables"
    )
    stream.add_argument(
        "--checkpoint", required=True, help="a folder that all executors share"
    )
    stream.add_argument(
        "--interval", help='such as "1 minute"; without it, catch up and stop'
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--schema", help='if not the usual one: "event_time timestamp, ..."'
    )
    stream.add_argument(
        "--grace-minutes", type=int, default=STANDARD_CUTOFF.grace_minutes
    )
    stream.add_argument(
        "--support",
        type=int,
        default=STANDARD_CUTOFF.support,
        help="log entries to close a day",
    )

    query = command(_query, _add_output)
    query.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="see the list command"
    )
    query.add_argument(
        "--data", required=True, help="a folder of <table>.parquet inputs"
    )
    _add_key_value_arg(
        query, "--set", "one of the query's settings, such as date=2025-05-02"
    )
    commands.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    return parser


def _add_feed(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--feed", required=True, nargs="+", help="Parquet files or folders"
    )


def _add_optional_feed(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--feed", default=(), nargs="+", help="the whole feed, if no state is kept"
    )


def _add_delivery(parser: argparse.ArgumentParser) -> None:
    _add_feed(parser)
    parser.add_argument(
        "--delivery-id", required=True, help="each id is taken in only once"
    )


def _add_terms(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--rates", help="a Parquet table of date and rate")
    parser.add_argument(
        "--default-rate", type=float, default=STANDARD_TERMS.default_rate
    )
    parser.add_argument(
        "--minimum-balance", type=float, default=STANDARD_TERMS.minimum_balance
    )


def _add_ledger(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--ledger", required=True, help="the folder of the two stored tables"
    )
    parser.add_argument(
        "--format", default="parquet", choices=("parquet", "orc", "delta")
    )


def _add_range(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--first", required=True, type=datetime.date.fromisoformat)
    parser.add_argument(
        "--last", type=datetime.date.fromisoformat, help="by default the first"
    )


def _add_output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print if there is no output"
    )


def _add_key_value_arg(
    parser: argparse.ArgumentParser, flag: str, meaning: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag, action="append", default=[], type=pair, metavar="NAME=VALUE", help=meaning
    )


def _output_result(result: DataFrame | dict | None, args: Arguments) -> None:
    if isinstance(result, dict):
        print(json.dumps(result, default=str))
    elif result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show)


def _get_interest_terms(args: Arguments) -> InterestTerms:
    return InterestTerms(args.minimum_balance, args.default_rate)


def _get_sources(args: Arguments) -> ledger.LedgerSources:
    return ledger.LedgerSources(args.feed, args.rates, _get_interest_terms(args))


def _get_ledger(spark: SparkSession, args: Arguments) -> ledger.Ledger:
    return ledger.Ledger(spark, args.ledger, args.format)


def _get_date_range(args: Arguments) -> tuple[datetime.date, datetime.date]:
    if args.last and args.last < args.first:
        raise UsageError("--last lies before --first")
    return args.first, args.last or args.first


def _get_database() -> Database:
    database = Database.from_environment()
    if database is None:
        raise UsageError(f"set {URL_ENV_VAR} to the database's JDBC address")
    return database


def _parse_as_type_of(default: object, text: str) -> object:
    """Read ``text`` as a value of the same kind as ``default``. Times without a zone are UTC."""
    if isinstance(default, tuple):
        return tuple(_parse_as_type_of(default[0], part) for part in text.split(","))
    if isinstance(default, datetime.datetime):
        instant = datetime.datetime.fromisoformat(text)
        return instant.replace(tzinfo=instant.tzinfo or datetime.UTC)
    if isinstance(default, datetime.date):
        return datetime.date.fromisoformat(text)
    return type(default)(text)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
