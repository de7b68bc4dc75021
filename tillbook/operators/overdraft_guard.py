"""Replay the ledger in time order, rejecting any debit that would overdraw the wallet.

A wallet's guarded balance is its raw running total plus the amount rejected so far. Only debits
that leave the raw total below zero can therefore be rejected, and window functions identify these
candidates. Each decision depends on the earlier ones, so candidates are folded sequentially.

To avoid collecting an unbounded array, a hot wallet's candidate debits are sorted and streamed in
a single pass, with the total rejected amount as the only accumulator.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    isnull,
    lead,
    least,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
)

from tillbook.functions.money import ZERO, Money
from tillbook.functions.nonfinite import is_finite
from tillbook.operators.intraday import (
    MINUTE_KEY,
    earlier_minutes,
    minute_balances,
    with_minute_running_totals,
)
from tillbook.operators.skew import split_hot_keys
from tillbook.sources.scratch import materialize


def replay_with_guard(
    feed: DataFrame, sized_by: DataFrame | None = None, crowded_rows: int | None = None
) -> DataFrame:
    """Return each user's accepted and rejected row counts and non-negative final balance.

    Rows with the same timestamp are applied in descending order of amount. Rejected rows are not
    retried, and non-finite amounts are ignored. ``sized_by`` and ``crowded_rows`` are passed to
    ``split_hot_keys``.
    """
    transactions = feed.where(is_finite("amount")).selectExpr(
        "user_id", "event_time", "amount", "if(amount < 0, -amount, 0d) AS debit"
    )
    regular_df, hot_df = split_hot_keys(transactions, crowded_rows, sized_by)
    wallets = _replay_in_memory(regular_df)
    if hot_df is not None:
        wallets = wallets.unionByName(_replay_streamed(hot_df))
    rejected_amount = Money.col("refused.money")
    return wallets.select(
        "user_id",
        expr("rows - refused.times AS accepted_rows"),
        expr("refused.times AS refused_rows"),
        (ZERO - rejected_amount).double().alias("refused_amount"),
        (Money.col("total") + rejected_amount).double().alias("final_balance"),
    )


def _replay_in_memory(transactions: DataFrame) -> DataFrame:
    """Return each wallet's row count (``rows``), raw ``total`` and rejections (``refused``)."""
    window = Window.partitionBy("user_id").orderBy("event_time", "debit")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = struct("place", "debit", "total")
    return (
        transactions.withColumns(
            {
                "total": Money.of("amount").sum_over(running_window),
                "place": row_number().over(window),
                "is_last": isnull(lead("debit").over(window)),
            }
        )
        .withColumn(
            "doubtful", expr(f"debit > 0 AND {Money.col('total').rough_sql()} < 0")
        )
        .where("doubtful OR is_last")
        .groupBy("user_id")
        .agg(
            F.max("place").cast("long").alias("rows"),
            max_by("total", "place").alias("total"),
            sort_array(collect_list(when(col("doubtful"), step))).alias("steps"),
        )
        .select("user_id", "rows", "total", _aggregate_rejections().alias("refused"))
    )


def _replay_streamed(transactions: DataFrame) -> DataFrame:
    """Compute the same result as :func:`_replay_in_memory` for wallets of any size.

    The rejected amount always covers the lowest raw total so far. Minutes that do not reach a new
    minimum therefore contain no rejections, and their debits can be skipped.
    """
    changes = transactions.groupBy("user_id", "event_time", "debit").agg(
        count("*").alias("times"), Money.of("amount").sum().alias("change")
    )
    running_totals = with_minute_running_totals(changes, "event_time", "debit")
    minutes = materialize(_summarize_minutes(running_totals), "guard-minutes")
    total = Money.col("opening") + Money.col("so_far")
    candidates = (
        running_totals.join(
            minutes.where("unsettled").select(*MINUTE_KEY, "opening"), MINUTE_KEY
        )
        .where(f"debit > 0 AND {total.rough_sql()} < 0")
        .select("user_id", "event_time", "debit", "times", total.alias("total"))
    )
    rejections = _stream_rejections(candidates).selectExpr(
        "user_id", "debit", "times AS refused"
    )
    rejected_amount = Money.of("debit").times("refused").sum()
    return (
        minutes.unionByName(rejections, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.sum("rows").alias("rows"),
            Money.col("change").sum().alias("total"),
            expr(_rejection_state_sql(rejected_amount, "nvl(sum(refused), 0)")).alias(
                "refused"
            ),
        )
    )


def _summarize_minutes(running_totals: DataFrame) -> DataFrame:
    """Aggregate by user and minute, flagging minutes that reach a new minimum as ``unsettled``."""
    previous_min = least(F.min("lowest").over(earlier_minutes()), lit(0.0))
    return (
        minute_balances(running_totals, F.sum("times").alias("rows"))
        .withColumn("unsettled", col("lowest") <= previous_min)
        .select(*MINUTE_KEY, "rows", "opening", "change", "unsettled")
    )


def _stream_rejections(candidates: DataFrame) -> DataFrame:
    """Count the rejected occurrences of each candidate debit.

    Each input row has a ``debit``, its occurrence count (``times``) and the raw ``total`` after all
    occurrences. In the output, ``times`` is the number rejected.
    """

    # Nested functions are serialized with the job, so executors do not need the library installed.
    def to_femtos(money):
        parts = zip(
            *(map(int, part.to_numpy()) for part in money.flatten()), strict=True
        )
        return [
            (units + outliers) * 10**15 + micros * 10**9 + femtos
            for units, micros, femtos, outliers in parts
        ]

    def count_rejections(batches):
        current_user, rejected_amount = None, 0
        for batch in batches:
            users, counts = batch["user_id"].to_pylist(), []
            for user, total, debit in zip(
                users, *map(to_femtos, batch.columns[-2:]), strict=True
            ):
                if user != current_user:
                    current_user, rejected_amount = user, 0
                counts.append(
                    max(-((total + rejected_amount) // debit), 0) if debit else 0
                )
                rejected_amount += counts[-1] * debit
            yield batch.select(["user_id", "debit"]).append_column("times", counts)

    return (
        candidates.repartition("user_id")
        .sortWithinPartitions("user_id", "event_time", "debit")
        .select("user_id", "debit", "total", Money.of("debit").alias("size"))
        .mapInArrow(
            count_rejections, candidates.select("user_id", "debit", "times").schema
        )
    )


def _rejection_state_sql(amount: Money, count_sql: str) -> str:
    """Build the SQL for the fold's accumulator: the rejected amount and rejected row count."""
    return f"named_struct('money', {amount.struct_sql()}, 'times', bigint({count_sql}))"


def _aggregate_rejections() -> Column:
    """Fold ``steps``, each a ``debit`` and the raw ``total`` after it, into rejection totals."""
    rejected_amount = Money.col("state.money")
    balance = Money.col("step.total") + rejected_amount
    reject_sql = _rejection_state_sql(
        rejected_amount + Money.of("step.debit"), "state.times + 1"
    )
    merge_sql = f"(state, step) -> if({balance.rough_sql()} >= 0, state, {reject_sql})"
    return expr(f"aggregate(steps, {_rejection_state_sql(ZERO, '0')}, {merge_sql})")
