"""Reports on wallet balances and cash flows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    grouping_id,
    isnotnull,
    lag,
    least,
    max_by,
    struct,
    trunc,
    when,
)

from tillbook.functions.money import Money, with_window_total
from tillbook.functions.nonfinite import is_finite
from tillbook.operators.calendar import fill_dates, fill_months, latest
from tillbook.operators.history import (
    daily_changes,
    has_movement,
    aggregate_by_user_day,
    user_days,
    user_days_before_current,
    user_days_through_current,
    with_balance,
    with_previous_movement,
)
from tillbook.operators.interest import above_minimum, with_payout
from tillbook.operators.skew import aggregate_by_user
from tillbook.terms import STANDARD_TERMS, InterestTerms

_FLOWS = ("money_in", "money_out")


def monthly_statements(
    feed: DataFrame,
    rates: DataFrame | None = None,
    terms: InterestTerms = STANDARD_TERMS,
) -> DataFrame:
    """Build each user's statements from their first month to the feed's last, even if inactive."""
    flows = aggregate_by_user_day(feed, has_movement(), *_sum_flows()).repartition(
        "user_id"
    )
    net_flow = Money.col("money_in") + Money.col("money_out")
    daily_balances = with_previous_movement(
        with_window_total(flows, "balance", net_flow, user_days_through_current())
    )
    month_window = Window.partitionBy("user_id").orderBy("month")
    active_months = (
        with_payout(daily_balances, rates, terms)
        .groupBy("user_id", trunc("date", "month").alias("month"))
        .agg(
            *(Money.col(flow).sum().double().alias(flow) for flow in _FLOWS),
            max_by("balance", "date").alias("closing_balance"),
            Money.of("interest_amount").sum().double().alias("interest_total"),
        )
        .withColumn(
            "opening_balance", lag("closing_balance", default=0.0).over(month_window)
        )
    )

    def fill_if_inactive(name: str, fill_value: Column | float = 0.0) -> Column:
        return when(col("carried"), fill_value).otherwise(col(name)).alias(name)

    return fill_months(active_months, "user_id", through=latest(flows)).select(
        "user_id",
        "month",
        fill_if_inactive("opening_balance", col("closing_balance")),
        *map(fill_if_inactive, _FLOWS),
        "closing_balance",
        fill_if_inactive("interest_total"),
    )


def funds_held(feed: DataFrame, terms: InterestTerms = STANDARD_TERMS) -> DataFrame:
    """Return end-of-day wallet counts and total balance per date, including inactive wallets.

    Totals are running sums of deltas from active days, so no per-wallet rows are generated for
    inactive days.
    """
    indicators = {
        "wallets": isnotnull("balance").cast("int"),
        "wallets_over_100": above_minimum(terms).cast("int"),
        "wallets_overdrawn": (col("balance") < 0).cast("int"),
    }
    user_window = user_days()
    deltas = {
        name: flag - lag(flag, default=0).over(user_window)
        for name, flag in indicators.items()
    }
    change = Money.col("change")
    running_window = Window.orderBy("date")
    daily_totals = (
        with_balance(daily_changes(feed))
        .withColumns(deltas)
        .groupBy("date")
        .agg(
            change.sum().alias("change"),
            *(F.sum(name).alias(name) for name in indicators),
        )
        .withColumns({name: F.sum(name).over(running_window) for name in indicators})
    )
    return fill_dates(
        with_window_total(daily_totals, "total_balance", change, running_window)
    ).select(
        "date", "wallets", "total_balance", "wallets_over_100", "wallets_overdrawn"
    )


def overdraft_spells(feed: DataFrame) -> DataFrame:
    """Find each user's runs of consecutive active days closing below 0, with recovery dates."""
    changes = daily_changes(feed)
    is_non_negative = col("balance") >= 0
    # Gaps and islands: counting prior non-negative days groups an overdraft with its recovery day.
    periods = (
        with_balance(changes)
        .withColumn("spell", count_if(is_non_negative).over(user_days_before_current()))
        .withColumn("was_solvent", lag(is_non_negative, default=True).over(user_days()))
        .where(~(is_non_negative & col("was_solvent")))
        .groupBy("user_id", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max(when(is_non_negative, col("date"))).alias("recovered_on"),
            F.min("balance").alias("lowest_balance"),
        )
        .drop("spell")
    )
    end_date = coalesce("recovered_on", date_add(latest(changes), 1))
    return periods.withColumn("days_overdrawn", datediff(end_date, "start_date"))


def dormant_wallets(
    feed: DataFrame, idle_days: int = 30, terms: InterestTerms = STANDARD_TERMS
) -> DataFrame:
    """Find wallets above the minimum balance that earn no interest due to prolonged inactivity."""
    wallets = feed.groupBy("user_id").agg(
        F.max("event_date").alias("last_active"),
        Money.of("amount").sum().double().alias("balance"),
    )
    days_since_active = datediff(latest(wallets, "last_active"), "last_active").alias(
        "idle_days"
    )
    return wallets.select("user_id", "last_active", days_since_active, "balance").where(
        (col("idle_days") >= idle_days) & above_minimum(terms)
    )


def deposit_ages(feed: DataFrame) -> DataFrame:
    """Return the remaining amount and age of each day's deposits under FIFO spending.

    The remaining amount is cumulative deposits minus total spending, capped at the day's deposits,
    so no sequential replay is needed. Non-finite amounts are ignored.
    """
    finite_feed = feed.withColumn("amount", when(is_finite("amount"), col("amount")))
    flows = aggregate_by_user_day(finite_feed, *_sum_flows()).repartition("user_id")
    unbounded_window = user_days().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        "paid_so_far": Money.col("money_in").sum_over(user_days_through_current()),
        "spent": Money.col("money_out").sum_over(unbounded_window),
    }
    paid_in = Money.col("money_in")
    unspent = Money.col("paid_so_far") + Money.col("spent")
    return (
        flows.withColumns(totals)
        .where(f"{paid_in.rough_sql()} > 0 AND {unspent.rough_sql()} > 0")
        .withColumn("paid_in", paid_in.double())
        .select(
            "user_id",
            col("date").alias("deposit_date"),
            "paid_in",
            least("paid_in", unspent.double()).alias("remaining"),
            datediff(latest(flows), "date").alias("age_days"),
        )
    )


def flow_totals(feed: DataFrame, sized_by: DataFrame | None = None) -> DataFrame:
    """Roll up row counts, distinct users and cash flows by month, source system and type.

    ``level`` 3 is the finest grain; lower levels are subtotals. See ``skew.split_hot_keys`` for
    ``sized_by``.
    """
    group_cols = ["month", "source_system", "transaction_type"]
    # Pre-aggregate per user so that the rollup expands the aggregates rather than the whole feed.
    feed_with_month = feed.withColumn("month", trunc("event_date", "month"))
    user_totals = aggregate_by_user(
        feed_with_month,
        group_cols,
        count("*").alias("rows"),
        *_sum_flows(),
        sized_by=sized_by,
    )
    # At each level, count only a user's first row per group to avoid keeping a set of user IDs.
    user_window = Window.partitionBy("user_id").orderBy(*group_cols)
    first_row_markers = {}
    for depth in range(len(group_cols) + 1):
        group_key = struct("user_id", *group_cols[:depth])
        is_first = ~group_key.eqNullSafe(lag(group_key).over(user_window))
        first_row_markers[f"first_{depth}"] = when(is_first, col("user_id"))
    level = len(group_cols) - bit_count(grouping_id())
    marked_df = user_totals.withColumns(first_row_markers)
    totals = marked_df.rollup(*group_cols).agg(
        level.alias("level"),
        F.sum("rows").alias("row_count"),
        array(*map(count, first_row_markers))[level].alias("user_count"),
        *(Money.col(flow).sum().double().alias(flow) for flow in _FLOWS),
    )
    return totals.select("level", *group_cols, "row_count", "user_count", *_FLOWS)


def _sum_flows() -> list[Column]:
    """Return aggregate expressions for the exact sums of positive and of negative amounts."""
    amount = Money.of("amount")
    return [
        amount.where("amount > 0").sum().alias("money_in"),
        amount.where("amount < 0").sum().alias("money_out"),
    ]
