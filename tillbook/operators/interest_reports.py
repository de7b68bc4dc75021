"""Reports on run metrics, interest costs and user earnings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    row_number,
    trunc,
    try_divide,
    try_sum,
    when,
    xxhash64,
)

from tillbook.functions.money import Money, decimal_product, with_window_total
from tillbook.operators.calendar import fill_dates, latest
from tillbook.operators.cleaning import as_feed, with_parsed_columns
from tillbook.operators.history import (
    daily_changes,
    flagged_days,
    has_movement,
    with_balance,
    with_previous_movement,
)
from tillbook.operators.interest import qualifies, with_payout
from tillbook.operators.rates import with_daily_rate
from tillbook.terms import STANDARD_TERMS, InterestTerms


def run_metrics(
    raw: DataFrame, rates: DataFrame, terms: InterestTerms = STANDARD_TERMS
) -> DataFrame:
    """Return a ledger run's counts and totals as one row, using a single scan of the raw feed."""
    # Null out invalid rows so they group under a null user and date and can still be counted.
    masked_columns = {
        name: when(col("is_clean"), col(name))
        for name in ("user_id", "event_date", "amount_read")
    }
    feed = as_feed(with_parsed_columns(raw).withColumns(masked_columns))
    days = with_payout(flagged_days(feed, count("*").alias("rows")), rates, terms)
    interest = Money.of("interest_amount").where("clean").sum()
    totals = days.withColumn("clean", isnotnull("user_id")).agg(
        expr("coalesce(sum(rows), 0) AS raw_rows"),
        expr("coalesce(sum(rows) FILTER (WHERE clean), 0) AS clean_rows"),
        expr("count_if(clean AND prev_movement IS NULL) AS users"),
        expr("count_if(clean) AS history_rows"),
        expr("count_if(clean AND interest_amount IS NOT NULL) AS payout_rows"),
        interest.alias("interest"),
        Money.col("change").sum().alias("amounts"),
    )
    return totals.select(
        "raw_rows",
        "clean_rows",
        expr("raw_rows - clean_rows AS dropped_rows"),
        "users",
        "history_rows",
        rates.agg(count("*")).scalar().alias("rate_rows"),
        "payout_rows",
        expr("clean_rows + payout_rows AS transaction_rows"),
        Money.col("interest").double().alias("payout_total"),
        (Money.col("interest") + Money.col("amounts"))
        .double()
        .alias("transactions_total"),
    )


def daily_cost(
    days: DataFrame,
    rates: DataFrame | None = None,
    terms: InterestTerms = STANDARD_TERMS,
) -> DataFrame:
    """Compute the daily and month-to-date interest cost for each date in the flagged ``days``."""
    daily_totals = (
        days.withColumn("pays", qualifies(terms))
        .groupBy("date")
        .agg(
            count("*").alias("active_users"),
            count_if("pays").alias("paid_users"),
            Money.of("balance").where("pays").sum().double().alias("paid_balance"),
        )
    )
    costs = with_daily_rate(daily_totals, rates, terms).select(
        *daily_totals.columns,
        "daily_rate",
        expr("paid_balance * daily_rate AS interest_total")
    )
    month_window = Window.partitionBy(trunc("date", "month")).orderBy("date")
    return with_window_total(
        costs, "month_to_date", Money.of("interest_total"), month_window
    )


def effective_rates(
    feed: DataFrame,
    rates: DataFrame | None = None,
    terms: InterestTerms = STANDARD_TERMS,
) -> DataFrame:
    """Compute the effective daily interest rate per wallet and month.

    Only active days earn interest, so this is usually far below the published rate.
    ``average_balance`` covers all of the wallet's calendar ``days`` in the month, with negative
    balances treated as 0.
    """
    changes = daily_changes(feed, has_movement())
    days = with_payout(with_previous_movement(with_balance(changes)), rates, terms)
    monthly_totals = (
        fill_dates(days, "user_id", through=latest(changes))
        .withColumn("earned", when(~col("carried"), col("interest_amount")))
        .groupBy("user_id", trunc("date", "month").alias("month"))
        .agg(
            count("*").alias("days"),
            count("earned").alias("paid_days"),
            Money.of("balance").where("balance > 0").sum().double().alias("held"),
            Money.of("earned").sum().double().alias("interest_total"),
        )
    )
    return monthly_totals.select(
        "user_id",
        "month",
        "days",
        "paid_days",
        (col("held") / col("days")).alias("average_balance"),
        "interest_total",
        try_divide("interest_total", "held").alias("effective_rate"),
    )


def top_earners(payouts: DataFrame, places: int = 10) -> DataFrame:
    """Return each month's top ``places`` earners, breaking ties by ascending user ID.

    Spark applies the limit in every task before the shuffle, so no task ranks a whole month.
    """
    # Use exact decimal products so floating-point error cannot break a tie.
    exact_amount = decimal_product("balance", "daily_rate")
    total = when(
        count(exact_amount) == count("*"), try_sum(exact_amount).cast("double")
    )
    monthly_earnings = payouts.groupBy(
        "user_id", trunc("date", "month").alias("month")
    ).agg(
        coalesce(total, F.sum("interest_amount")).alias("interest_total"),
        count("*").alias("paid_days"),
    )
    rank_window = Window.partitionBy("month").orderBy(desc("interest_total"), "user_id")
    return (
        monthly_earnings.withColumn("place", row_number().over(rank_window))
        .where(col("place") <= places)
        .select("month", "place", "user_id", "interest_total", "paid_days")
    )


def audit_sample(payouts: DataFrame, per_day: int = 20, seed: int = 0) -> DataFrame:
    """Return a uniform sample of each date's payouts, deterministic for a given ``seed``.

    Payouts are ranked by a hash of seed, date and user. As in :func:`top_earners`, only each
    task's top-ranked rows are shuffled.
    """
    sort_key = xxhash64(lit(seed), "date", "user_id")
    window = Window.partitionBy("date").orderBy(sort_key, "user_id")
    sample = payouts.withColumn("draw", row_number().over(window)).where(
        col("draw") <= per_day
    )
    payout_counts = payouts.groupBy("date").agg(count("*").alias("day_payouts"))
    return sample.join(payout_counts, "date").select(
        "date", "user_id", "balance", "interest_amount", "day_payouts"
    )
