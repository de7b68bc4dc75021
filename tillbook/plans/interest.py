"""Queries for interest rates, payouts, alternative rules and their costs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import interest_reports, interest_variants
from tillbook.operators.history import with_movements_from_feed, flagged_days
from tillbook.operators.interest import PAYOUT_COLUMNS, explain_qualification, payouts
from tillbook.operators.intraday import daily_minimum_balances
from tillbook.operators.rates import audit_rates
from tillbook.operators.restatement import operation_adjustments, rate_adjustments
from tillbook.sources.inputs import RATE_CORRECTIONS, RATES, STORED_HISTORY, Inputs
from tillbook.sources.rates import load_rates


def load_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of the optional daily rates table."""
    return load_rates(spark, Inputs(spark, data_dir).path(RATES))


def rates_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feed date has exactly one rate, and which rate will apply."""
    inputs = Inputs(spark, data_dir)
    return audit_rates(inputs.feed(), inputs.rates())


def history_movement_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why each history row does or does not qualify for interest."""
    return explain_qualification(flagged_days(Inputs(spark, data_dir).feed()))


def interest_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interest payouts with the balance and rate used to compute each."""
    inputs = Inputs(spark, data_dir)
    return payouts(flagged_days(inputs.feed()), inputs.rates())


def interest_from_stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interest on an external balance history, using the feed only to detect outflows."""
    inputs = Inputs(spark, data_dir)
    daily_balances = with_movements_from_feed(
        inputs.table(STORED_HISTORY), inputs.feed()
    )
    return payouts(daily_balances, inputs.rates()).select(*PAYOUT_COLUMNS)


def interest_rate_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payouts to restate after daily rate corrections."""
    corrections = Inputs(spark, data_dir).rates(RATE_CORRECTIONS)
    return rate_adjustments(interest_payouts(spark, data_dir), corrections)


def interest_operation_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interest errors caused by treating duplicates, updates and deletes as inserts."""
    inputs = Inputs(spark, data_dir)
    return operation_adjustments(inputs.feed(), inputs.rates())


def interest_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payouts assuming only an outflow on the previous calendar day disqualifies."""
    inputs = Inputs(spark, data_dir)
    return interest_variants.calendar_day_payouts(inputs.feed(), inputs.rates())


def interest_every_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payouts assuming interest also accrues on inactive days."""
    inputs = Inputs(spark, data_dir)
    return interest_variants.every_day_payouts(inputs.feed(), inputs.rates())


def interest_lowest_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payouts assuming interest accrues only on each day's minimum balance."""
    inputs = Inputs(spark, data_dir)
    minimum_balances = daily_minimum_balances(inputs.feed(), sized_by=inputs.raw_feed())
    return interest_variants.lowest_balance_payouts(minimum_balances, inputs.rates())


def interest_compounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payouts with compound interest, crediting each payout to the wallet."""
    inputs = Inputs(spark, data_dir)
    return interest_variants.compounded_payouts(
        flagged_days(inputs.feed()), inputs.rates()
    )


def payouts_in_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payouts at the default rate in whole cents, carrying each remainder forward."""
    return interest_variants.to_whole_cents(
        payouts(flagged_days(Inputs(spark, data_dir).feed()))
    )


def unmoved_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where three "no movement for 24 hours" rules disagree, and the interest affected."""
    return interest_variants.compare_unmoved_rules(
        flagged_days(Inputs(spark, data_dir).feed())
    )


def interest_threshold_costs(
    spark: SparkSession,
    data_dir: str,
    *,
    minimums: Sequence[int] = (0, 50, 100, 250, 500, 1000)
) -> DataFrame:
    """Compare eligibility and interest cost across minimum balance thresholds."""
    inputs = Inputs(spark, data_dir)
    daily_balances = flagged_days(inputs.feed())
    return interest_variants.cost_by_minimum_balance(
        daily_balances, minimums, inputs.rates()
    )


def daily_interest_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and month-to-date interest cost."""
    inputs = Inputs(spark, data_dir)
    return interest_reports.daily_cost(flagged_days(inputs.feed()), inputs.rates())


def interest_effective_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's average balance and effective daily rate per month."""
    inputs = Inputs(spark, data_dir)
    return interest_reports.effective_rates(inputs.feed(), inputs.rates())


def top_earners_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by interest earned in each month."""
    return interest_reports.top_earners(interest_payouts(spark, data_dir))


def payout_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 payouts per day at the default rate."""
    return interest_reports.audit_sample(
        payouts(flagged_days(Inputs(spark, data_dir).feed()))
    )
