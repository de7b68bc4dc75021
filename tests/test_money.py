"""Tests that monetary sums match exact decimal arithmetic bit for bit."""

import math
import random
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import expr

from tests.support import assert_same_rows, collect_sorted_rows
from tillbook.functions.money import Money, decimal_product, with_window_total


def sum_by_group(spark, groups: list[list[str | None]]) -> list[float]:
    rows = [
        (group_id, None if amount is None else float(amount))
        for group_id, amounts in enumerate(groups)
        for amount in amounts
    ]
    random.Random(0).shuffle(rows)
    df = spark.createDataFrame(rows, "number int, amount double")
    totals = df.groupBy("number").agg(Money.of("amount").sum().double().alias("total"))
    return [total for _, total in collect_sorted_rows(totals)]


def random_amount(rng: random.Random, decimals: int) -> str:
    """Return a random amount of up to 14 digits, so it round-trips through a double."""
    bound = 10 ** rng.randint(1, 14)
    return str(Decimal(rng.randrange(-bound, bound)).scaleb(-decimals))


@pytest.mark.parametrize("decimals", [(0, 2, 4), (6, 7), (12, 15), range(16)], ids=str)
def test_totals_equal_exact_sum_rounded_to_nearest_double(spark, decimals):
    rng = random.Random(1)
    groups = [
        [random_amount(rng, rng.choice(decimals)) for _ in range(rng.randint(1, 8))]
        for _ in range(1500)
    ]
    assert sum_by_group(spark, groups) == [
        float(sum(map(Fraction, amounts))) for amounts in groups
    ]


def test_offsetting_amounts_leave_no_rounding_error(spark):
    groups = [
        ["0.1"] * 1000,
        ["0.1", "0.2", "-0.3"],
        ["0.0000006", "0.0000006", "-0.0000012"],
        ["1e15", "0.01", "-1e15"],
        ["123456789012.34", "-123456788912.34"],
        *[["1e20", "5.25", "-1e20"]] * 10,
    ]
    assert sum_by_group(spark, groups) == [100, 0, 0, 0.01, 100, *[5.25] * 10]


def test_sum_handles_null_large_and_non_finite_amounts(spark):
    cases = [
        ([None], 0.0),
        ([None, "2.5"], 2.5),
        (["1e300", "1e300", "0.5"], 2e300),
        (["1.5", "NaN"], math.nan),
        (["1.5", "Infinity"], math.inf),
        (["1.5", "-Infinity"], -math.inf),
        (["Infinity", "-Infinity"], math.nan),
    ]
    groups, expected = zip(*cases, strict=True)
    assert_same_rows(enumerate(sum_by_group(spark, groups)), enumerate(expected))


def test_running_totals_are_exact(spark):
    rng = random.Random(2)
    amounts = [random_amount(rng, rng.choice([2, 4, 9])) for _ in range(300)]
    df = spark.createDataFrame(
        list(enumerate(map(float, amounts))), "place int, amount double"
    )
    running_totals = with_window_total(
        df, "total", Money.of("amount"), Window.orderBy("place")
    )
    expected = accumulate(map(Fraction, amounts))
    assert [total for _, _, total in collect_sorted_rows(running_totals)] == list(
        map(float, expected)
    )


def test_arithmetic_is_exact(spark):
    tenth = Money.of("0.1d")
    three_tenths = Money.of("0.3d")
    result = spark.range(1).select(
        (tenth.times("3") - three_tenths).double(),
        expr((tenth.times("3") - three_tenths).rough_sql()),
        (tenth + tenth + tenth.where("id = 0") + three_tenths.where("id = 1")).double(),
    )
    assert tuple(result.first()) == (0, 0, 0.3)


def test_decimal_product(spark):
    df = spark.createDataFrame(
        [(0, 100.07, 0.0011), (1, 1e18, 0.5), (2, math.nan, 0.001), (3, 1e30, 0.001)],
        "place int, balance double, rate double",
    )
    products = collect_sorted_rows(
        df.select("place", decimal_product("balance", "rate").alias("product"))
    )
    assert products == [
        (0, Decimal("0.110077")),
        (1, Decimal("5e17")),
        (2, None),
        (3, None),
    ]
