"""Exact monetary sums over double columns.

Summing doubles gives a result that depends on row order, so a balance of exactly 100 could earn
interest in one run and not in the next. High-precision decimals fix that, but they are slow and
cannot represent the NaN and infinite values that a feed may contain.

:class:`Money` instead splits an amount into three integer components: units, millionths, and the
remainder in multiples of 10^-15. Integer addition on doubles is exact up to 9 * 10^15. NaN, infinite
and extremely large amounts go into a fourth component, so that a mistyped amount and its reversal
do not affect the precision of the remaining balance.
"""

from __future__ import annotations

from dataclasses import asdict, astuple, dataclass, fields

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import expr, lit, named_struct

# Below this limit, an amount scaled to millionths still fits exactly in a double.
_SMALL_AMOUNT_LIMIT = "1e9"
# Amounts of at least this magnitude are tracked separately as outliers.
_OVERSIZED_THRESHOLD = "1e14"
# Doubles of at least this magnitude have no fractional part.
_WHOLE_NUMBER_THRESHOLD = "1e16"


@dataclass(frozen=True)
class Money:
    """A monetary amount represented by one SQL expression per component.

    ``Money.of("amount").sum().double()`` is an exact ``sum(amount)``. To preserve precision between
    transformations, store the value with :meth:`alias` and read it back with :meth:`col`.
    """

    units: str
    micros: str
    femtos: str
    outliers: str

    @classmethod
    def of(cls, amount: str) -> Money:
        """Convert a double column or SQL expression using its printed decimal representation."""
        value = f"({amount})"
        rounded = f"rint({value})"
        is_outlier = f"abs({value}) >= {_OVERSIZED_THRESHOLD}"
        micros = f"nanvl(rint(({value} - {rounded}) * 1e6), 0d)"
        fraction = f"CAST({value} AS DECIMAL(31, 15)) - bigint({rounded})"
        femtos = f"""CASE
            WHEN abs({value}) < {_SMALL_AMOUNT_LIMIT} AND rint({value} * 1e6) / 1e6 = {value} THEN 0d
            WHEN abs({value}) >= {_WHOLE_NUMBER_THRESHOLD} THEN 0d
            ELSE bigint(({fraction}) * 1e15BD) - {micros} * 1e9
        END"""
        units = f"if({is_outlier}, 0d, {rounded})"
        outliers = f"if({is_outlier}, {rounded}, 0d)"
        return cls(units, micros, femtos, outliers)

    @classmethod
    def col(cls, name: str) -> Money:
        """Reference a struct column created by :meth:`alias` or :meth:`sum_over`."""
        return cls(*(f"{name}.{part.name}" for part in fields(cls)))

    def struct_sql(self) -> str:
        """Return SQL that packs the components into a struct."""
        struct_args = ", ".join(
            f"'{name}', {part}" for name, part in asdict(self).items()
        )
        return f"named_struct({struct_args})"

    def rough_sql(self) -> str:
        """Return SQL for a fast approximate double. Its sign is exact; its last digit may not be."""
        units, micros, femtos, outliers = astuple(self)
        return f"(((({units} + {outliers}) * 1e6 + {micros}) * 1e9 + {femtos}) / 1e15)"

    def alias(self, name: str) -> Column:
        """Return a named struct column that preserves the exact value."""
        return expr(self.struct_sql()).alias(name)

    def double(self) -> Column:
        """Convert to the nearest double, for output in tables and reports."""
        total_units = f"({self.units} + {self.outliers})"
        micros = self.micros
        femtos = self.femtos
        return expr(f"""CASE
                WHEN abs({total_units}) < {_SMALL_AMOUNT_LIMIT} AND {femtos} = 0 THEN ({total_units} * 1e6 + {micros}) / 1e6
                WHEN abs({total_units}) >= {_WHOLE_NUMBER_THRESHOLD} THEN {total_units}
                ELSE double(
                    bigint({total_units}) + bigint({micros}) * 1e-6BD
                    + CAST({femtos} AS DECIMAL(21)) * 1e-15BD
                )
            END""")

    def sum(self) -> Money:
        """Return the aggregate sum of a group, or 0 if it has no non-null values."""
        return Money(*(f"sum({part})" for part in astuple(self))).or_zero()

    def sum_over(self, window: WindowSpec) -> Column:
        """Sum over a window frame (null if it is empty). Read the result with :meth:`col`."""
        struct_args = []
        for name, part in asdict(self).items():
            struct_args += [lit(name), expr(f"sum({part})").over(window)]
        return named_struct(*struct_args)

    def or_zero(self) -> Money:
        """Return the value, or 0 if it is null."""
        return Money(*(f"coalesce({part}, 0d)" for part in astuple(self)))

    def where(self, condition: str) -> Money:
        """Return the value where the SQL ``condition`` is true, otherwise 0."""
        return Money(*(f"if({condition}, {part}, 0d)" for part in astuple(self)))

    def times(self, multiplier: str) -> Money:
        """Multiply the value by an integer SQL expression."""
        return Money(*(f"({part} * ({multiplier}))" for part in astuple(self)))

    def __add__(self, other: Money) -> Money:
        return self._combine("+", other)

    def __sub__(self, other: Money) -> Money:
        return self._combine("-", other)

    def _combine(self, operator: str, other: Money) -> Money:
        pairs = zip(astuple(self), astuple(other), strict=True)
        return Money(*(f"({left} {operator} {right})" for left, right in pairs))


ZERO = Money("0d", "0d", "0d", "0d")


def with_window_total(
    df: DataFrame, name: str, money: Money, window: WindowSpec
) -> DataFrame:
    """Add column ``name`` with the exact sum of ``money`` over ``window``, as a double."""
    return df.withColumn(name, money.sum_over(window)).withColumn(
        name, Money.col(name).double()
    )


def decimal_product(amount: str, factor: str) -> Column:
    """Multiply two double columns, exact to 18 decimal places; null unless below 10^20.

    Intended for the few sums where floating-point error in a product could change the outcome.
    """
    return expr(f"""coalesce(
            try_cast({amount} AS DECIMAL(31, 15)) * try_cast({factor} AS DECIMAL(23, 20)),
            try_cast({amount} * {factor} AS DECIMAL(38, 18))
        )""")
