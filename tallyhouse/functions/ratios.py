"""Ratios that are reported as doubles but compared with their targets using exact arithmetic."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    signum,
    try_divide,
    when,
)

from tallyhouse.schema import PERCENT

Operand = Column | str | float


def _to_column(operand: Operand) -> Column:
    if isinstance(operand, Column):
        return operand
    return col(operand) if isinstance(operand, str) else lit(Decimal(str(operand)))


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


class Ratio:
    """``scale * numerator / denominator``, undefined when the denominator is zero or null.

    Comparisons cross-multiply in decimal arithmetic instead of dividing, so floating-point error
    cannot flip the result when, say, a margin of exactly 25% is compared with a 25% target. They
    return null when the ratio is undefined.
    """

    def __init__(self, numerator: Operand, denominator: Operand, scale: int = 1):
        self.numerator = _to_column(numerator)
        self.denominator = _to_column(denominator)
        self.scale = scale

    @property
    def value(self) -> Column:
        """The ratio as a double, or null when undefined."""
        scaled_numerator = (
            self.numerator
            if self.scale == 1
            else self.numerator * _to_column(self.scale)
        )
        return try_divide(
            scaled_numerator.cast("double"), self.denominator.cast("double")
        )

    @property
    def value_or_zero(self) -> Column:
        return or_zero(self.value)

    @property
    def rounded(self) -> Column:
        """The ratio as ``PERCENT``, rounded half away from zero to two places; null on overflow."""
        abs_denominator = F.abs(self.denominator)
        half_up_numerator = (
            F.abs(self.numerator) * _to_column(200 * self.scale) + abs_denominator
        )
        hundredths = call_function(
            "div", half_up_numerator, abs_denominator * _to_column(2)
        )
        sign = (signum(self.numerator) * signum(self.denominator)).cast("int")
        is_in_range = half_up_numerator < abs_denominator * _to_column(200_000)
        return when(is_in_range, (hundredths * sign * _to_column(0.01)).cast(PERCENT))

    def growth_over(self, previous: "Ratio", scale: int = 1) -> "Ratio":
        """Return the relative change from a previous ratio to this one."""
        current_scaled = self.numerator * previous.denominator
        previous_scaled = previous.numerator * self.denominator
        return Ratio(current_scaled - previous_scaled, previous_scaled, scale)

    def between(self, low: float, high: float) -> Column:
        return (self >= low) & (self <= high)

    def __ge__(self, target: Column | float) -> Column:
        return self._excess_over(target) >= 0

    def __gt__(self, target: Column | float) -> Column:
        return self._excess_over(target) > 0

    def __le__(self, target: Column | float) -> Column:
        return self._excess_over(target) <= 0

    def __lt__(self, target: Column | float) -> Column:
        return self._excess_over(target) < 0

    def _excess_over(self, target: Column | float) -> Column:
        """Return the sign of this ratio minus the target, or null when undefined."""
        if isinstance(target, Column):
            target_numerator, target_denominator = target, 1
        else:
            target_numerator, target_denominator = Fraction(
                str(target)
            ).as_integer_ratio()
        difference = self.numerator * _to_column(
            self.scale * target_denominator
        ) - self.denominator * _to_column(target_numerator)
        return when(
            self.denominator != 0, signum(difference) * signum(self.denominator)
        )


def percent(part: Operand, total: Operand) -> Ratio:
    return Ratio(part, total, scale=100)


def growth_rate(current: Operand, previous: Operand, scale: int = 1) -> Ratio:
    return Ratio(_to_column(current) - _to_column(previous), previous, scale)


def target_attainment(value: Operand, target: Operand) -> Column:
    """Return a measure as a fraction of its target, or 0 when the ratio is undefined."""
    return Ratio(value, target).value_or_zero


def target_status(is_met: Column) -> Column:
    """Build a report's ``status`` column. An undefined metric is reported as ``NOT_MET``."""
    return when(is_met, "MET").otherwise("NOT_MET").alias("status")


def sign_label(column: str) -> Column:
    value = col(column)
    return when(value > 0, "POSITIVE").when(value == 0, "NEUTRAL").otherwise("NEGATIVE")
