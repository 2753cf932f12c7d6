"""Exact arithmetic for monetary amounts and percentages."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardledger.schemas import MONEY_TYPE


def rounded_ratio(numerator: Column, count: Column, places: int = 2) -> Column:
    """Divide an amount or integer by a count, rounding once, half away from zero.

    `round(avg(x), 2)` rounds twice, because a decimal average is already rounded to six places, and
    can be a cent off on large groups. Integer division avoids this. A zero count returns null.
    """
    dividend = numerator.cast("decimal(30,2)")
    scaled = F.abs(dividend) * (2 * 10**places) + count
    quotient = F.call_function("div", scaled, F.when(count > 0, count * 2))
    return F.when(dividend < 0, -quotient).otherwise(quotient) * F.lit(
        Decimal(1).scaleb(-places)
    )


def percentage(part: Column, total: Column, places: int = 2) -> Column:
    return rounded_ratio(part * 100, total, places)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a group's non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def cents(amount: Column) -> Column:
    """Convert a decimal amount to whole cents as a double, so quartiles and fences are exact."""
    return F.rint(amount.cast("double") * 100)


def to_money(amount: Column) -> Column:
    """Convert a double to `MONEY_TYPE`, rounding half away from zero. Return null on overflow.

    Rounding to six places first stops floating-point error from affecting half-cent ties. Integer
    arithmetic is several times faster than a cast, which converts the double through a string.
    """
    magnitude = F.abs(amount)
    micros = F.floor(
        F.when(magnitude < 10.0**MONEY_TYPE.precision, magnitude) * 1e6 + 0.5
    )
    whole_cents = F.call_function("div", micros + 5_000, F.lit(10_000))
    return (
        whole_cents * F.when(amount < 0, -1).otherwise(1) * Decimal("0.01")
    ).try_cast(MONEY_TYPE)


def mean_amount(total: Column, count: Column) -> Column:
    """Return the unrounded mean as a double, using exact cents so equal means compare equal."""
    return F.try_divide(cents(total), count) / 100
