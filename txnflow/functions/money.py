"""Exact sums of money amounts and half-away-from-zero rounding.

Each amount counts at its shortest decimal spelling, so 47.9 is exactly 47.90.  A
sum is kept in two decimals, whole units and the remainder of up to 18 places;
together they hold any amount from 1e-18 to 1e38 without loss.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_POS_INF = float("inf")


def exact_sum(amount: Column) -> Column:
    """Aggregate: the sum of the finite amounts as a struct for :func:`rounded_total` and :func:`rounded_mean`.

    Only a sum that needs more than 38 whole digits is left to floating point.
    """
    a = F.when(~F.isnan(amount) & (F.abs(amount) != F.lit(_POS_INF)), amount)
    whole = a.try_cast("decimal(38,0)")
    # From 1e19 on, a double is a whole number and has no remainder.
    rest = (a.try_cast("decimal(37,18)") - whole.try_cast("decimal(19,0)")).cast("decimal(28,18)")
    fits = F.count_if(a.isNotNull() & whole.isNull()) == 0
    return F.struct(
        F.when(fits, F.try_sum(whole)).alias("whole"),
        F.sum(F.coalesce(rest, F.lit(0).cast("decimal(28,18)"))).alias("rest"),
        F.sum(a).alias("approximate"),
    )


def _magnitude(total: Column) -> tuple[Column, Column, Column]:
    """Whether the sum is negative, and its absolute value as whole units and a remainder in [0, 1)."""
    carry = F.floor(total["rest"])
    whole = F.try_add(total["whole"], carry.cast("decimal(38,0)"))
    rest = (total["rest"] - carry).cast("decimal(19,18)")
    one = F.lit(1).cast("decimal(1,0)")
    flip = (whole < 0) & (rest > 0)
    return (
        whole < 0,
        F.when(flip, -whole - one).otherwise(F.abs(whole)).cast("decimal(38,0)"),
        F.when(flip, one - rest).otherwise(rest).cast("decimal(19,18)"),
    )


def _or_infinite(value: Column, pos_inf: Column, neg_inf: Column) -> Column:
    return (
        F.when((pos_inf > 0) & (neg_inf > 0), F.lit(float("nan")))
        .when(pos_inf > 0, F.lit(_POS_INF))
        .when(neg_inf > 0, F.lit(-_POS_INF))
        .otherwise(value)
    )


def rounded_total(total: Column, pos_inf: Column, neg_inf: Column) -> Column:
    """The sum rounded half away from zero to 2 places, or an infinity when the group held one.

    ``pos_inf`` and ``neg_inf`` count the group's infinite amounts; both present
    gives NaN, as a floating-point sum would.
    """
    negative, whole, rest = _magnitude(total)
    cents = F.round(rest, 2).cast("decimal(3,2)")
    # Past 35 digits a double cannot show cents.
    size = F.coalesce((whole.try_cast("decimal(35,0)") + cents).cast("double"), whole.cast("double"))
    return _or_infinite(F.coalesce(F.when(negative, -size).otherwise(size), total["approximate"]), pos_inf, neg_inf)


def rounded_mean(total: Column, n: Column, pos_inf: Column, neg_inf: Column) -> Column:
    """The sum divided by ``n``, rounded half away from zero to 2 places, exactly.

    Whole units are divided with a remainder.  What is left is below one unit per
    row; Spark rounds that quotient to a fixed scale, which can move a value just
    below a half cent onto it, so the rounded cents are checked against the exact
    bounds ``n * (cents - 0.005) <= left < n * (cents + 0.005)`` and moved by one
    cent when they were off.
    """
    negative, whole, rest = _magnitude(total)
    rows = n.cast("decimal(15,0)")
    over = whole % rows
    units = F.try_divide(whole - over, rows).try_cast("decimal(33,0)")
    left = over.cast("decimal(15,0)") + rest
    half, cent = F.lit(0.005).cast("decimal(4,3)"), F.lit(0.01).cast("decimal(3,2)")
    guess = F.round(left / rows, 2).cast("decimal(3,2)")
    cents = F.when(left < rows * (guess - half), guess - cent).when(left >= rows * (guess + half), guess + cent).otherwise(guess)
    size = (units + cents.cast("decimal(3,2)")).cast("double")
    return _or_infinite(F.coalesce(F.when(negative, -size).otherwise(size), total["approximate"] / n), pos_inf, neg_inf)
