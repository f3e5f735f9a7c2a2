"""Small numeric helpers over ``array<double>`` columns.

All are built-in higher-order functions, so they run inside the JVM and
never raise under ANSI mode (empty inputs give null, not an error).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def empty_doubles() -> Column:
    return F.array().cast("array<double>")


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (lambdas do not share subexpressions)."""
    return F.get(F.transform(F.array(value), body), 0)


def dlit(x: float) -> Column:
    return F.lit(float(x))


def arr_sum(a: Column) -> Column:
    return F.aggregate(a, dlit(0.0), lambda acc, x: acc + x)


def arr_mean(a: Column) -> Column:
    """Mean of the elements, null when empty."""
    return F.try_divide(arr_sum(a), F.size(a).cast("double"))


def arr_pop_std(a: Column) -> Column:
    """Population standard deviation, null when empty."""
    return let(arr_mean(a), lambda mu: F.sqrt(
        F.try_divide(F.aggregate(a, dlit(0.0), lambda acc, x: acc + (x - mu) * (x - mu)),
                     F.size(a).cast("double"))))


def non_null(a: Column) -> Column:
    return F.filter(a, lambda x: x.isNotNull())


def tail(a: Column, count: Column | int) -> Column:
    """All but the first ``count`` elements (empty when there are fewer)."""
    k = count if isinstance(count, Column) else F.lit(count)
    return F.slice(a, k + 1, F.greatest(F.size(a) - k, F.lit(0)))


def head(a: Column, count: Column | int) -> Column:
    """The first ``count`` elements."""
    k = count if isinstance(count, Column) else F.lit(count)
    return F.slice(a, 1, F.greatest(F.least(k, F.size(a)), F.lit(0)))


def smooth(initial: Column, xs: Column, alpha: float) -> Column:
    """Exponential smoothing fold: s <- alpha x + (1 - alpha) s over ``xs``."""
    return F.aggregate(xs, initial.cast("double"), lambda s, x: dlit(alpha) * x + dlit(1.0 - alpha) * s)


def repeat(value: Column, h: Column | int) -> Column:
    k = h if isinstance(h, Column) else F.lit(h)
    return F.array_repeat(value.cast("double"), k)
