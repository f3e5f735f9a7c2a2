"""Lenient text parsing as column expressions.

Export columns arrive as text: numbers may carry currency signs, thousands
separators or junk, dates come in several layouts. These helpers turn them
into typed values without ever raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal numeral: digits with an optional fraction.
NUMERAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A quantity written as 0- followed by zero-padded digits means zero.
ZERO_DASH_PATTERN = r"^0-0[0-9]+$"
ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def strip_ws(c: Column) -> Column:
    """Trim white space (not only spaces) from both ends."""
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def numeral(c: Column) -> Column:
    """Value of a whole-text decimal numeral, else null."""
    return F.when(c.rlike(NUMERAL_PATTERN), c.try_cast("double"))


def numeral_or_zero(c: Column) -> Column:
    """Numeral value, or 0 for empty, junk or null text."""
    return F.coalesce(numeral(c), F.lit(0.0))


def quantity_units(c: Column) -> Column:
    """Sales quantity: ``0-0…`` is 0, otherwise the numeral rule."""
    return F.when(c.rlike(ZERO_DASH_PATTERN), F.lit(0.0)).otherwise(numeral_or_zero(c))


def money(c: Column) -> Column:
    """Money text such as ``$1,234.50``: drop ``$`` and ``,``, then the numeral rule."""
    return numeral_or_zero(F.translate(c, "$,", ""))


def _first_date(c: Column) -> Column:
    """The first 10 characters as a date. A cast reads them many times faster than a date pattern does."""
    return F.substring(c, 1, 10).try_cast("date")


def iso_date_prefix(c: Column) -> Column:
    """Date of the first 10 characters when they are a valid yyyy-MM-dd date."""
    return F.when(c.rlike(ISO_DATE_PREFIX), _first_date(c))


def strict_sale_date(c: Column, lo: str = "2022-01-01", hi: str = "2024-12-31") -> Column:
    """A yyyy-MM-dd date, optionally followed by 'T…', within [lo, hi]; else null."""
    d = _first_date(c)
    return F.when(d.between(F.lit(lo).cast("date"), F.lit(hi).cast("date")) & c.rlike(ISO_DATE_PREFIX + r"(T.*)?$"), d)
