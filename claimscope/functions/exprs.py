"""Reusable column expressions.

Conventions that hold throughout the library:

* money stays decimal until the final division, so sums are exact; rates are doubles;
* a division by zero or by null gives null (``try_divide``), never an error or infinity;
* an empty or all-null money sum is 0.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUM_MONEY = T.DecimalType(28, 2)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; null when ``den`` is 0 or either side is null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def growth(current: str | Column, prior: str | Column) -> Column:
    """``current / prior - 1``; null without a prior or when the prior is 0."""
    return ratio(current, prior) - F.lit(1.0)


def capped(amount: str | Column, cap: int | Decimal) -> Column:
    """The amount capped at ``cap`` per row; null stays null (``least`` alone would give the cap)."""
    a = col(amount)
    return F.when(a.isNull(), F.lit(None)).otherwise(F.least(a, F.lit(Decimal(cap)).cast(T.DecimalType(18, 2))))


def decimal_sum(amount: str | Column) -> Column:
    """Exact sum of a money column as ``decimal(28,2)``; 0 when there is nothing to add."""
    return F.coalesce(F.sum(col(amount)), F.lit(Decimal(0))).cast(SUM_MONEY)


def month_label(date: str | Column) -> Column:
    """``YYYY-MM`` of a date."""
    return F.date_format(col(date), "yyyy-MM")


def month_ordinal(label: str | Column) -> Column:
    """``year * 12 + month`` of a ``YYYY-MM`` label (null when unreadable)."""
    c = col(label)
    y = F.substring(c, 1, 4).try_cast("int")
    m = F.substring(c, 6, 2).try_cast("int")
    ok = (F.length(c) == 7) & (F.substring(c, 5, 1) == "-") & m.between(1, 12)
    return F.when(ok, y * 12 + m - 1)


def ordinal_label(ordinal: str | Column) -> Column:
    """Inverse of ``month_ordinal``."""
    o = col(ordinal)
    return F.format_string("%04d-%02d", F.floor(o / 12).cast("int"), (F.pmod(o, F.lit(12)) + 1).cast("int"))


def seeded_unit(key: str | Column, seed: int, salt: str = "") -> Column:
    """A repeatable pseudo-random number in [0, 1) from a row key and a seed.

    It depends only on the key's value, so results do not change with partitioning, row order or
    reruns. ``salt`` gives independent draws for different purposes from the same key.
    """
    h = F.xxhash64(F.lit(seed), F.lit(salt), col(key))
    return (F.pmod(h, F.lit(1 << 30)).cast("double")) / F.lit(float(1 << 30))


def text_or_null(c: str | Column) -> Column:
    return col(c).cast("string")
