"""Combining one-row aggregates with other frames.

Program-wide figures (all claimants, total member-months, the largest claim id) are global
aggregates: exactly one row, whatever the size of the data. ``merge_rows`` folds several of them
into one row by stacking them and aggregating once more. ``with_totals`` gives every row of a
frame the columns of such a one-row aggregate; the row is broadcast, and Spark plans the join as
a broadcast nested-loop join with that single row on its build side, so the cost is one pass
over the frame and the broadcast never grows with the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "_totals_key"


def merge_rows(*frames: DataFrame) -> DataFrame:
    """One row holding the columns of every one-row frame (a frame with no row gives nulls)."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in stacked.columns])


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Every row of ``df`` with the columns of ``totals``, a one-row global aggregate.

    Pass only a global aggregate (``df.agg(...)`` without grouping) or ``merge_rows`` of them:
    that is what bounds the broadcast to one row.
    """
    one = merge_rows(totals).withColumn(_KEY, F.lit(0))
    return df.withColumn(_KEY, F.lit(0)).join(F.broadcast(one), _KEY).drop(_KEY)
