"""Exact global ranking without a single-task window.

A window ordered over all members puts every member of a period on one task. Instead, values
are first collapsed into *tie groups* - rows with the same value, split into a fixed number of
salted sub-groups by a hash of the row key so that a heavily repeated value never forms one huge
group - and the groups get their ascending offsets in two small steps:

1. each group falls in a bucket that is a monotone function of its value (a fine log scale);
   a running sum over the buckets of a partition (a few thousand rows at most) gives bucket
   offsets;
2. a running sum over the groups of one bucket, ordered by value then salt, gives the offset of
   each group inside its bucket.

Every member of a group has the same value, so ranks, running sums, top-k sums, interpolation
and rank-weighted sums all follow from ``(value, n, n_before, total_before)`` per group. The
order within a group of equal values is arbitrary but fixed, which changes none of these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS_PER_DOUBLING = 64
SALTS = 32
COUNT = T.DecimalType(20, 0)


def value_bucket(value: Column) -> Column:
    """A monotone (non-decreasing) integer bucket of a numeric value on a fine log scale."""
    d = value.cast("double")
    pos = F.floor(F.log2(d + F.lit(1.0)) * BUCKETS_PER_DOUBLING)
    neg = -F.floor(F.log2(F.lit(1.0) - d) * BUCKETS_PER_DOUBLING) - F.lit(1)
    return F.when(d >= 0, pos).otherwise(neg).cast("int")


def tie_groups(df: DataFrame, partition: list[str], value: str, key: str) -> DataFrame:
    """Ascending tie groups of ``value`` per ``partition``, with their offsets.

    Returns ``partition..., _bucket, value, _salt, n, total, n_before, total_before`` where
    ``n_before`` / ``total_before`` count and sum every row of the partition ordered before the
    group. ``key`` identifies rows (it only chooses the salt).
    """
    v = F.col(value)
    salted = df.select(
        *partition, v.alias(value), value_bucket(v).alias("_bucket"),
        F.pmod(F.xxhash64(F.col(key)), F.lit(SALTS)).alias("_salt"),
    )
    groups = salted.groupBy(*partition, "_bucket", value, "_salt").agg(
        F.count(F.lit(1)).alias("n"), F.sum(v).alias("total")
    )
    buckets = groups.groupBy(*partition, "_bucket").agg(F.sum("n").alias("bn"), F.sum("total").alias("bt"))
    before_bucket = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        *partition, "_bucket",
        F.coalesce(F.sum("bn").over(before_bucket), F.lit(0)).alias("bucket_n_before"),
        F.sum("bt").over(before_bucket).alias("bucket_total_before"),
    )
    before_group = (
        Window.partitionBy(*partition, "_bucket").orderBy(value, "_salt").rowsBetween(Window.unboundedPreceding, -1)
    )
    groups = groups.withColumn("group_n_before", F.coalesce(F.sum("n").over(before_group), F.lit(0))).withColumn(
        "group_total_before", F.sum("total").over(before_group)
    )
    zero = F.lit(0).cast(groups.schema["total"].dataType)
    return groups.join(buckets, [*partition, "_bucket"]).select(
        *partition, "_bucket", value, "_salt", "n", "total",
        (F.col("bucket_n_before") + F.col("group_n_before")).alias("n_before"),
        (F.coalesce("bucket_total_before", zero) + F.coalesce("group_total_before", zero)).alias("total_before"),
    )


def smallest_sum(groups: DataFrame, value: str, m: Column) -> Column:
    """Per group, its part of the sum of the ``m`` smallest values (an aggregate input)."""
    take = F.least(F.greatest(m - F.col("n_before"), F.lit(0)), F.col("n"))
    return F.col(value) * take.cast(COUNT)


def rank_weighted_sum(value: str) -> Column:
    """Per group, ``sum(rank * value)`` over its members with ranks ``n_before + 1 ..``."""
    n, o = F.col("n").cast(COUNT), F.col("n_before").cast(COUNT)
    ranks = n * o + (n * (n + F.lit(1)) / F.lit(2)).cast(COUNT)
    return F.col(value) * ranks


def ranked_rows(df: DataFrame, partition: list[str], value: str, key: str) -> DataFrame:
    """``df`` with ``rank``: 1-based ascending order of ``value`` per partition, ties by salt and key.

    Each row joins its tie group's offset and is numbered inside the group, whose size is bounded
    by the salting.
    """
    groups = tie_groups(df, partition, value, key).select(*partition, value, "_salt", "n_before")
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(key)), F.lit(SALTS)))
    within = Window.partitionBy(*partition, value, "_salt").orderBy(key)
    joined = salted.join(groups, [*partition, value, "_salt"])
    return joined.withColumn("rank", F.col("n_before") + F.row_number().over(within)).drop("_salt", "n_before")
