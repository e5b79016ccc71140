"""Dividing documents into shards of near equal bytes by a histogram sort.

Documents are ordered by a hash of their text, so equal texts stay together and sources mix. Boundaries of the
shards are found on a narrow table of keys and sizes: each round counts the exact bytes in evenly spaced ranges of
the keys around every boundary still open, and looks closer only where a boundary falls. A boundary that falls among
copies of one text is refined by the documents' own hashes. Only then do the documents move, once.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.tables import new_folder, remove, stored

KEYS = ("text_key", "row_key")
HIGHEST = 2**62 - 1


class Gap(NamedTuple):
    """A range of keys in which a boundary is sought: ``low`` to ``high`` in the column after the ``fixed`` ones."""

    fixed: tuple[int, ...]
    low: int
    high: int
    below: int  # bytes of all rows with smaller keys


def _key(*columns: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 2)


def _range(gap: Gap, index: int, probes: int) -> Column:
    """Which of the gap's ranges a row falls in, with its key there; null outside the gap."""
    key, step = KEYS[len(gap.fixed)], -(-(gap.high - gap.low + 1) // probes)
    inside = reduce(Column.__and__, [F.col(k) == v for k, v in zip(KEYS, gap.fixed, strict=False)], F.col(key).between(gap.low, gap.high))
    return F.when(inside, F.struct(F.lit(index).alias("gap"), F.expr(f"({key} - {gap.low}L) div {step}L").alias("range"), F.col(key).alias("key")))


def boundaries(rows: DataFrame, shards: int, tolerance: float, probes: int = 1024) -> list[tuple[int, ...]]:
    """The key at which each shard but the first begins, for rows of (text_key, row_key, size).

    A boundary is settled once the bytes before it are within ``tolerance`` of a shard from its exact share, or once
    a single row lies across it. A round returns at most ``probes`` sums for every open boundary.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    slack, found = tolerance * total / shards, {}
    sought = {Gap((), 0, HIGHEST, 0): [total * k / shards for k in range(1, shards)]} if total else {}
    while sought:
        inside = F.coalesce(*[_range(gap, i, probes) for i, gap in enumerate(sought)])
        counts = rows.select("size", inside.alias("in")).where("in is not null").groupBy("in.gap", "in.range").agg(
            F.sum("size").alias("bytes"), F.min("in.key").alias("low"), F.max("in.key").alias("high")).collect()
        closer: dict[Gap, list[float]] = {}
        for i, (gap, shares) in enumerate(sought.items()):
            ranges = sorted((r for r in counts if r["gap"] == i), key=lambda r: r["range"])
            ends = list(accumulate((r["bytes"] for r in ranges), initial=gap.below))
            for share in shares:
                at = next(j for j, end in enumerate(ends[1:]) if end >= share or j == len(ranges) - 1)
                low, high, before, after = ranges[at]["low"], ranges[at]["high"], share - ends[at], ends[at + 1] - share
                last = low == high and len(gap.fixed) + 1 == len(KEYS)
                if last or min(before, after) <= slack:
                    found[share] = (*gap.fixed, low if before <= after else high + 1)
                elif low == high:
                    closer.setdefault(Gap((*gap.fixed, low), 0, HIGHEST, ends[at]), []).append(share)
                else:
                    closer.setdefault(Gap(gap.fixed, low, high, ends[at]), []).append(share)
        sought = closer
    return [found[share] for share in sorted(found)]


def _reached(boundary: tuple[int, ...], keys: tuple[Column, ...]) -> Column:
    """Whether a row's keys are at or after a boundary."""
    key, rest = keys[0], boundary[1:]
    return (key > boundary[0]) | ((key == boundary[0]) & _reached(rest, keys[1:])) if rest else key >= boundary[0]


def shard_by_bytes(documents: DataFrame, shards: int = 24, tolerance: float = 0.001, parts: int = 256) -> DataFrame:
    """The documents with ``size``, ``shard``, ``part`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus 8 (for the end mark), 8 for a null text. A shard's documents have the slots 0, 1, 2, ... in a
    shuffled order that depends on their ids and texts alone; ``part`` is the piece of the shard that holds the slot,
    so no task takes a whole shard. Equal texts share a shard unless a boundary has to divide them. Rows equal in id
    and text can't be told apart and always stay together. Columns of ``documents`` with a result's name give way
    to it. An empty table gives no rows.
    """
    spark, keys = documents.sparkSession, (_key("text"), _key("doc_id", "text"))
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long")
    part = lambda key: F.expr(f"{key} div {-(-(HIGHEST + 1) // parts)}L").cast("int")
    folder = new_folder(spark)
    narrow = stored(documents.select(*[k.alias(n) for k, n in zip(keys, KEYS, strict=True)], size.alias("size")), folder)
    starts = boundaries(narrow, shards, tolerance)
    shard = lambda own: reduce(add, [_reached(b, own).cast("int") for b in starts], F.lit(0))
    counts = narrow.groupBy(shard(tuple(map(F.col, KEYS))).alias("shard"), part("row_key").alias("part")).agg(F.count("*").alias("n"))
    before = stored(counts.select("shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("before")))
    remove(spark, folder)

    kept = [c for c in documents.columns if c not in ("size", "shard", "part", "slot")]
    placed = documents.select(*kept, size.alias("size"), shard(keys).alias("shard"), keys[1].alias("slot"))
    placed = placed.withColumn("part", part("slot"))
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy("slot", "doc_id")) - 1
    first = F.broadcast(before)  # at most `shards` times `parts` rows
    return placed.withColumn("slot", own).join(first, ["shard", "part"]).select(*kept, "size", "shard", "part", (F.col("slot") + F.col("before")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files per shard; the documents go to disk in slot order, as they were dealt out."""
    sharded.write.partitionBy("shard").parquet(path)
