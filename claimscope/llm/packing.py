"""Packing documents into training sequences of a fixed length, by exact complements.

Lengths are at most the sequence length, so their histogram is small whatever the corpus holds. The plan
is made on the histogram: for the longest piece left, a gap is closed exactly by one, two or three other
lengths that are still available, as often as their counts allow; what no combination closes is filled
best-fit. Spark then numbers the pieces of each length and gives each the place the plan holds for it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.encoding import piece_encoder
from claimscope.llm.tables import stored

SLOT_ROWS = 5_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Each text's ids and ``end_id``, cut into ``capacity`` ids where longer; only the first piece may be shorter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        for batch in batches:
            ids, bounds = encoder.encode(batch.column("text"))
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            size = np.diff(bounds)
            pieces = -(-size // capacity)
            row = np.repeat(np.arange(len(size)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = size - (pieces - 1) * capacity
            start = np.where(piece > 0, first[row] + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, first[row])
            data, at = memoryview(ids.tobytes()), (bounds[row] + start) * 4
            sums = [zlib.crc32(data[a:b]) for a, b in zip(at.tolist(), (at + 4 * length).tolist(), strict=True)]
            yield pa.record_batch([batch.column("doc_id").take(pa.array(row)).cast(pa.int64()), piece.astype(np.int32), start, length, np.array(sums, np.int64)], ["doc_id", "piece", "start", "length", "ids_crc32"])
        pa.default_memory_pool().release_unused()  # the worker lives on and serves other stages

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """(how many sequences, the lengths in each) that hold every piece of a histogram of lengths."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []

    def take(lengths: tuple[int, ...]) -> None:
        kinds, each = np.unique(lengths, return_counts=True)
        n = int((left[kinds] // each).min())
        left[kinds] -= n * each
        plan.append((n, lengths))

    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1
            fill = _complement(left, capacity - longest)
            left[longest] += 1
            take((longest, *(_best_fit(left, longest, capacity) if fill is None else fill)))
    return plan


def _complement(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum to the gap exactly, the longest first."""
    if gap == 0:
        return ()
    if left[gap]:
        return (gap,)
    if pair := _pair(left, gap):
        return pair
    for a in np.flatnonzero(left[: gap - 1])[::-1].tolist():
        if 3 * a < gap:
            break
        left[a] -= 1
        pair = _pair(left, gap - a)
        left[a] += 1
        if pair:
            return (a, *pair)
    return None


def _pair(left: np.ndarray, gap: int) -> tuple[int, int] | None:
    if gap < 2:
        return None
    a = np.arange((gap + 1) // 2, gap)
    fits = np.flatnonzero((left[a] > 0) & (left[gap - a] > np.where(2 * a == gap, 1, 0)))
    return (int(a[fits[-1]]), int(gap - a[fits[-1]])) if len(fits) else None


def _best_fit(left: np.ndarray, first: int, capacity: int) -> list[int]:
    """Fill a sequence with the longest piece that fits, again and again."""
    free, used = left.copy(), []
    free[first] -= 1
    gap = capacity - first
    while gap and len(fits := np.flatnonzero(free[: gap + 1])):
        used.append(int(fits[-1]))
        free[fits[-1]] -= 1
        gap -= fits[-1]
    return used


def pack(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    A null or empty text is one piece of one id; rows without ``doc_id`` are packed like any other.
    An empty table gives no rows.
    """
    pieces = stored(token_pieces(documents, tokenizer, end_id, capacity))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # at most `capacity` rows
    plan = plan_sequences(counts, capacity)

    places: dict[int, list[tuple[int, int, int]]] = {}  # per length: (pieces placed so far, first sequence, offset)
    placed, sequence = dict.fromkeys(counts, 0), 0
    for n, lengths in plan:
        offset = 0
        for length in lengths:
            places.setdefault(length, []).append((placed[length], sequence, offset))
            placed[length] += n
            offset += length
        sequence += n
    tables = {length: np.array(rows, np.int64).T for length, rows in places.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.empty_like(length), np.empty_like(length)
            for kind in np.unique(length).tolist():
                rows = np.flatnonzero(length == kind)
                before, first, at = tables[kind]
                k = np.searchsorted(before, rank[rows], "right") - 1
                sequence[rows], offset[rows] = first[k] + rank[rows] - before[k], at[k]
            yield pa.record_batch([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:-1], "sequence_id", "offset"])

    slots = ceil(sum(counts.values()) / SLOT_ROWS) or 1
    slotted = pieces.withColumn("slot", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slots)))
    sizes = slotted.groupBy("length", "slot").agg(F.count("*").alias("n"))
    before = sizes.select("length", "slot", (F.sum("n").over(Window.partitionBy("length").orderBy("slot")) - F.col("n")).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "slot").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ranked = slotted.withColumn("own", own).join(before, ["length", "slot"]).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("own") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(place, f"{PIECES}, sequence_id long, offset long")
