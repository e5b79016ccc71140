"""Removing long repeated passages: every byte of a string that occurs anywhere else in the corpus.

Equal strings of ``LENGTH`` bytes pick the same anchor, the window's smallest hashed gram, so the windows of
a text fall into stretches that belong to one anchor each. A stretch that occurs twice as a whole is repeated
throughout; a gram that occurs once rules its stretch out. Only the borders of repeated passages are left.
There, eight neighbouring windows have most of their bytes in common. That common core becomes one symbol,
the few bytes around it stay as they are, and a suffix array over these short sequences finds the windows
that occur twice. Texts are compared by 64-bit hashes of the strings in question.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.tables import new_folder, remove, stored

LENGTH, GRAM, CELL = 200, 48, 8
BUNDLE = 4_000
BASE = 0x9E3779B97F4A7C15
BYTES = np.random.default_rng(3).integers(1, 2**63, 256, np.uint64)
SPANS = "text_key long, start long, stop long"


def suffix_array(symbols: Sequence[int]) -> array:
    """Order of the suffixes; the last symbol must be the smallest and occur once.

    Groups of suffixes with a common prefix are taken from the highest down. Each suffix finds the last
    one before it in a lower group; those found, most often found first, move to new groups just above
    their old ones. In the end a group holds the suffixes with one Lyndon prefix, and the order follows
    from left to right: each placed suffix places the one before it and whatever that one points to.
    All tables are arrays of 32-bit numbers, as one common core can bring a million symbols to one task.
    """
    n = len(symbols)
    order = array("i", np.argsort(symbols, kind="stable").astype(np.int32).tobytes())
    where, group, size = (array("i", [0]) * n for _ in range(3))
    start = 0
    for at, i in enumerate(order):
        if symbols[i] != symbols[order[start]]:
            start = at
        where[i], group[i] = at, start
        size[start] += 1
    lower, stop = array("i", [-1]) * n, n
    while stop:
        start = group[order[stop - 1]]
        pointed: dict[int, int] = {}
        for i in sorted(order[start:stop]) if stop - start > 1 else (order[start],):
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = lower[j]
            lower[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in pointed.items():
            moves.setdefault((-times, group[j]), []).append(j)
        for (_, old), moved in sorted(moves.items()) if len(moves) > 1 else moves.items():
            end = old + size[old]
            new = end - len(moved)
            if new == old:
                continue
            for j in moved:
                end -= 1
                other, at = order[end], where[j]
                order[at], order[end] = other, j
                where[other], where[j] = at, end
                group[j] = new
            size[old] -= len(moved)
            size[new] = len(moved)
        stop = start
    result, free, placed = array("i", [-1]) * n, array("i", range(n)), bytearray(n)
    result[0], placed[n - 1] = n - 1, True
    for at in range(n):
        i = result[at] - 1
        while i >= 0 and not placed[i]:
            result[free[group[i]]] = i
            free[group[i]] += 1
            placed[i] = True
            i = lower[i]
    return result


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    factors = np.full((2, n), [[BASE], [pow(BASE, -1, 2**64)]], np.uint64)
    factors[:, 0] = 1
    return tuple(np.cumprod(factors, axis=1, dtype=np.uint64))


class Hashes:
    """Hashes of any substrings of one text, from running sums."""

    def __init__(self, text: bytes):
        self.up, down = _powers(1 << max(17, len(text).bit_length()))
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(BYTES[np.frombuffer(text, np.uint8)] * down[: len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        x = (self.sums[stop] - self.sums[start]) * (self.up[start] if isinstance(start, np.ndarray) else self.up[: len(self.sums)][start])
        return mixed(x)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
    """(first window, last window, anchor, gram hash, hash of all the bytes) of each anchor's windows."""
    if len(text) < LENGTH:
        return None
    hashes = Hashes(text)
    grams = hashes.of(slice(0, len(text) - GRAM + 1), slice(GRAM, None))
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, windows = LENGTH - GRAM + 1, len(text) - LENGTH + 1
    rows = np.concatenate([ranked, np.full(-len(ranked) % width, 2**64 - 1, np.uint64)]).reshape(-1, width)
    ahead, behind = np.minimum.accumulate(rows, 1).ravel(), np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:windows], ahead[width - 1 : width - 1 + windows]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
    last = np.concatenate([first[1:] - 1, [windows - 1]])
    anchor = anchor[first]
    whole = mixed(hashes.of(first, last + LENGTH) + ((last - first) * LENGTH + anchor - first).astype(np.uint64))
    return first, last, anchor, grams[anchor], whole


def text_stretches(documents: DataFrame) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text"), strict=True):
                if found := stretches(bytes(text.as_buffer())):
                    first, last, anchor, gram, whole = found
                    rows.append((np.full(len(first), key), first << 16 | (last - first) << 8 | (anchor - first), gram.view(np.int64), whole.view(np.int64)))
            if rows:
                yield pa.record_batch([np.concatenate(c) for c in zip(*rows, strict=True)], ["text_key", "place", "gram", "whole"])

    return documents.mapInArrow(scan, "text_key long, place long, gram long, whole long")


def _around(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The CELL - 1 bytes from each position as one number."""
    value = np.zeros(len(at), np.int64)
    for k in range(CELL - 1):
        value = value << 8 | text[at + k]
    return value


def border_cells(wanted: DataFrame) -> DataFrame:
    """Cells of CELL neighbouring windows of the wanted stretches: common core, bytes before and after it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, value, places in zip(batch.column("text_key").to_pylist(), batch.column("text"), batch.column("places"), strict=True):
                text, place = bytes(value.as_buffer()), places.values.to_numpy()
                first, windows, shift = place >> 16, (place >> 8 & 255) + 1, (place & 255) % CELL
                start = first + shift - np.where(shift > 0, CELL, 0)
                cells = -(-(first + windows - start) // CELL)
                start = np.unique(np.repeat(start - CELL * (np.cumsum(cells) - cells), cells) + CELL * np.arange(cells.sum()))
                core = Hashes(text).of(start + CELL - 1, start + LENGTH)
                padded = np.pad(np.frombuffer(text, np.uint8), CELL).astype(np.int64)
                low, high = np.maximum(-start, 0), np.minimum(len(text) - LENGTH - start, CELL - 1)
                yield pa.record_batch(
                    [core.view(np.int64), _around(padded, start + CELL), _around(padded, start + LENGTH + CELL), np.full(len(start), key), (start + CELL) << 8 | low << 4 | high],
                    ["core", "before", "after", "text_key", "cell"],
                )

    return wanted.mapInArrow(cut, "core long, before long, after long, text_key long, cell long")


def repeated_windows(core: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """For distinct cells sorted by core: which of each cell's windows occur in another cell too."""
    row = 2 * CELL
    symbols = np.ones((len(core), row), np.int64)  # the last of each row parts it from the next
    for k in range(CELL - 1):
        shift = 8 * (CELL - 2 - k)
        symbols[:, k], symbols[:, CELL + k] = (before >> shift & 255) + 2, (after >> shift & 255) + 2
    symbols[:, CELL - 1] = np.cumsum(np.concatenate([[0], np.diff(core) != 0])) + 258
    flat = np.concatenate([symbols.ravel(), [0]])
    order = np.array(suffix_array(array("q", flat.tobytes())), np.int64)
    order = order[order % row < CELL]
    order = order[order < len(core) * row]
    runs = flat[order[:, None] + np.arange(CELL)]
    same = (runs[1:] == runs[:-1]).all(1)
    found = np.zeros(len(core) * row, bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found.reshape(-1, row)[:, :CELL]


def _found_windows(columns: list[np.ndarray]) -> pa.RecordBatch:
    """Repeated windows of cells sorted by (core, before, after), whole cores only."""
    core, before, after, key, cell = columns
    new = np.concatenate([[True], (np.diff(core) != 0) | (np.diff(before) != 0) | (np.diff(after) != 0)])
    kind = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    windows = np.repeat((np.bincount(kind) > 1)[:, None], CELL, axis=1)
    alone = np.diff(core[first]) != 0
    alone = np.concatenate([[True], alone]) & np.concatenate([alone, [True]])
    several = np.flatnonzero(~alone)
    group = np.searchsorted(np.unique(core[first[several]]), core[first[several]])
    ends = np.flatnonzero(np.diff(group, append=-1)) + 1
    a = 0
    for b in ends.tolist():
        if b - a >= BUNDLE or b == ends[-1]:
            some = first[several[a:b]]
            windows[several[a:b]] |= repeated_windows(core[some], before[some], after[some])
            a = b
    at, offset = np.nonzero(windows[kind])
    ok = (offset >= (cell[at] >> 4 & 15)) & (offset <= (cell[at] & 15))
    at, offset = at[ok], offset[ok]
    start = (cell[at] >> 8) - CELL + offset
    joins = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 0) | (np.diff(start) != 1)])) if len(at) else np.zeros(0, np.int64)
    last = np.concatenate([joins[1:], [len(at)]])[: len(joins)] - 1
    return pa.record_batch([key[at[joins]], start[joins], start[last] + LENGTH], ["text_key", "start", "stop"])


def border_spans(cells: DataFrame) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            core = batch.column("core").to_numpy()
            if not len(core):
                continue
            cut = int(np.searchsorted(core, core[-1]))
            if cut or (kept and kept[-1].column("core")[-1].as_py() != core[0]):
                kept.append(batch.slice(0, cut))
                if sum(b.num_rows for b in kept):
                    yield _found_windows([np.concatenate(c) for c in zip(*([x.to_numpy() for x in b.columns] for b in kept), strict=True)])
                kept = []
            kept.append(batch.slice(cut))
        if kept:
            yield _found_windows([np.concatenate(c) for c in zip(*([x.to_numpy() for x in b.columns] for b in kept), strict=True)])

    return cells.repartition("core").sortWithinPartitions("core", "before", "after").mapInArrow(search, SPANS)


def repeated_spans(keyed: DataFrame) -> DataFrame:
    """(text_key, spans): the repeated byte ranges of each text (text_key, text), overlaps included."""
    spark = keyed.sparkSession
    folder = new_folder(spark)
    grams = text_stretches(keyed).select("gram").groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    grams = stored(grams, f"{folder}/grams")
    places = stored(text_stretches(keyed).join(grams, "gram", "semi"), f"{folder}/places")
    wholes = places.groupBy("gram", "whole").agg(F.count("*").alias("n"), F.min(F.struct("text_key", "place")).alias("one"))
    wholes = stored(wholes, f"{folder}/wholes")
    first, windows = F.shiftright("place", 16), F.shiftright("place", 8).bitwiseAND(255)
    inside = places.join(wholes.where("n > 1").select("whole"), "whole", "semi")
    inside = inside.select("text_key", first.alias("start"), (first + windows + LENGTH).alias("stop"))

    open_grams = wholes.groupBy("gram").agg(F.count("*").alias("kinds"), F.min("n").alias("rarest")).where("kinds > 1 and rarest = 1")
    wanted = wholes.join(open_grams, "gram", "semi").select("one.*").groupBy("text_key").agg(F.collect_list("place").alias("places"))
    texts = keyed.groupBy("text_key").agg(F.first("text").alias("text"))
    borders = border_spans(border_cells(texts.join(wanted, "text_key")))
    spans = stored(inside.unionByName(borders).groupBy("text_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans")))
    remove(spark, folder)
    return spans


def _with_spans(documents: DataFrame) -> tuple[DataFrame, str]:
    """The documents with their texts' repeated spans in one more column, whose name comes second."""
    key, spans = (f"{name}_{len(documents.columns)}_of_text" for name in ("key", "spans"))
    text = F.coalesce("text", F.lit(""))
    found = repeated_spans(documents.select(F.xxhash64(text).alias("text_key"), text.alias("text")))
    found = found.select(F.col("text_key").alias(key), F.col("spans").alias(spans))
    return documents.withColumn(key, F.xxhash64(text)).join(found, key, "left").select(*documents.columns, spans), spans


def remove_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every document, ``kept`` being the bytes that stay.

    Every byte goes that a ``LENGTH``-byte string covers which also starts elsewhere, in this document or
    another. Null texts are empty; texts under ``LENGTH`` bytes stay as they are.
    """
    marked, spans = _with_spans(documents.select("doc_id", "text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_without(text, found) for text, found in zip(batch.column("text"), batch.column(spans), strict=True)]
            columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return marked.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def strip_repeats(documents: DataFrame) -> DataFrame:
    """The same documents with repeated passages cut out of ``text``; a character cut in two goes whole."""
    marked, spans = _with_spans(documents)
    columns = documents.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_without(text, found)[3].decode("utf-8", "ignore") if text.is_valid else None for text, found in zip(batch.column("text"), batch.column(spans), strict=True)]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).select(columns)

    return marked.mapInArrow(cut, documents.schema)


def _without(value: pa.Scalar, found: pa.Scalar) -> tuple[int, int, int, bytes]:
    """(bytes, bytes removed, runs removed, what stays) of one text."""
    text, spans = bytes(value.as_buffer()) if value.is_valid else b"", found.values
    if spans is None or not len(spans):
        return len(text), 0, 0, text
    edges = np.bincount(spans.field("start").to_numpy(), minlength=len(text) + 1) - np.bincount(spans.field("stop").to_numpy(), minlength=len(text) + 1)
    gone = np.cumsum(edges)[:-1] > 0
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
    return len(text), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum()), kept

