"""Short test items inside long documents: containment search with MinHash sketches, exact in the end.

A document holds an item if it has at least ``threshold`` of the item's distinct word shingles. Items are
partitioned by size; each size class has its own sketch length, long enough that a document which holds
an item must share a known number of the item's smallest shingle hashes, however long the document is.
Those that do are verified on the item's whole shingle set. An item shorter than a shingle is held by the
documents that have its words in a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, floor

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_TEXT_BYTES = 8 << 20
SLICE_BYTES = 16 << 20
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"  # scripts that don't part words by spaces


def _words(texts: pa.Array) -> pa.Array:
    """Lower-cased runs of letters, marks and digits, characters where words have no spaces; a list per text."""
    parted = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string())), UNSPACED, r" \1 ")
    plain = pc.replace_substring_regex(parted, r"[^\p{L}\p{M}\p{N}]+", " ")
    return pc.split_pattern(pc.utf8_trim_whitespace(plain), " ")


class ItemIndex:
    """Sketches and whole shingle sets of one block of test items."""

    def __init__(self, item_ids: list[int], texts: list[str], width: int, threshold: float, short_items: bool = False):
        self.width, self.threshold = width, threshold
        words = _words(pa.array(texts, pa.string()))
        self.vocabulary = words.flatten().unique()
        self.factors = np.random.default_rng(7).integers(1, 2**63, width, np.uint64) | np.uint64(1)
        owner, hashes = self._hashes(words, width)
        n_words = pc.list_value_length(words).to_numpy(zero_copy_only=False) * (pc.list_element(words, 0).to_numpy(zero_copy_only=False) != "")
        self.short = {}
        for n in range(1, width if short_items else 1):
            rows = np.flatnonzero(n_words == n)
            if len(rows):
                at, sequences = self._hashes(words.take(pa.array(rows)), n)
                self.short[n] = self._by_hash(sequences, rows[at])
        self.sizes = np.bincount(owner, minlength=len(texts))
        self.item_ids = np.array(item_ids, np.int64)
        missing = np.array([floor((1 - threshold) * n + 1e-9) for n in self.sizes])
        size_class = np.frexp(np.maximum(self.sizes, 1))[1]
        lengths = {c: 2 * int(missing[size_class == c].max()) + 1 for c in np.unique(size_class).tolist()}
        sketch = np.minimum([lengths[c] for c in size_class.tolist()], self.sizes) if len(texts) else self.sizes
        self.needed = sketch - missing
        rank = np.arange(len(owner)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        in_sketch = rank < sketch[owner]
        self.sketches, self.whole = self._by_hash(hashes[in_sketch], owner[in_sketch]), self._by_hash(hashes, owner)

    def _hashes(self, words: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, hash) of each row's different shingles of known words."""
        codes, row = self._shingles(words, width)
        pairs = np.unique(np.stack([row.astype(np.uint64), self._hash(codes)]), axis=1) if len(row) else np.zeros((2, 0), np.uint64)
        return pairs[0].astype(np.int64), pairs[1]

    def _shingles(self, words: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Vocabulary codes of each shingle that has only known words, and the row it is in."""
        bounds = words.offsets.to_numpy()
        bounds = bounds - bounds[0]
        known = pc.fill_null(pc.index_in(words.flatten(), value_set=self.vocabulary), -1).to_numpy(zero_copy_only=False)
        n = len(known) - width + 1
        if n <= 0:
            return np.zeros((0, width), np.int64), np.zeros(0, np.int64)
        at = np.ones(n, bool)
        for k in range(width):
            at &= known[k : k + n] >= 0
        at = np.flatnonzero(at)
        row = np.searchsorted(bounds, at, "right") - 1
        inside = at + width <= bounds[row + 1]
        at, row = at[inside], row[inside]
        return known[at[:, None] + np.arange(width)], row

    def _hash(self, codes: np.ndarray) -> np.ndarray:
        x = ((codes.astype(np.uint64) + np.uint64(1)) * self.factors[: codes.shape[1]]).sum(1, dtype=np.uint64)
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        return x ^ (x >> np.uint64(29))

    @staticmethod
    def _by_hash(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(hashes, kind="stable")
        return hashes[order], owner[order]

    @staticmethod
    def _met(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, item, how many of the item's hashes in the table are among the row's)."""
        low, high = (np.searchsorted(table[0], hashes, side) for side in ("left", "right"))
        n = high - low
        entry = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
        pairs, counts = np.unique(np.stack([np.repeat(row, n), table[1][entry]]), axis=1, return_counts=True)
        return pairs[0], pairs[1], counts

    def search(self, texts: pa.Array) -> list[tuple[int, int, float]]:
        """(row, item_id, containment) of every item that a text holds."""
        words, held = _words(texts), []
        for n, table in self.short.items():
            row, hashes = self._hashes(words, n)
            if len(row):
                rows, items, _ = self._met(table, hashes, row)
                held += [(r, i, 1.0) for r, i in zip(rows.tolist(), self.item_ids[items].tolist(), strict=True)]
        row, hashes = self._hashes(words, self.width)
        if not len(row):
            return held
        found, item, shared = self._met(self.sketches, hashes, row)
        likely = shared >= self.needed[item]
        candidates = set(zip(found[likely].tolist(), item[likely].tolist(), strict=True))
        some = np.isin(row, found[likely])
        rows, items, shared = self._met(self.whole, hashes[some], row[some])
        share = shared / self.sizes[items]
        return held + [(r, int(self.item_ids[i]), s) for r, i, s in zip(rows.tolist(), items.tolist(), share.tolist(), strict=True) if s >= self.threshold - 1e-9 and (r, i) in candidates]


def contained_items(documents: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8, short_items: bool = False) -> DataFrame:
    """(doc_id, item_id, containment) of each test item that a document holds.

    Items are taken in blocks of bounded size, each searched for in all documents. An item with fewer
    words than a shingle is searched for only with ``short_items``: a common word or two say little about
    where a document comes from. Null texts and those without a word match nothing.
    """
    items = items.select(F.col("item_id").cast("long"), "text").where("text is not null and item_id is not null").distinct()
    blocks = ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_TEXT_BYTES)
    found = documents.sparkSession.createDataFrame([], "doc_id long, item_id long, containment double")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().to_pandas()
        if len(rows):
            index = ItemIndex(rows["item_id"].tolist(), rows["text"].tolist(), width, threshold, short_items)
            found = found.unionByName(documents.select("doc_id", "text").mapInArrow(_searcher(index), found.schema))
    return found.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def _searcher(index: ItemIndex):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch.column("text"), batch.column("doc_id").cast(pa.int64())
            sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
            cuts = np.unique([0, *np.searchsorted(sizes, np.arange(SLICE_BYTES, sizes[-1] + 1 if len(sizes) else 0, SLICE_BYTES)), len(texts)]).tolist()
            for a, b in zip(cuts, cuts[1:], strict=False):
                rows = index.search(texts.slice(a, b - a))
                yield pa.RecordBatch.from_pandas(pd.DataFrame({"doc_id": ids.take(pa.array([a + r for r, _, _ in rows], pa.int64())).to_pandas(integer_object_nulls=True), "item_id": [i for _, i, _ in rows], "containment": [s for _, _, s in rows]}), pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("containment", pa.float64())]), preserve_index=False)

    return search
