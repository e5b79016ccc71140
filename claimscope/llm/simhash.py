"""Near-duplicate documents by SimHash, compared exactly: no pair within the radius is missed.

Equal fingerprints collapse first. Two fingerprints that differ in at most r bits agree on one of r + 1
bands of their bits, and their population counts differ by at most r. So each fingerprint goes to the tile
of each band value and population count it can match in; a tile's fingerprints are compared block by
block with exclusive-or and bit counts, and tiles whose population counts are further apart never meet.
A tile reports a spanning set of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from claimscope.llm.components import components, local_components
from claimscope.llm.tables import stored

SEED = 42
BLOCK = 1024
SHINGLE_BATCH = 1 << 18


def fingerprint(text: str | None, words_in_shingle: int = 3) -> int:
    """64 bits; a bit is set where over half the text's shingle hashes (repeats included) have it set.

    Words are runs without ASCII white space, A-Z lower-cased. A text with fewer words than a shingle is
    one shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(words_in_shingle, len(words))
    starts, ends = starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), SHINGLE_BATCH):
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[i : i + SHINGLE_BATCH], ends[i : i + SHINGLE_BATCH], strict=True)], "<u8")
        ones += _bit_sums(hashes)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def _bit_sums(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set: bytes of eight one-bit counters add up 255 rows at a time."""
    sums = np.zeros(64, np.int64)
    for bit in range(8):
        ones = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        rows = np.add.reduceat(ones, np.arange(0, len(ones), 255))
        sums[bit::8] = rows.view(np.uint8).reshape(-1, 8).sum(0)
    return sums


def fingerprints(documents: DataFrame, words_in_shingle: int = 3) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t, words_in_shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), marks.view(np.int64)], ["doc_id", "bits"])

    return documents.select("doc_id", "text").mapInArrow(scan, "doc_id long, bits long")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sorted rows as (tile, bits, id) arrays that end where a tile ends."""
    rest: list[np.ndarray] = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        columns = [np.concatenate([r, c.to_numpy()]) for r, c in zip(rest, batch.columns, strict=True)]
        cut = int(np.searchsorted(columns[0], columns[0][-1])) if len(columns[0]) else 0
        if cut:
            yield tuple(c[:cut] for c in columns)
        rest = [c[cut:] for c in columns]
    if len(rest[0]):
        yield tuple(rest)


def _close(bits: np.ndarray, a: np.ndarray, b: np.ndarray, radius: int) -> np.ndarray:
    return np.bitwise_count(bits[a] ^ bits[b]) <= radius


def tile_links(tiles: np.ndarray, bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links (row, smaller row) of the fingerprints that share a tile and lie within the radius."""
    first = np.concatenate([[0], np.flatnonzero(np.diff(tiles)) + 1])
    size = np.diff([*first, len(tiles)])
    found = [np.zeros((2, 0), np.int64)]
    small = np.repeat(size <= 32, size)
    for step in range(1, 32):
        rows = np.flatnonzero((tiles[step:] == tiles[:-step]) & small[step:])
        if not len(rows):
            break
        rows = rows[_close(bits, rows, rows + step, radius)]
        found.append(np.stack([rows + step, rows]))
    for start, n in zip(first[size > 32].tolist(), size[size > 32].tolist(), strict=True):
        own, label = bits[start : start + n], np.arange(n)
        for i in range(0, n, BLOCK):
            for j in range(i, n, BLOCK):
                a, b = np.nonzero(np.bitwise_count(own[i : i + BLOCK, None] ^ own[None, j : j + BLOCK]) <= radius)
                new = label[a + i] != label[b + j]
                if new.any():
                    label = local_components(n, np.concatenate([np.arange(n), a[new] + i]), np.concatenate([label, b[new] + j]))
        rows = np.flatnonzero(label != np.arange(n))
        found.append(np.stack([rows, label[rows]]) + start)
    return tuple(np.concatenate(found, axis=1))


def links(marks: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints (id, bits) that differ in at most ``radius`` bits."""
    width = -(-64 // (radius + 1))
    bands = [F.struct(F.lit(k).alias("band"), F.shiftrightunsigned("bits", k * width).bitwiseAND((1 << min(width, 64 - k * width)) - 1 if width < 64 else -1).alias("value")) for k in range(radius + 1)]
    met = marks.select("id", "bits", F.explode(F.array(*bands)).alias("in")).select("id", "bits", "in.*", F.explode(F.sequence(F.bit_count("bits"), F.bit_count("bits") + radius)).alias("ones"))
    tiled = met.select(F.xxhash64("band", "value", "ones").alias("tile"), "bits", "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, bits, ids in _runs(batches):
            a, b = tile_links(tiles, bits.view(np.uint64), radius)
            yield pa.record_batch([ids[a], ids[b]], ["a", "b"])

    return tiled.repartition("tile").sortWithinPartitions("tile", "id").mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, words_in_shingle: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id): the smallest ``doc_id`` that a document's links lead to.

    Null and blank texts share fingerprint zero and are linked like any others. Rows without a ``doc_id``
    keep their fingerprint and the component it belongs to. An empty table gives no rows.
    """
    marks = stored(fingerprints(documents, words_in_shingle))
    distinct = stored(marks.groupBy("bits").agg(F.min("doc_id").alias("id")))
    found = components(links(distinct.where("id is not null"), radius))
    classes = distinct.join(found, distinct["id"] == found["node"], "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return marks.join(classes, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
