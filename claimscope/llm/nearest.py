"""Nearest neighbours of vectors along shifted Hilbert curves, then proven.

Vectors are projected onto a few random directions, shifted, and ordered along a Hilbert curve; several
such curves are range-partitioned in Spark. On each, a query meets the window of keys around its own, and
the merged windows bound how far its k-th neighbour can be. Evenly spread high-dimensional vectors have
neighbours all over a curve, so the windows alone miss many there. The first curve's consecutive rows form
tiles with a centre and a radius, and every tile that may hold a vector within a query's bound is searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.tables import stored

CURVES, DIRECTIONS, BITS = 4, 8, 7
WINDOW = 256
TILE = 1024
SAMPLE_ROWS = 10_000
QUERY_BLOCK = 8_192
FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of cell coordinates below 2 ** bits."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        top, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            inverted = (x[i] & top) > 0
            swapped = np.where(inverted, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inverted, low, swapped)
            x[i] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flips
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> level & 1)
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def nearest_rows(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, row, distance) of each query's k nearest vectors but itself; ties go to the smaller id."""
    rough = (queries**2).sum(1)[:, None] - 2 * queries @ vectors.T + (vectors**2).sum(1)
    rough[query_ids[:, None] == ids] = np.inf
    slack = 1e-9 * (1 + (queries**2).sum(1) + (vectors**2).sum(1).max(initial=0))
    last = np.partition(rough, k - 1, axis=1)[:, k - 1] if k <= len(ids) else np.full(len(queries), np.inf)
    q, v = np.nonzero((rough <= (last + slack)[:, None]) & np.isfinite(rough))
    distance = np.sqrt(((queries[q] - vectors[v]) ** 2).sum(1))
    order = np.lexsort((ids[v], distance, q))
    q, v, distance = q[order], v[order], distance[order]
    first = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[first], v[first], distance[first]


def _found(query_ids: np.ndarray, ids: np.ndarray, found: tuple) -> pa.RecordBatch:
    q, v, distance = found
    return pa.record_batch([query_ids[q], ids[v], distance], ["query_id", "vec_id", "score"])


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Vectors with only finite components, not all zero, of the commonest dimension, each row once."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding").where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    sizes = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (sizes["n"] if sizes else 0))


def along_curves(vectors: DataFrame) -> DataFrame:
    """Every vector once per curve with its key; directions and scale are fitted on a bounded sample."""
    share = min(1.0, SAMPLE_ROWS / max(vectors.count(), 1))
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(share * (1 << 30))).toArrow().to_pandas()
    fitted = np.array(sample["embedding"].tolist(), float).reshape(len(sample), -1 if len(sample) else 0)
    middle, scale = (fitted.mean(0), 3 * fitted.std(0).mean() + 1e-12) if len(fitted) else (0.0, 1.0)
    random = np.random.default_rng(11)

    size = max(fitted.shape[1], 1)
    curves = [(random.normal(size=(size, DIRECTIONS)) / np.sqrt(size), random.uniform(-0.1, 0.1, DIRECTIONS)) for _ in range(CURVES)]

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("embedding"))
            for curve, (directions, shift) in enumerate(curves if len(x) else []):
                y = ((x - middle) @ directions * np.sqrt(len(directions)) / scale + 1) / 2 + shift
                keys = hilbert_keys((np.clip(y, 0, 1 - 1e-9) * (1 << BITS)).astype(np.int64), BITS)
                yield pa.record_batch([np.full(len(keys), curve, np.int32), keys, *batch.columns], ["curve", "key", "vec_id", "embedding"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.mapInArrow(key, f"curve int, key long, vec_id long, embedding {kind}")


def nearest_neighbours(embeddings: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest of each vector whose id is divisible by ``every``.

    A vector that is null, zero or not finite, or of another dimension than most, takes no part. Where two
    rows have one id, they count as one vector if equal; a query never finds its own id.
    """
    curves = along_curves(usable_vectors(embeddings))
    ordered = stored(curves.repartitionByRange("curve", "key").sortWithinPartitions("curve", "key", "vec_id"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, x, curve = batch.column("vec_id").to_numpy(), _matrix(batch.column("embedding")), batch.column("curve").to_numpy()
            for at in range(0, len(ids), WINDOW):
                around = slice(max(0, at - WINDOW), at + 2 * WINDOW)
                own = np.flatnonzero(ids[at : at + WINDOW] % every == 0) + at
                for c in np.unique(curve[own]):
                    near, mine = np.flatnonzero(curve[around] == c) + around.start, own[curve[own] == c]
                    yield _found(ids[mine], ids[near], nearest_rows(x[mine], ids[mine], x[near], ids[near], k))

    found = _best(ordered.select("vec_id", "embedding", "curve").mapInArrow(windows, FOUND), k)
    bounds = found.groupBy("query_id").agg(F.when(F.count("*") == k, F.max("score")).alias("bound"))
    vectors = ordered.where("curve = 0").select("vec_id", "embedding")
    queries = vectors.where(F.col("vec_id") % every == 0).join(bounds, F.col("vec_id") == F.col("query_id"), "left").select("vec_id", "embedding", "bound")
    queries = stored(queries)
    blocks = ceil(queries.count() / QUERY_BLOCK)
    results = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().to_pandas()
        proven = vectors.mapInArrow(_tile_search(np.array(rows["embedding"].tolist(), float), rows["vec_id"].to_numpy(), rows["bound"].fillna(np.inf).to_numpy(float), k), FOUND)
        best = _best(proven, k)
        best = stored(best) if blocks > 1 else best
        results = best if results is None else results.unionByName(best)
    if results is None:
        results = found
    return results.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def _tile_search(queries: np.ndarray, query_ids: np.ndarray, bounds: np.ndarray, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, x = batch.column("vec_id").to_numpy(), _matrix(batch.column("embedding"))
            for at in range(0, len(ids), TILE):
                tile = x[at : at + TILE]
                centre = tile.mean(0)
                radius = np.sqrt(((tile - centre) ** 2).sum(1).max())
                near = np.flatnonzero(np.sqrt(((queries - centre) ** 2).sum(1)) - radius <= bounds * (1 + 1e-9) + 1e-9)
                if len(near):
                    q, v, distance = nearest_rows(queries[near], query_ids[near], tile, ids[at : at + TILE], k)
                    within = distance <= bounds[near[q]] * (1 + 1e-12)
                    yield _found(query_ids[near], ids[at : at + TILE], (q[within], v[within], distance[within]))

    return search
