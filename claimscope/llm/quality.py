"""Quality score of documents: gradient-boosted trees over histograms of document statistics.

Statistics are computed once for every whole text. The trees are complete binary trees kept in flat
arrays (feature, threshold, leaf value), so a batch of documents walks down each tree in a few numpy steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.tables import stored

BINS, DEPTH, TREES, RATE, LEAST_WEIGHT = 48, 4, 80, 0.15, 1.0
SAMPLE_ROWS = 60_000


def statistics(text: str | None) -> list[float]:
    """Sizes, character classes and repetition of one text; an empty or null text has all of them at 0."""
    text = text or ""
    words, lines = text.split(), text.split("\n")
    n, w = max(len(text), 1), max(len(words), 1)
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    b = max(int(counts.sum()), 1)
    letters, upper = counts[97:123].sum(), counts[65:91].sum()
    return [
        np.log1p(len(text)), np.log1p(len(words)), len(text) / w, len(lines) / w,
        letters / b, upper / b, upper / (upper + letters + 1), counts[48:58].sum() / b, counts[128:].sum() / b,
        (counts[44] + counts[46]) / b, counts[33] / b, counts[124] / b,
        (counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum() - counts[44] - counts[46]) / b,
        len(set(words)) / w, sum(map(eq, words, words[1:])) / w, len(set(lines)) / len(lines),
        max(map(len, words), default=0), n / len(lines),
    ]


def document_statistics(documents: DataFrame) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(t) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "stats"])

    return documents.select("doc_id", "text").mapInArrow(scan, "doc_id long, stats array<double>")


class BoostedTrees:
    """Logistic gradient boosting; a node's children in the flat arrays are 2i + 1 and 2i + 2."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        positive = (y.sum() + 1) / (len(y) + 2)
        self.base = float(np.log(positive / (1 - positive)))
        self.features, self.thresholds, self.leaves = (np.zeros((0, n)) for n in (2**DEPTH - 1, 2**DEPTH - 1, 2**DEPTH))
        if len(np.unique(y)) == 2:
            edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
            binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T, strict=True)], axis=1)
            trees, raw = [], np.full(len(y), self.base)
            for _ in range(TREES):
                p = 1 / (1 + np.exp(-raw))
                tree, gain = self._grow(binned, edges, p - y, p * (1 - p))
                trees.append(tree)
                raw += gain
            self.features, self.thresholds, self.leaves = (np.stack(a) for a in zip(*trees, strict=True))
        self.features = self.features.astype(np.int64)

    @staticmethod
    def _grow(binned: np.ndarray, edges: list[np.ndarray], slope: np.ndarray, curve: np.ndarray):
        rows, columns = binned.shape
        feature, threshold = np.zeros(2**DEPTH - 1), np.full(2**DEPTH - 1, np.inf)
        node = np.zeros(rows, np.int64)
        for depth in range(DEPTH):
            nodes = 2**depth
            cell = ((node[:, None] * columns + np.arange(columns)) * BINS + binned).ravel()
            g, h = (np.bincount(cell, np.repeat(v, columns), nodes * columns * BINS).reshape(nodes, columns, BINS).cumsum(2) for v in (slope, curve))
            left, all_g, all_h = h[:, :, :-1], g[:, :, -1:], h[:, :, -1:]
            score = g[:, :, :-1] ** 2 / (left + 1) + (all_g - g[:, :, :-1]) ** 2 / (all_h - left + 1) - all_g**2 / (all_h + 1)
            score[(left < LEAST_WEIGHT) | (all_h - left < LEAST_WEIGHT)] = 0
            best = score.reshape(nodes, -1).argmax(1)
            column, split = np.divmod(best, BINS - 1)
            worth = score.reshape(nodes, -1).max(1) > 1e-6
            for k in np.flatnonzero(worth):
                feature[nodes - 1 + k], threshold[nodes - 1 + k] = column[k], edges[column[k]][split[k]]
            node = 2 * node + (worth[node] & (binned[np.arange(rows), column[node]] > split[node]))
        g, h = (np.bincount(node, v, 2**DEPTH) for v in (slope, curve))
        leaf = -RATE * g / (h + 1)
        return (feature, threshold, leaf), leaf[node]

    def score(self, x: np.ndarray) -> np.ndarray:
        raw, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            raw += leaf[node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-raw))


def learn(stats: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Fit on about ``sample_rows`` labelled rows at most, picked by a hash of their key."""
    known = stats.join(labels.select("doc_id", F.col("quality").cast("double")).where("quality is not null"), "doc_id")
    share = min(1.0, sample_rows / max(known.count(), 1))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).orderBy("doc_id", "quality").toArrow().to_pandas()
    x = np.array(sample["stats"].tolist(), float).reshape(len(sample), -1 if len(sample) else 0)
    return BoostedTrees(x, sample["quality"].to_numpy())


def score(stats: DataFrame, model: BoostedTrees) -> DataFrame:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("stats").flatten().to_numpy().reshape(batch.num_rows, -1) if batch.num_rows else np.zeros((0, 1))
            yield pa.record_batch([batch.column("doc_id"), model.score(x)], ["doc_id", "score"])

    return stats.mapInArrow(apply, "doc_id long, score double")


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score): learn from ``labels`` (doc_id, quality 0/1) and score every document.

    Without labels of both kinds every score is the smoothed share of good ones.
    """
    stats = stored(document_statistics(documents))
    return score(stats, learn(stats, labels))
