"""Scoring texts with a context-mixing language model.

A word is coded as yes-or-no decisions down a Huffman tree of the commonest words; all others share one
leaf and are told apart by their corpus counts. Several predictors, each a hashed table of how decisions
went after some context, give a probability for every decision. They are combined in the logistic domain
by weights that a gate picks by how much the contexts have seen; weights and a last correction adapt every few words
through each whole text, many texts side by side. They start from what they come to on average over the
training texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from claimscope.llm.tables import stored

COMMON_WORDS = 1 << 14
SLOTS = 1 << 19
SLICE_BYTES = 1 << 20
BLOCK_WORDS = 1 << 12  # whose decisions are prepared at a time; they fit the processor's cache
BLOCK_CELLS = 1 << 14
PAIRS = 1 << 22
WORDS_A_STEP = 8  # after which a text's weights move
GATES, STEPS = 4, 12
WEIGHT_RATE, STEP_RATE = 0.002, 0.02


def distinct_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, hashes of the distinct words, which of them each word is, bounds) of slices of the texts.

    Each text ends with an end word, the last of the distinct ones.
    """
    texts = pc.ascii_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    cuts = np.unique([0, *np.searchsorted(sizes, np.arange(SLICE_BYTES, sizes[-1] + 1 if len(sizes) else 0, SLICE_BYTES)), len(texts)]).tolist()
    for a, b in zip(cuts, cuts[1:], strict=False):
        lists = pc.ascii_split_whitespace(texts.slice(a, b - a))
        bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        coded = lists.flatten().dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh64_intdigest, [*distinct, b""]), np.uint64, len(distinct) + 1).astype(np.int64) ^ np.int64(-(2**63))
        words = coded.indices.to_numpy()
        real = (hashes != hashes[-1])[words]
        bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
        yield a, hashes, np.insert(words[real], bounds[1:], len(distinct)), bounds + np.arange(len(bounds))


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, word hashes, bounds) of slices of the texts; each text ends with an end word."""
    for first, hashes, words, bounds in distinct_words(texts):
        yield first, hashes[words], bounds


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, n) over all given texts, words as 64-bit hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(words, return_counts=True) for _, words, _ in hashed_words(batch.column("text"))]
            if found:
                words, at = np.unique(np.concatenate([w for w, _ in found]), return_inverse=True)
                n = np.bincount(at, np.concatenate([n for _, n in found])).astype(np.int64)
                yield pa.record_batch([words, n], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class WordTree:
    """Huffman tree of the commonest words and one leaf for the rest: each word's nodes and turns."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, rest: int):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        leaves = [*self.counts.tolist(), max(rest, 1)]
        heap = [(n, i) for i, n in enumerate(leaves)]
        heapify(heap)
        parent = np.zeros(2 * len(leaves), np.int64)
        turn = np.zeros(2 * len(leaves), np.int8)
        at = len(leaves)
        while len(heap) > 1:
            (a, left), (b, right) = heappop(heap), heappop(heap)
            parent[[left, right]], turn[right] = at, 1
            heappush(heap, (a + b, at))
            at += 1
        nodes, turns, self.lengths = [], [], np.zeros(len(leaves), np.int64)
        for leaf in range(len(leaves)):
            node = leaf
            while node != at - 1:
                turns.append(turn[node])
                node = parent[node]
                nodes.append(node - len(leaves))
                self.lengths[leaf] += 1
        self.paths = np.array(nodes, np.int32) * 2 + np.array(turns, np.int32)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def leaves(self, words: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, words), max(len(self.words) - 1, 0))
        return np.where(self.words[at] == words, at, len(self.words)) if len(self.words) else np.zeros(len(words), np.int64)

    def decisions(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(word position, node, turn) of every decision, word after word."""
        n = self.lengths[leaves]
        word = np.repeat(np.arange(len(leaves)), n)
        at = (self.starts[leaves] - (np.cumsum(n) - n)).take(word)
        at += np.arange(len(word))
        paths = self.paths.take(at)
        return word, paths >> 1, (paths & 1).astype(np.int8)


def _contexts(leaves: np.ndarray, bounds: np.ndarray, rest: int) -> tuple[np.ndarray, np.ndarray]:
    """The last and the last but one common word before each word of its text; -1 where there is none."""
    is_common = leaves != rest
    common = np.flatnonzero(is_common)
    before = np.cumsum(is_common) - is_common
    first = np.repeat(before[bounds[:-1]], np.diff(bounds))
    padded = np.concatenate([leaves[common], [-1]])
    return tuple(np.where(before - k >= first, padded[np.maximum(before - k, 0)], -1) for k in (1, 2))


def _slots(nodes: np.ndarray, context: np.ndarray, kind: int) -> np.ndarray:
    """Table cell of a decision after a context; each kind of context has its own table."""
    mixed = context.astype(np.uint32)
    mixed *= np.uint32(0x9E3779B1)
    mixed += nodes.astype(np.uint32)
    mixed *= np.uint32(0x85EBCA6B)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0xC2B2AE35)
    mixed >>= np.uint32(13)
    mixed += np.uint32(kind * SLOTS)
    return mixed.astype(np.int64)


def tally_decisions(texts: Iterable[pa.Array], tree: WordTree) -> np.ndarray:
    """(no, yes) of every table cell over the texts; words that follow the same context are counted first and decided once."""
    plain, kinds = 2 * SLOTS, len(tree.lengths)
    tally = np.zeros(-(-(plain + kinds) // BLOCK_CELLS) * BLOCK_CELLS * 2, np.int64)

    def add(leaves: np.ndarray, n: np.ndarray, context: np.ndarray | None = None, kind: int = 0) -> None:
        for a in range(0, len(leaves), BLOCK_WORDS):
            now = slice(a, a + BLOCK_WORDS)
            at, nodes, turns = tree.decisions(leaves[now])
            cells = plain + nodes.astype(np.int64) if context is None else _slots(nodes, context[now].take(at), kind)
            np.add.at(tally, cells * 2 + turns, n[now].take(at))

    def add_pairs(pairs: list[np.ndarray]) -> None:
        for kind, found in enumerate(np.concatenate(pairs, axis=1) if pairs else []):
            pair, n = np.unique(found, return_counts=True)
            context, leaves = np.divmod(pair, kinds)
            add(leaves, n, context - 1, kind)
            if not kind:
                n = np.bincount(leaves, n, kinds).astype(np.int64)
                add(np.flatnonzero(n), n[n > 0])

    pairs: list[np.ndarray] = []  # of each word with both its contexts, as one number
    for text in texts:
        for _, hashes, words, bounds in distinct_words(text):
            leaves = tree.leaves(hashes).take(words)
            pairs.append(np.array([(c + 1) * kinds + leaves for c in _contexts(leaves, bounds, len(tree.words))], np.int32))
            if sum(p.shape[1] for p in pairs) >= PAIRS:
                add_pairs(pairs)
                pairs = []
    add_pairs(pairs)
    return tally.reshape(-1, 2)


def decision_counts(documents: DataFrame, tree: WordTree) -> DataFrame:
    """(slot, no, yes): how decisions went in each table cell, over all given texts.

    Tasks hand over their counts as blocks of neighbouring cells, which are far fewer rows than cells.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = tally_decisions((batch.column("text") for batch in batches), tree).reshape(-1, BLOCK_CELLS * 2)
        seen = np.flatnonzero(tally.any(axis=1))
        yield pa.record_batch([seen.astype(np.int32), pa.array([tally[i].tobytes() for i in seen], pa.binary())], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts"), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        for block, counts in sums.items():
            no, yes = counts.reshape(-1, 2).T
            seen = np.flatnonzero(no + yes)
            yield pa.record_batch([seen + block * BLOCK_CELLS, no[seen], yes[seen]], ["slot", "no", "yes"])

    return documents.select("text").mapInArrow(count, "block int, counts binary").repartition("block").mapInArrow(add, "slot long, no long, yes long")


class Mixer:
    """The tables' predictions, and their online combination."""

    def __init__(self, tree: WordTree, counts: pd.DataFrame):
        self.tree = tree
        no, yes = (np.zeros(2 * SLOTS + len(tree.lengths), np.float32) for _ in range(2))
        no[counts["slot"]], yes[counts["slot"]] = counts["no"], counts["yes"]
        self.cells = np.stack([no + yes, yes], axis=1)[: 2 * SLOTS].copy().view(np.complex64).ravel()  # side by side, to be fetched as one
        self.plain = ((yes + 0.5) / (no + yes + 1))[2 * SLOTS :]
        self.stretched = _stretch(self.plain)

        self.weights = np.tile(np.float32([-0.5, 0.75, 0.75]), (GATES, 1))
        self.steps = np.zeros(STEPS, np.float32)

    @property
    def seen(self) -> np.ndarray:
        return self.cells.real

    @property
    def yes(self) -> np.ndarray:
        return self.cells.imag

    def read(self, leaves: np.ndarray, bounds: np.ndarray, counted: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Natural log probability of each text's decisions; sums and uses of the weights and steps they end with.

        For ``counted`` texts, which the tables were made from, each decision is predicted without itself.
        """
        size = np.diff(bounds)
        longest = np.argsort(-size, kind="stable")
        lane = np.repeat(np.argsort(longest), size)
        step = (np.arange(len(leaves)) - np.repeat(bounds[:-1], size)) // WORDS_A_STEP
        order = np.lexsort((lane, step))
        contexts = [c[order] for c in _contexts(leaves, bounds, len(self.tree.words))]
        leaves, lane = leaves[order], lane[order]
        starts = np.concatenate([[0], np.cumsum(self.tree.lengths[leaves])])
        x, turns = np.empty((3, starts[-1]), np.float32), np.empty(starts[-1], np.int8)
        cell, buckets = np.empty(starts[-1], np.int64), np.empty(starts[-1], np.int64)
        for a in range(0, len(leaves), BLOCK_WORDS):
            words = slice(a, a + BLOCK_WORDS)
            now = slice(starts[a], starts[min(a + BLOCK_WORDS, len(leaves))])
            self._prepare(leaves[words], [c[words] for c in contexts], lane[words], counted, x[:, now], turns[now], cell[now], buckets[now])

        weights, steps = np.tile(self.weights.T, len(size)), np.tile(self.steps, len(size))
        active = np.searchsorted(-size[longest], -WORDS_A_STEP * np.arange(step.max(initial=-1) + 1))  # texts that reach each step
        ends = starts[np.concatenate([[0], np.cumsum(np.bincount(step))])]
        chances = np.empty(starts[-1], np.float32)
        for n, a, b in zip(active.tolist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            now, own, bucket = x[:, a:b], cell[a:b], buckets[a:b]
            mixed = weights[0].take(own) * now[0]
            mixed += weights[1].take(own) * now[1]
            mixed += weights[2].take(own) * now[2]
            bucket += np.clip(mixed + STEPS // 2, 0, STEPS - 1).astype(np.int64)
            mixed += steps.take(bucket)
            p = np.exp(-np.clip(mixed, -12, 12, out=mixed), out=chances[a:b])
            p += 1
            np.reciprocal(p, out=p)
            error = turns[a:b] - p
            for k in range(3):
                weights[k, : n * GATES] += WEIGHT_RATE * np.bincount(own, error * now[k], n * GATES)
            steps[: n * STEPS] += STEP_RATE * np.bincount(bucket, error, n * STEPS)
        chances -= 1 - turns
        logs = np.log(np.abs(chances, out=chances), out=chances)
        scores = np.bincount(lane, np.add.reduceat(logs, starts[:-1], dtype=float) if len(logs) else None, len(size))[np.argsort(longest)]
        if not counted:
            return scores, np.zeros(0), np.zeros(0)
        used, used_steps = np.bincount(cell, minlength=weights.shape[1]), np.bincount(buckets, minlength=len(steps))
        sums = [(weights.T * used[:, None]).reshape(-1, GATES * 3).sum(0), (steps * used_steps).reshape(-1, STEPS).sum(0)]
        return scores, np.concatenate(sums), np.concatenate([np.repeat(used.reshape(-1, GATES).sum(0), 3), used_steps.reshape(-1, STEPS).sum(0)])

    def _prepare(self, leaves: np.ndarray, contexts: list[np.ndarray], lane: np.ndarray, counted: bool, x: np.ndarray, turns: np.ndarray, cell: np.ndarray, buckets: np.ndarray) -> None:
        """Fill in the predictions for the words' decisions, their turns, and where the weights and steps of their text stand."""
        at, nodes, turns[:] = self.tree.decisions(leaves)
        p8 = 8 * self.plain.take(nodes)
        x[0] = self.stretched.take(nodes)
        cell[:] = (lane * GATES).take(at)
        buckets[:] = (lane * STEPS).take(at)
        for kind, context in enumerate(contexts):
            slot = _slots(nodes, context.take(at), kind)
            found = self.cells.take(slot)
            seen, yes = found.real, found.imag
            if counted:
                seen -= 1
                yes -= turns
            cell += (seen > 64).view(np.int8) << (1 - kind)
            x[1 + kind] = _stretch((yes + p8) / (seen + 8))

    def learn_start(self, documents: DataFrame) -> None:
        """Start from the weights and steps that the given counted texts end with, averaged by their use."""

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, hashes, words, bounds in distinct_words(batch.column("text")):
                    _, sums, uses = self.read(self.tree.leaves(hashes).take(words), bounds, counted=True)
                    yield pa.record_batch([np.arange(len(sums)), sums.astype(float), uses.astype(np.int64)], ["at", "total", "uses"])

        found = documents.select("text").mapInArrow(learn, "at long, total double, uses long").groupBy("at").agg(F.sum("total").alias("total"), F.sum("uses").alias("uses"))
        start = np.concatenate([self.weights.ravel(), self.steps])
        for row in found.where("uses > 0").collect():  # one row per weight and step
            start[row["at"]] = round(row["total"] / row["uses"], 6)
        self.weights, self.steps = start[: GATES * 3].reshape(GATES, 3), start[GATES * 3 :]


def _stretch(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p)).astype(np.float32)


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text by the words of ``training``.

    (doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte): the words and one end
    word, those seen in training, the size of training, the log10 probability by add-one word counts and
    by the mixing model. A null text is an empty one: its end word alone.
    """
    counts = stored(word_counts(training))
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow().to_pandas()
    rest = total - int(common["n"].sum())
    tree = WordTree(common["word"].to_numpy(np.int64), common["n"].to_numpy(np.int64), rest)
    mixer = Mixer(tree, decision_counts(training, tree).toArrow().to_pandas())
    mixer.learn_start(training)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, words, bounds in distinct_words(batch.column("text")):
                leaves = tree.leaves(hashes).take(words)
                logs = mixer.read(leaves, bounds)[0] / np.log(10)
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                rare = leaves == len(tree.words)
                known = np.bincount(text[~rare], minlength=len(bounds) - 1)
                base = np.bincount(text[~rare], np.log10(tree.counts[leaves[~rare]] + 1.0), len(bounds) - 1).astype(float)
                ends = np.concatenate([[0], np.cumsum(rare)])[bounds].astype(np.int32)
                rows = batch.slice(first, len(bounds) - 1)
                yield pa.record_batch(
                    [rows.column("doc_id").cast(pa.int64()), pc.fill_null(pc.binary_length(rows.column("text")), 0).cast(pa.int64()), np.diff(bounds), known, base, logs, pa.ListArray.from_arrays(ends, hashes[words[rare]])],
                    ["doc_id", "n_bytes", "n_tokens", "known", "base", "logs", "rare"],
                )

    scanned = documents.select("doc_id", "text").mapInArrow(scan, "doc_id long, n_bytes long, n_tokens long, known long, base double, logs double, rare array<long>")
    scanned = stored(scanned.withColumn("row", F.monotonically_increasing_id()))
    rare = scanned.select("row", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_base"))
    joined = scanned.join(rare, "row", "left").fillna(0, ["rare_known", "rare_base"])
    rest_log = F.col("rare_base") - F.size("rare") * float(np.log10(rest + max(kinds - len(common), 0) + 1))
    score = F.col("logs") + rest_log
    return joined.select(
        "doc_id", "n_tokens", (F.col("known") + F.col("rare_known")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("rare_base") - F.col("n_tokens") * float(np.log10(total + kinds + 1))).alias("base_score"),
        score.alias("score"), (-score / float(np.log10(2)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )
