"""Language of documents, as a mixture: each text's n-grams are shared out among the known languages.

Byte trigrams of the letters are counted per language over all training documents. For a text,
expectation-maximisation estimates the proportion of each language from its trigram likelihoods, and the
set of languages is the one with the highest likelihood after a penalty for each language in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
ROUNDS = 12
UNKNOWN = "und"


def gram_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(trigram buckets, counts) of each text's lower-cased letters, other characters being one space."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string())), r"[^\p{L}\p{M}]+", " ")
    for text in plain:
        b = np.frombuffer(b" " + bytes(text.as_buffer()) + b" ", np.uint8).astype(np.uint32)
        hashed = ((b[:-2] | b[1:-1] << 8 | b[2:] << 16) * np.uint32(2654435761)) >> np.uint32(17)
        counts = np.bincount(hashed, minlength=BUCKETS)
        grams = np.flatnonzero(counts)
        yield grams, counts[grams]


def language_counts(documents: DataFrame) -> DataFrame:
    """(lang, bucket, n) over all given documents whose language is known."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, (grams, n) in zip(batch.column("lang").to_pylist(), gram_counts(batch.column("text")), strict=True):
                sums.setdefault(lang, np.zeros(BUCKETS, np.int64))[grams] += n
        for lang, n in sums.items():
            at = np.flatnonzero(n)
            yield pa.record_batch([pa.array([lang] * len(at)), at, n[at]], ["lang", "bucket", "n"])

    known = documents.select("lang", "text").where("lang is not null and text is not null")
    return known.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


class Mixture:
    """Smoothed trigram probabilities of each language."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        table = np.full((len(self.languages), BUCKETS), 0.1)
        table[np.searchsorted(self.languages, counts["lang"]) if len(counts) else [], counts["bucket"].to_numpy(np.int64)] += counts["n"]
        self.table = np.ascontiguousarray((table / table.sum(1, keepdims=True)).T)

    def proportions(self, grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, bool]:
        """Share of each language in a text, and whether they explain it better than chance."""
        p, total = self.table[grams], counts.sum()
        penalty = 3 * np.log(total + 1)  # a letter takes part in three trigrams
        single = counts @ np.log(p)
        shares = np.zeros(len(self.languages))
        shares[single.argmax()] = 1
        best = single.max()
        if len(self.languages) > 1:
            order = np.argsort(-self._fit(p, counts))
            for n in range(2, len(order) + 1):
                own = p[:, order[:n]]
                fitted = self._fit(own, counts)
                likelihood = counts @ np.log(own @ fitted) - (n - 1) * penalty
                if likelihood <= best:
                    break
                best, shares = likelihood, np.zeros(len(order))
                shares[order[:n]] = fitted
        return shares, bool(best + penalty >= -total * np.log(BUCKETS))

    @staticmethod
    def _fit(p: np.ndarray, counts: np.ndarray) -> np.ndarray:
        shares = np.full(p.shape[1], 1 / p.shape[1])
        for _ in range(ROUNDS):
            shares = shares * ((counts / (p @ shares)) @ p) / counts.sum()
        return np.maximum(shares, 1e-12) / np.maximum(shares, 1e-12).sum()


def learn(documents: DataFrame) -> Mixture:
    return Mixture(language_counts(documents).toArrow().to_pandas())  # languages x buckets rows at most


def recognised(documents: DataFrame, model: Mixture) -> DataFrame:
    """The documents, with all their columns, whose text is in some learned language."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_pylist()
            keep = [letters and bool(model.languages) and model.proportions(*grams)[1] for letters, grams in zip(lettered, gram_counts(texts), strict=True)]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return documents.mapInArrow(choose, documents.schema)


def identify(documents: DataFrame, model: Mixture) -> DataFrame:
    """(doc_id, lang_pred, score, languages, recognised).

    ``lang_pred`` is the language with the largest share and ``score`` its share; ``languages`` lists the
    chosen set. A text that is null or has no letter is ``und`` with score 0. ``recognised`` is false for
    those and for text that no learned language explains better than random trigrams.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_pylist()
            rows = []
            for has_letter, (grams, counts) in zip(lettered, gram_counts(texts), strict=True):
                if has_letter and model.languages:
                    shares, recognised = model.proportions(grams, counts)
                    top = int(shares.argmax())
                    rows.append((model.languages[top], min(1.0, float(shares[top])), [model.languages[i] for i in np.argsort(-shares) if shares[i] > 0], recognised))
                else:
                    rows.append((UNKNOWN, 0.0, [], False))
            lang, score, languages, recognised = zip(*rows, strict=True) if rows else ((),) * 4
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(languages, pa.list_(pa.string())), pa.array(recognised, pa.bool_())], ["doc_id", "lang_pred", "score", "languages", "recognised"])

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double, languages array<string>, recognised boolean")
