"""Exact tokenizer ids of whole texts at corpus speed: each distinct word is tokenized once per task.

Byte-pair merges never cross the pre-tokenizer's cuts, and every cut made here (before a lone space or
line feed, and between a letter and a following full stop or comma) is one of them. A text is therefore
the sequence of its pieces, and its ids are the pieces' ids in order. Texts with runs of white space,
control characters or special-token strings go to the tokenizer whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHE_PIECES = 400_000
SLICE_BYTES = 6 << 20
# Stands between new words that are tokenized in one call; it is one token and never merges with them.
MARK = " ~"
WHOLE = r"[\s\p{Z}\x{85}]{2}|[\x00\x1c-\x1f]"


class PieceEncoder:
    """Ids of texts by one tokenizer file of the `tokenizers` library, without added special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        (self.mark,) = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self._clear()

    def _clear(self) -> None:
        self.slot: dict[str, int] = {}
        self.starts, self.lengths = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int32)
        self.pool, self.used = np.zeros(1 << 18, np.uint32), 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): text i has ids[bounds[i]:bounds[i + 1]]; a null text has none."""
        slices = list(self.encode_slices(texts))
        bounds = np.concatenate([[0], np.cumsum(np.concatenate([*(n for _, n in slices), []]))]).astype(np.int64)
        return (np.concatenate([ids for ids, _ in slices]) if slices else np.zeros(0, np.uint32)), bounds

    def encode_slices(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, number of ids of each text) for one slice of the texts after another."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        whole = pc.match_substring_regex(texts, WHOLE)
        for s in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, s))
        whole = whole.to_numpy(zero_copy_only=False)
        sizes = np.where(whole, 0, pc.binary_length(texts).to_numpy(zero_copy_only=False))
        cuts = np.searchsorted(np.cumsum(sizes), np.arange(SLICE_BYTES, sizes.sum() + SLICE_BYTES, SLICE_BYTES))
        at = 0
        for end in [*np.unique(cuts[cuts > 0]), len(texts)]:
            if end > at:
                yield self._slice(texts.slice(at, end - at), whole[at:end])
                at = end

    def _slice(self, texts: pa.Array, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        direct = {int(i): np.array(e.ids, np.uint32) for i in np.flatnonzero(whole) for e in [self.tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False)]}
        plain = pc.if_else(pa.array(whole), "", texts)
        for what, by in ((" ", "\x00 "), ("\n", "\x00\n")):
            plain = pc.replace_substring(plain, what, by)
        plain = pc.replace_substring_regex(plain, r"(\p{L})([.,])", "\\1\x00\\2")
        lists = pc.split_pattern(plain, "\x00")
        first = lists.offsets.to_numpy()
        coded = lists.flatten().dictionary_encode()
        slots = self._slots(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
        n = self.lengths[slots]
        ends = np.cumsum(n)
        source = np.repeat((self.starts[slots] - (ends - n)).astype(np.int32), n)
        source += np.arange(len(source), dtype=np.int32)
        ids, bounds = self.pool[source], np.concatenate([[0], ends])[first - first[0]]
        if not direct:
            return ids, np.diff(bounds)
        rows = [direct.get(i, ids[bounds[i] : bounds[i + 1]]) for i in range(len(texts))]
        return np.concatenate(rows), np.array([len(r) for r in rows])

    def _slots(self, pieces: list[str]) -> np.ndarray:
        if len(self.slot) > CACHE_PIECES:
            self._clear()
        slot = self.slot
        new = [p for p in pieces if p not in slot]
        words = [p for p in new if p.lstrip(" \n")[:1].isalnum() and "~" not in p]
        if len(words) < len(new):
            known = set(words)
            for p in new:
                if p not in known:
                    self._add([p], np.array([*self._ids([p])[0], self.mark], np.uint32), one=True)
        if words:
            texts = (MARK.join([*words[i : i + 50], ""]) for i in range(0, len(words), 50))
            self._add(words, np.concatenate([np.array(self._ids([t])[0], np.uint32) for t in texts]))  # one at a time: an encoding is far larger than its ids
        return np.fromiter(map(slot.__getitem__, pieces), np.int64, len(pieces))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _add(self, pieces: list[str], ids: np.ndarray, one: bool = False) -> None:
        """Remember the ids of new pieces; a mark follows each piece's ids."""
        at, n = len(self.slot), len(pieces)
        ends = np.array([len(ids) - 1]) if one else np.flatnonzero(ids == self.mark)
        starts = np.concatenate([[0], ends[:-1] + 1])
        self.slot.update(zip(pieces, range(at, at + n), strict=True))
        self.starts, self.lengths = _room(self.starts, at + n), _room(self.lengths, at + n)
        self.pool = _room(self.pool, self.used + len(ids))
        self.starts[at : at + n], self.lengths[at : at + n] = self.used + starts, ends - starts
        self.pool[self.used : self.used + len(ids)] = ids
        self.used += len(ids)


def _room(a: np.ndarray, n: int) -> np.ndarray:
    return a if n <= len(a) else np.concatenate([a, np.zeros(max(n - len(a), len(a)), a.dtype)])


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per tokenizer file and Python worker, so later tasks reuse its words."""
    return PieceEncoder(path)
