"""Token ids come slice by slice, so a worker never holds the ids of a whole batch at once."""

from __future__ import annotations

import pyarrow as pa
from tokenizers import Tokenizer

from claimscope.llm import encoding
from claimscope.llm.queries import tokenizer_file


def test_slices_hold_few_texts_and_join_to_the_ids_of_whole_texts(monkeypatch):
    monkeypatch.setattr(encoding, "SLICE_BYTES", 200)
    path = tokenizer_file("word_bpe_49k.json")
    texts = [f"Row {i} holds some words, and a few more." for i in range(50)] + [None, "", "two  spaces"]
    slices = list(encoding.PieceEncoder(path).encode_slices(pa.array(texts)))
    assert len(slices) > 5 and max(len(n) for _, n in slices) < 10
    found = [ids[end - size : end].tolist() for ids, n in slices for end, size in zip(n.cumsum(), n, strict=True)]
    assert found == [Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids for t in texts]
