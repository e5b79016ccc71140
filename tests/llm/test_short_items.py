"""Test items of a few words, and in scripts without spaces, on texts made up for the tests."""

from __future__ import annotations

import regex

from claimscope.llm.decontaminate import contained_items

WORD = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]|[^\P{L}\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]+"
ITEMS = ["Forty-two", "capital of France", "one", "Paris is in France", "", None, "!?", "东京是日本的首都", "首都", "กรุงเทพเป็นเมืองหลวง", "the longest river in all of Africa"]
TEXTS = [
    "Is forty two the answer, or twenty-ONE?",
    "The capital of France? Paris is in France.",
    "capital of", "capital, of; FRANCE", "one", "", None, " \n",
    "大家知道东京是日本的首都，对吗", "北京是中国的首都", "东京 是日本的首", "ครับ กรุงเทพเป็นเมืองหลวงของไทย",
    "Name the longest river in all of Africa. " * 3, "x " * 50_000 + "forty two",
]


def _held(item, text):
    a, b = ([w.lower() for w in regex.findall(WORD, t or "")] for t in (item, text))
    if len(a) < 5:
        return bool(a) and any(b[i : i + len(a)] == a for i in range(len(b)))
    cut = lambda words: {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    return len(cut(a) & cut(b)) >= 0.8 * len(cut(a))


def test_short_items_are_found_as_word_sequences(spark):
    documents = spark.createDataFrame([(i, t, 0.1) for i, t in enumerate(TEXTS)], "doc_id long, text string, containment double").repartition(3)
    items = spark.createDataFrame([(i, t, 7) for i, t in enumerate(ITEMS)], "item_id long, text string, doc_id int")
    expected = {(d, i) for d, t in enumerate(TEXTS) for i, item in enumerate(ITEMS) if _held(item, t)}
    assert {(0, 0), (0, 2), (8, 7), (9, 8), (11, 9), (12, 10), (13, 0)} <= expected
    assert {(r.doc_id, r.item_id) for r in contained_items(documents, items, short_items=True).collect()} == expected
    long = {i for i, t in enumerate(ITEMS) if len(regex.findall(WORD, t or "")) > 4}
    assert {(r.doc_id, r.item_id) for r in contained_items(documents, items).collect()} == {(d, i) for d, i in expected if i in long}
