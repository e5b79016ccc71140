"""Corpus operators against brute-force versions, on small rows made up for the tests.

The rows hold null, empty, very long and repeated texts, and columns whose names clash with results.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimscope.llm import decontaminate, html_text, language, mixing, nearest, packing, quality, simhash, suffixes, token_store
from claimscope.llm.queries import tokenizer_file
from claimscope.llm.tables import new_folder

DOCUMENT = "doc_id long, text string, lang string, score double, spans int"


def _texts() -> list[str | None]:
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    passage = prose(60)
    texts = [None, "", " \n\t ", "One", "a  b  c", "x" * 450, "<|endoftext|> don't. 's", prose(30_000), passage]
    texts += [f"{prose(draw.randint(1, 80))} {passage} {prose(draw.randint(0, 80))}" for _ in range(12)]
    return texts + [prose(draw.randint(1, 200)).title() + "." for _ in range(60)] + texts[-3:]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(3 * i, t, "en" if i % 2 else None, 0.5, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)


def _rows(df, *keys):
    return sorted(df.collect(), key=lambda r: tuple(r[k] for k in keys))


def _ids(name, texts, end):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for t in texts]


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_stored_ids_come_back_by_key(spark, documents, texts, nothing):
    ids = _ids("word_bpe_49k.json", texts, 1)
    folder = new_folder(spark)
    index, buckets = token_store.build_store(documents, folder, tokenizer_file("word_bpe_49k.json"), 1)
    found = _rows(token_store.stored_spans(documents, index, buckets), "doc_id")
    starts = np.cumsum([0, *map(len, ids)])[:-1].tolist()
    assert [tuple(r) for r in found] == [(3 * i, s, len(x), _crc(x)) for i, (s, x) in enumerate(zip(starts, ids, strict=True))]
    wanted = documents.where("doc_id % 2 = 0").unionByName(spark.createDataFrame([(1, None, None, None, None)], DOCUMENT))
    fetched = {r.doc_id: r.ids for r in token_store.fetch(wanted, index, buckets, f"{folder}/shards").collect()}
    assert fetched == {3 * i: x for i, x in enumerate(ids) if i % 2 == 0}
    index, buckets = token_store.build_store(nothing, new_folder(spark), tokenizer_file("word_bpe_49k.json"), 1)
    assert token_store.stored_spans(nothing, index, buckets).count() == 0


def test_packed_sequences_hold_every_token_once(documents, texts, nothing):
    path = tokenizer_file("byte_bpe_50k.json")
    ids = {3 * i: x for i, x in enumerate(_ids("byte_bpe_50k.json", texts, 2))}
    pieces = _rows(packing.pack(documents, path, 2), "sequence_id", "offset")
    assert all(_crc(ids[p.doc_id][p.start : p.start + p.length]) == p.ids_crc32 for p in pieces)
    used, whole = Counter(), Counter()
    for p in pieces:
        assert p.offset == used[p.sequence_id]
        used[p.sequence_id] += p.length
        whole[p.doc_id] += p.length
        assert p.length == 1024 or p.piece == 0
    assert max(used.values()) <= 1024 and whole == {k: len(x) for k, x in ids.items()}
    assert len(used) <= sum(map(len, ids.values())) / 1024 * 1.1 + 1
    assert packing.pack(nothing, path, 2).count() == 0


def test_near_duplicates_equal_all_pairs_comparison(documents, texts, nothing):
    def mark(text):
        words = [w.lower() for w in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())]
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = np.array([mark(t) for t in texts], np.uint64)
    near = np.bitwise_count(marks[:, None] ^ marks) <= 2
    label = np.arange(len(texts)) * 3
    while not np.array_equal(label, lower := np.array([label[row].min() for row in near])):
        label = lower
    found = _rows(simhash.near_duplicates(documents), "doc_id")
    assert [(int(r.fingerprint, 16), r.component_id) for r in found] == list(zip(marks.tolist(), label.tolist(), strict=True))
    assert simhash.near_duplicates(nothing).count() == 0


def test_tile_links_join_dense_groups_of_any_size():
    draw = np.random.default_rng(2)
    bits = np.unique(np.uint64(1) << draw.integers(0, 60, 3000, np.uint64) | np.uint64(1) << draw.integers(0, 60, 3000, np.uint64))
    a, b = simhash.tile_links(np.zeros(len(bits), np.int64), bits, 2)
    assert len(a) < len(bits) and set(range(len(bits))) == {*a.tolist(), 0}


def test_repeated_passages_equal_a_search_of_every_string(documents, texts, nothing):
    data, starts = [(t or "").encode() for t in texts], Counter()
    for t in data:
        starts.update(t[i : i + 200] for i in range(len(t) - 199))
    for row, text in zip(_rows(suffixes.remove_repeats(documents), "doc_id"), data, strict=True):
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 199):
            if starts[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        assert bytes(row.kept) == bytes(b for b, g in zip(text, gone[:-1], strict=True) if not g)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), gone.sum(), (np.diff(gone.astype(int), prepend=0) > 0).sum())
    assert suffixes.strip_repeats(documents).columns == documents.columns
    assert suffixes.remove_repeats(nothing).count() == 0


def test_suffix_array_sorts_suffixes():
    draw = random.Random(1)
    for _ in range(500):
        symbols = [draw.randint(1, draw.choice((1, 2, 5))) for _ in range(draw.randint(0, 40))] + [0]
        assert list(suffixes.suffix_array(symbols)) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_contained_items_equal_shingle_sets(spark, documents, texts, nothing):
    items = [" ".join(re.findall(r"\w+", t)[5:45]) for t in texts if t and len(t) > 400] + [None, "", "too short"]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    shingles = lambda t: {tuple(w[i : i + 5]) for w in [re.findall(r"[^\W_]+", (t or "").lower())] for i in range(len(w) - 4)}
    held = [(i, shingles(t)) for i, t in enumerate(items)]
    expected = {(3 * d, i) for d, t in enumerate(texts) for s in [shingles(t)] for i, h in held if h and len(h & s) >= 0.8 * len(h)}
    assert {(r.doc_id, r.item_id) for r in decontaminate.contained_items(documents, table).collect()} == expected
    assert decontaminate.contained_items(nothing, table).count() == decontaminate.contained_items(documents, table.limit(0)).count() == 0


def test_base_scores_equal_add_one_word_counts(documents, texts, nothing):
    words = [[w.lower() for w in re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode())] + [None] for t in texts]
    counts = Counter(w for i, ws in enumerate(words) if i % 3 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    found = _rows(mixing.score_texts(documents, documents.where("doc_id % 9 <> 0")), "doc_id")
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in found] == [(len(ws), sum(counts[w] > 0 for w in ws), total) for ws in words]
    assert [r.base_score for r in found] == pytest.approx([sum(log10((counts[w] + 1) / (total + kinds + 1)) for w in ws) for ws in words])
    assert all(r.score < 0 for r in found)
    assert mixing.score_texts(nothing, nothing).count() == 0
    assert mixing.score_texts(documents, nothing).count() == len(texts)


def test_mixing_adapts_through_whole_texts_from_a_learned_start(spark):
    draw = random.Random(6)
    follow = {w: draw.sample(range(40), 3) for w in range(40)}

    def text(n):
        words = [0]
        while len(words) < n:
            words.append(draw.choice(follow[words[-1]]))
        return " ".join(f"w{w}" for w in words)

    training = spark.createDataFrame([(text(400),) for _ in range(60)], "text string")
    counts = mixing.word_counts(training).toPandas()
    tree = mixing.WordTree(counts["word"].to_numpy(), counts["n"].to_numpy(), 0)
    mixer = mixing.Mixer(tree, mixing.decision_counts(training, tree).toPandas())
    score = lambda leaves: mixer.read(np.array(leaves), np.array([0, len(leaves)]))[0][0]
    orderly, random_words, tail = ([tree.leaves(w)[:-1] for _, w, _ in mixing.hashed_words(mixing.pa.array([t]))][0].tolist() for t in (text(512), " ".join(f"w{draw.randrange(40)}" for _ in range(510)), text(100)))
    random_words += orderly[-2:]
    after = [score(head + tail) - score(head) for head in (orderly, random_words)]
    assert after[0] > after[1] + 0.01  # what the first 512 words taught still counts
    assert score(orderly + tail) == pytest.approx(mixer.read(np.array(tail + orderly + tail), np.array([0, 100, 712]))[0][1])
    before = score(tail)
    mixer.learn_start(training)
    assert score(tail) > before


def test_languages_of_mixed_and_odd_texts(spark):
    draw = random.Random(3)
    say = lambda letters, n: " ".join("".join(draw.choices(letters, k=4)) for _ in range(n))
    known = [(i, say("abcde" if i % 2 else "vwxyz", 50), "x" if i % 2 else "y") for i in range(20)]
    model = language.learn(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    texts = [say("abcde", 5), say("vwxyz", 5), say("abcde", 60) + " " + say("vwxyz", 30), None, "", "12 !", say("жщюя", 40)]
    found = _rows(language.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model), "doc_id")
    assert [r.lang_pred for r in found[:6]] == ["x", "y", "x", "und", "und", "und"]
    assert found[2].languages == ["x", "y"] and 0.6 < found[2].score < 0.75
    assert [r.recognised for r in found] == [True, True, True, False, False, False, False]


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = np.repeat(draw.normal(size=(400, 6)), 3, axis=0).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5100, [0.0] * 6), (5200, [float("nan")] * 6), (5300, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (5400, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(table).collect()
    for q in range(0, len(rows), 100):
        distance = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(len(rows)), distance)).tolist() if i != q][:10]
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q)
        assert [(r, v) for r, v, _ in own] == list(enumerate(order, 1))
        assert [s for *_, s in own] == pytest.approx(distance[order].tolist())
    assert len(found) == 120 and nearest.nearest_neighbours(table.limit(0)).count() == 0


def test_main_text_leaves_out_what_surrounds_an_article(spark):
    page = ("<title>t</title><nav>menu</nav><div class='notice'>n</div><article><h1>Caf&eacute; {0}</h1><p>Body <b>num</b>ber\n {0}<p>Share this"
            "<div class='comments'>c</div><form>f</form></article><script>'</article>'</script><footer>foot</footer>")
    rows = [(i, f"http://h/{i}", page.format(f"{i} " + "word " * 9)) for i in range(12)] + [(20, None, None), (21, "http://h/x", ""), (22, "http://o/", "<p>a<br>b<li>c")]
    found = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    words = " ".join(["word"] * 9)
    assert all(found[i] == f"Café {i} {words} Body number {i} {words}" for i in range(12))
    assert (found[20], found[21], found[22]) == ("", "", "a b c")


def test_shared_blocks_are_found_over_all_pages_of_a_host(spark):
    notice, menu = "We value your privacy " * 20, "<div>Home News</div>"
    page = lambda i, top: f"<div><p>{top}</p></div>{menu if i != 3 else ''}<section><p>Story {i} {'tells ' * 30}{i}</p></section>"
    rows = [("long", page(i, notice)) for i in range(12)]  # the longest block is shared, and a page lacks the menu
    rows += [("copies", page(0, "Top"))] * 40 + [("copies", page(i, "Top")) for i in range(1, 6)]
    rows += [("same", f"<p>{'One story. ' * 40}</p><div>ad {i}</div>") for i in range(20)]  # one article, another detail each time
    table = spark.createDataFrame([(i, f"http://{h}/{i}", t) for i, (h, t) in enumerate(rows)], "page_id long, url string, html string")
    found = [r.text for r in _rows(html_text.main_text(table), "page_id")]
    story = lambda i: f"Story {i} {'tells ' * 30}{i}"
    assert found[:12] == [story(i) for i in range(12)]
    assert found[12:57] == [story(0)] * 40 + [story(i) for i in range(1, 6)]
    assert all(t.startswith("One story.") for t in found[57:])


def test_quality_trees_learn_and_score_every_text(spark, documents, texts, nothing):
    labels = spark.createDataFrame([(3 * i, int(bool(t) and len(t) > 500)) for i, t in enumerate(texts)], "doc_id long, quality int")
    found = _rows(quality.quality_scores(documents, labels), "doc_id")
    assert np.mean([(r.score > 0.5) == (bool(t) and len(t) > 500) for r, t in zip(found, texts, strict=True)]) > 0.9
    assert {r.score for r in quality.quality_scores(documents, labels.limit(0)).collect()} == {0.5}
    assert quality.quality_scores(nothing, labels).count() == 0


def test_pipeline_stages_keep_the_columns(spark, tiny):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tiny)
        assert docs.columns == columns
    assert 0.7 * before < docs.count() < before


def test_pipeline_keeps_documents_whose_ids_are_missing_or_repeated(spark, tmp_path):
    import corpus_pipeline

    draw = random.Random(8)
    say = lambda: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(60))
    a, b, c, d, e, leak = (say() for _ in range(6))
    rows = [(None, a), (None, b), (7, c), (7, d), (9, e), (8, e), (None, e), (None, a), (7, leak), (None, leak + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.one_of_near_copies(spark, docs.where(~F.col("text").startswith(leak)), "")
    assert Counter(map(tuple, kept.collect())) == Counter([(None, b), (7, c), (7, d), (8, e), (None, a)])
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.without_test_items(spark, docs, str(tmp_path))
    assert Counter(map(tuple, clean.collect())) == Counter(rows[:-2])
