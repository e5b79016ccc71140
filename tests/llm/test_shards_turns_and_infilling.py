"""Sharding, conversation repair and fill-in-the-middle texts against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from claimscope.llm import dialogue, infilling, sharding

ODD_TEXTS = [None, "", " \n", "one", "héé ß 中文 <b>", "x" * 200_000, "say <P> here", "Ab1c  d\n" * 40_000]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _documents(spark, texts):
    rows = [(i if i != 2 else None, t, -1, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, size int, form string").repartition(5)


def _placed(df):
    return {r.doc_id: (r.shard, r.slot, r["size"]) for r in df.collect()}


def test_shards_hold_near_equal_bytes_and_gapless_slots(spark):
    draw = random.Random(3)
    texts = [draw.choice("abc") * draw.randint(0, 900) + str(i) for i in range(3000)] + ["copy " * 60] * 1500 + [None, ""]
    documents = _documents(spark, texts)
    rows = sharding.shard_by_bytes(documents, 7, parts=4).collect()
    assert len(rows) == len(texts)
    size = [0] * 7
    for r in rows:
        size[r.shard] += r["size"]
        assert r["size"] == len((r.text or "").encode()) + 8
    assert max(size) - min(size) < 2 * 908
    for shard in range(7):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert len({r.shard for r in rows if r.text == "copy " * 60}) <= 4  # copies lie together, however many they are
    assert _placed(sharding.shard_by_bytes(documents.repartition(2), 7, parts=4)) == {r.doc_id: (r.shard, r.slot, r["size"]) for r in rows}


def test_shards_of_odd_tables(spark, tmp_path):
    documents = _documents(spark, ODD_TEXTS)
    sharded = sharding.shard_by_bytes(documents, 3)
    sharding.write_shards(sharded, str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert _placed(stored) == _placed(sharded)
    assert {r.text for r in stored.collect()} == set(ODD_TEXTS)
    assert sharding.shard_by_bytes(documents.limit(0), 3).count() == 0
    assert {r.shard for r in sharding.shard_by_bytes(documents.where("doc_id = 3"), 3).collect()} <= {0, 1, 2}
    same = documents.where("doc_id = 3").withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(50))))
    assert sorted(r.slot for r in sharding.shard_by_bytes(same, 3).collect()) == list(range(50))


def _plain_repair(turns):
    """Least cost, first audit in the alphabet and repaired turns, by trying all edits in order of cost."""
    seen, faults = set(), []
    for _, role, text in turns:
        said = (text or "").strip(" \t\n\v\f\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    legal, names = re.compile("(s?(ua)*u?)?"), {"u": "user", "a": "assistant"}
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, kept = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(kept), [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        if (i, roles == "", roles == "s", roles[-1:]) in done:
            continue
        done.add((i, roles == "", roles == "s", roles[-1:]))
        ways = [("I", r, names[r], "", 5, i) for r in "ua"]
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, roles, kept))
            if faults[i] not in ("blank", "duplicate"):
                more = 5 if faults[i] else 0
                ways += [("R", r, names[r], text, 1 + more, i + 1) for r in "ua"]
                ways += [("K", role[0], role, text, more, i + 1)] if role else []
        for edit, initial, role, text, price, after in ways:
            if legal.fullmatch(roles + initial):
                heapq.heappush(heap, (cost + price, audit + edit, after, roles + initial, (*kept, (role, text))))


def test_cheapest_repair_equals_trying_all_edits(spark):
    # Made-up chat turns: any roles in any order, with blank, repeated and broken-off texts.
    draw, conversations = random.Random(11), {}
    for conv_id in [None, *range(150)]:
        turns = [(draw.choice([None, *range(9)]), draw.choice(["system", "user", "user", "assistant", "assistant", "tool", None, ""]),
                  draw.choice(["Yes.", "No!", "Why? ", "and", "", None, " \t", "Well.\n"])) for _ in range(draw.randint(1, 9))]
        conversations[conv_id] = sorted(turns, key=lambda t: tuple((v is not None, v or 0 if i == 0 else v or "") for i, v in enumerate(t)))
    rows = [(c, t, r, x, "mine") for c, turns in conversations.items() for t, r, x in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string").repartition(6)
    report = {r.conv_id: r for r in dialogue.repair_report(table).collect()}
    left = dialogue.repair(table, dialogue.diagnose(table)).collect()
    assert report.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        cost, audit, kept, faults = _plain_repair(turns)
        own = report[conv_id]
        assert (own.cost, own.audit, [own.blank, own.duplicate, own.truncated]) == (cost, audit, faults)
        assert own.repaired_sha256 == _sha("\n".join(f"{r}:{t}" for r, t in kept))
        assert [(r.role, r.text) for r in sorted((r for r in left if r.conv_id == conv_id), key=lambda r: r.place)] == kept
        numbers = {t for t, *_ in turns if t is not None}
        assert own.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        pairs = [(a or "")[:1] + (b or "")[:1] for (_, a, _), (_, b, _) in zip(turns, turns[1:], strict=False)]
        assert own.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
    assert dialogue.repair_report(table.limit(0)).count() == 0


def test_long_conversations_are_repaired_whole(spark):
    turns = spark.range(20_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                       F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"))
    own = dialogue.repair_report(turns.where("turn != 19999")).first()
    assert (own.cost, own.audit) == (2, "K" * 19_998 + "D")


def test_units_are_found_across_frames(monkeypatch):
    """Frames of seven bytes end inside words and characters."""
    monkeypatch.setattr(infilling, "FRAME_BYTES", 7)
    texts = [t and t[:300] for t in ODD_TEXTS] + [f"Wörter {i} und mehr, bis {i * i}." * 3 for i in range(80)]
    for text, own in zip(texts, infilling.framed.func(pa.array(texts, pa.string())).to_pylist(), strict=True):
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text or "")
        assert own["units"][-1] == len(units) and b"".join(map(infilling.unpack, own["frames"])).decode() == (text or "")
        for k in range(len(units)):
            frame, byte, characters = infilling._place(own, k)
            before = "".join(units[:k])
            assert (7 * frame + byte, characters) == (len(before.encode()), len(before))


def test_infilling_texts_equal_plain_cuts(spark):
    documents = _documents(spark, ODD_TEXTS + [f"Words {i}, and more." * 3 for i in range(60)])
    made = infilling.fill_in_middle(infilling.frame_documents(documents))
    rows = made.select("*", infilling.read_text("frames").alias("output"), infilling.checksum("frames").alias("sum"),
                       infilling.read_text(infilling.original("frames", "form")).alias("restored")).collect()
    assert len(rows) == 68 and {r.form for r in rows} == {"plain", "psm", "spm"}
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for r in rows:
        text, digits = texts[r.doc_id], _sha(f"1:{'' if r.doc_id is None else r.doc_id}")
        units, h = re.findall("[A-Za-z]+|[^A-Za-z]", text), [int(digits[i : i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        plain = not text or "<P>" in text or h[2] % 100 >= 90
        wanted = text if plain else f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}"
        assert (r.output, r.sum, r.restored, r.n) == (wanted, _sha(wanted), text, len(units))
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if plain else (len(prefix), len(middle)))
    assert infilling.fill_in_middle(infilling.frame_documents(documents.limit(0))).count() == 0

