"""Token ids in flat binary shards, with a minimal perfect hash index from document keys to them.

A shard file holds the ids of many documents back to back (2 bytes an id where the vocabulary allows,
else 4), then each document's key and length, then their number and the width of an id. Shards follow
the order of ``doc_id``. The index splits keys into buckets; each bucket is a cascade of bit arrays in
which every key owns one set bit, and that bit's rank is the key's slot. A slot stores a fingerprint of
its key, so unknown keys are told apart, and the place, length and checksum of the document's ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.encoding import piece_encoder
from claimscope.llm.tables import stored

SHARD_TEXT_BYTES = 32 << 20
BUCKET_KEYS = 50_000
SLOT = np.dtype([("fingerprint", "<u4"), ("shard", "<i4"), ("offset", "<i8"), ("length", "<i8"), ("crc", "<u4")])
PLACE = "doc_id long, shard int, offset long, length long, ids_crc32 long"


def write_shards(documents: DataFrame, folder: str, tokenizer: str, end_id: int, shard_text_bytes: int = SHARD_TEXT_BYTES) -> None:
    """Encode every text, append ``end_id`` and write the shards in ascending ``doc_id`` order.

    A null or empty text is its end id alone. Rows without a ``doc_id`` have no key and are not stored.
    """
    docs = documents.select("doc_id", "text").where("doc_id is not null")
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0] or 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        width = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        keys, lengths, payload = [], [], []
        for batch in batches:
            keys.append(batch.column("doc_id").to_numpy().astype("<i8"))  # a copy, so that the batch can go
            for ids, n in encoder.encode_slices(batch.column("text")):
                payload.append(np.insert(ids.astype(width), np.cumsum(n), end_id).tobytes())
                lengths.append(n + 1)
            del batch
            pa.default_memory_pool().release_unused()
        if keys:
            lengths = np.concatenate(lengths)
            shard = b"".join([*payload, np.concatenate(keys).astype("<i8").tobytes(), lengths.astype("<i8").tobytes(), np.array([len(lengths), int(width[2])], "<i8").tobytes()])
            yield pa.record_batch([_raw_string(shard)], ["value"])

    ranged = docs.repartitionByRange(max(1, ceil(size / shard_text_bytes)), "doc_id").sortWithinPartitions("doc_id")
    ranged.mapInArrow(encode, "value string").write.text(folder)


def _raw_string(data: bytes) -> pa.Array:
    """One value whose bytes Spark's text writer puts into the file as they are."""
    return pa.Array.from_buffers(pa.string(), 1, [None, pa.py_buffer(np.array([0, len(data)], np.int32)), pa.py_buffer(data)])


def shard_documents(content: bytes) -> Iterator[tuple[int, int, np.ndarray]]:
    """(key, offset, ids) of each document in a shard file."""
    data = memoryview(content)[:-1]  # the text writer ends each value with a line feed
    n, width = np.frombuffer(data[-16:], "<i8")
    keys, lengths = np.frombuffer(data[-16 - 16 * n : -16], "<i8").reshape(2, n)
    ids = np.frombuffer(data[: -16 - 16 * n], f"<u{width}")
    ends = np.cumsum(lengths)
    for key, end, length in zip(keys.tolist(), ends.tolist(), lengths.tolist(), strict=True):
        yield key, end - length, ids[end - length : end]


def read_shards(spark, folder: str) -> DataFrame:
    """Shard number and bytes of every shard file."""
    files = spark.read.format("binaryFile").load(folder)
    return files.where("length > 0").select(F.regexp_extract("path", r"part-(\d+)", 1).cast("int").alias("shard"), "content")


def document_places(shards: DataFrame) -> DataFrame:
    """Read the payloads: where each document's ids lie, how many they are and their checksum."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content"), strict=True):
                rows = [(k, shard, at, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for k, at, ids in shard_documents(content.as_buffer())]
                yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["doc_id", "shard", "offset", "length", "ids_crc32"]).astype({"shard": "int32"}), preserve_index=False)

    return shards.mapInArrow(places, PLACE)


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit finaliser: another hash of the same keys for each seed."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x1234567) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words in each level, bits) of a minimal perfect hash of distinct keys."""
    sizes, levels, left = [], [], keys
    while len(left):
        words = len(left) // 48 + 1
        at = _mix(left, len(sizes)) % np.uint64(words * 64)
        once = np.bincount(at.astype(np.int64), minlength=words * 64) == 1
        levels.append(np.packbits(once, bitorder="little").view("<u8"))
        sizes.append(words)
        left = left[~once[at.astype(np.int64)]]
    return np.array(sizes, "<i8"), np.concatenate([*levels, np.zeros(0, "<u8")])


def slots_of(keys: np.ndarray, sizes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Each key's slot; for a key outside the set any slot or -1."""
    before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
    slots, base = np.full(len(keys), -1), 0
    for level, words in enumerate(sizes.tolist()):
        at = _mix(keys, level) % np.uint64(words * 64)
        word, bit = base + (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        hit = (slots < 0) & ((bits[word] >> bit) & np.uint64(1)).astype(bool)
        below = np.bitwise_count(bits[word] & ((np.uint64(1) << bit) - np.uint64(1)))
        slots = np.where(hit, before[word] + below, slots)
        base += words
    return slots


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(buckets)).alias("bucket")


def build_index(places: DataFrame, buckets: int) -> DataFrame:
    """One row per bucket of keys: its hash and its slots. A repeated key keeps one of its places."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "shard", "offset"]).drop_duplicates("doc_id")
        keys = rows["doc_id"].to_numpy()
        sizes, bits = perfect_hash(keys)
        table = np.zeros(len(keys), SLOT)
        at = slots_of(keys, sizes, bits)
        table["fingerprint"][at] = _mix(keys, -1) >> np.uint64(32)
        for name, column in (("shard", "shard"), ("offset", "offset"), ("length", "length"), ("crc", "ids_crc32")):
            table[name][at] = rows[column]
        return pd.DataFrame({"bucket": [int(rows["bucket"].iloc[0])], "sizes": [sizes.tobytes()], "bits": [bits.tobytes()], "slots": [table.tobytes()]})

    keyed = places.select(_bucket(buckets), *places.columns)
    return keyed.groupBy("bucket").applyInPandas(build, "bucket long, sizes binary, bits binary, slots binary")


def look_up(keys: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """Place of each key's ids, found through the index; keys that it doesn't hold are left out."""

    def find(wanted: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if wanted.empty or found.empty:
            return pd.DataFrame({"doc_id": [], "shard": [], "offset": [], "length": [], "ids_crc32": []})
        ids, row = wanted["doc_id"].to_numpy(), found.iloc[0]
        table = np.frombuffer(row["slots"], SLOT)
        at = slots_of(ids, np.frombuffer(row["sizes"], "<i8"), np.frombuffer(row["bits"], "<u8"))
        known = (at >= 0) & (table["fingerprint"][at] == _mix(ids, -1) >> np.uint64(32))
        got = table[at[known]]
        return pd.DataFrame({"doc_id": ids[known], "shard": got["shard"], "offset": got["offset"], "length": got["length"], "ids_crc32": got["crc"].astype(np.int64)})

    wanted = keys.where("doc_id is not null").select(_bucket(buckets), F.col("doc_id").cast("long"))
    return wanted.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInPandas(find, PLACE)


def fetch(keys: DataFrame, index: DataFrame, buckets: int, folder: str) -> DataFrame:
    """Token ids of the given keys, sliced out of the shards that hold them."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for content, wanted in zip(batch["content"], batch["wanted"], strict=True):
                width = int(np.frombuffer(content[-9:-1], "<i8")[0])
                rows += [(w["doc_id"], np.frombuffer(content, f"<u{width}", w["length"], w["offset"] * width).astype(np.int64)) for w in wanted]
            yield pd.DataFrame(rows, columns=["doc_id", "ids"])

    places = look_up(keys, index, buckets).groupBy("shard").agg(F.collect_list(F.struct("doc_id", "offset", "length")).alias("wanted"))
    return read_shards(keys.sparkSession, folder).join(places, "shard").select("content", "wanted").mapInPandas(cut, "doc_id long, ids array<long>")


def build_store(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> tuple[DataFrame, int]:
    """Write all shards and their index under ``folder``; return the index and its number of buckets."""
    spark = documents.sparkSession
    write_shards(documents, f"{folder}/shards", tokenizer, end_id)
    places = stored(document_places(read_shards(spark, f"{folder}/shards")))
    buckets = ceil(places.count() / BUCKET_KEYS) or 1
    build_index(places, buckets).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index"), buckets


def stored_spans(keys: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """Per key: ids stored before its document in the whole store, its number of ids and their checksum."""
    places = stored(look_up(keys, index, buckets))
    totals = places.groupBy("shard").agg(F.sum("length").alias("ids"))  # one row per shard
    before = F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")
    starts = totals.select("shard", before.alias("before"))
    return places.join(starts, "shard").select("doc_id", (F.col("before") + F.col("offset")).alias("start"), F.col("length").alias("n_tokens"), "ids_crc32")
