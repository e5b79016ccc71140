"""Fill-in-the-middle training texts from seekable compressed documents.

A document is kept as independent zstandard frames of a fixed number of bytes, each with the units and characters
that begin before it. Where a unit begins is then found by unpacking one frame, however long the text is. A new
arrangement reuses all frames but those that a cut divides, so every pass over a corpus can draw other cuts from the
same frames. Texts and checksums are read frame by frame.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FRAMES = T.ArrayType(T.BinaryType())
STORED = T.StructType().add("frames", FRAMES).add("units", T.ArrayType(T.LongType())).add("characters", T.ArrayType(T.LongType()))
ARRANGED = T.StructType().add("prefix_chars", T.LongType()).add("middle_chars", T.LongType()).add("frames", FRAMES)

FRAME_BYTES = 1 << 16
MARKS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
# The order of the parts in each form.
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}


@cache
def _codecs() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(), zstandard.ZstdDecompressor()


def pack(data: bytes) -> bytes:
    return _codecs()[0].compress(data)


def unpack(frame: bytes) -> bytes:
    return _codecs()[1].decompress(frame)


def _letter(data: np.ndarray) -> np.ndarray:
    return ((data | 32) - np.uint8(97)) < 26


def _begins(data: np.ndarray, within_word: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where units and characters begin in UTF-8 bytes; a unit is a run of A-Z and a-z or any other character."""
    letter, character = _letter(data), (data & 0xC0) != 0x80
    return character & ~(letter & np.concatenate([[within_word], letter[:-1]])), character


@F.arrow_udf(STORED)
def framed(texts: pa.Array) -> pa.Array:
    """A text's frames, and the units and characters that begin before each and in all; a null text has no frames."""
    found: tuple[list, list, list] = ([], [], [])
    for text in texts:
        data = np.frombuffer(text.as_buffer() or b"", np.uint8)
        frames, units, characters, within_word = [], [0], [0], False
        for start in range(0, len(data), FRAME_BYTES):
            part = data[start : start + FRAME_BYTES]
            unit, character = _begins(part, within_word)
            frames.append(pack(part))
            units.append(units[-1] + int(np.count_nonzero(unit)))
            characters.append(characters[-1] + int(np.count_nonzero(character)))
            within_word = bool(_letter(part[-1:])[0])
        for column, value in zip(found, (frames, units, characters), strict=True):
            column.append(value)
    kinds = pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int64())
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(found, kinds, strict=True)], ["frames", "units", "characters"])


def _place(stored: dict, unit: int) -> tuple[int, int, int]:
    """The frame in which a unit begins, the bytes before it there, and the characters before it in all."""
    units, characters = stored["units"], stored["characters"]
    if unit == units[-1]:
        return len(stored["frames"]), 0, characters[-1]
    frame = bisect_right(units, unit) - 1
    begins, character = _begins(np.frombuffer(unpack(stored["frames"][frame]), np.uint8), False)
    at = np.flatnonzero(begins)
    byte = int(at[unit - units[frame] + len(at) - (units[frame + 1] - units[frame])])  # its first letters may end a word of the frame before
    return frame, byte, characters[frame] + int(np.count_nonzero(character[:byte]))


def _between(frames: list[bytes], start: tuple[int, int], end: tuple[int, int]) -> list[bytes]:
    """The frames from one place to another; only those that a cut divides are packed anew."""
    (first, skipped), (last, taken) = start, end
    if first == last:
        return [pack(unpack(frames[first])[skipped:taken])] if skipped < taken else []
    head = [pack(unpack(frames[first])[skipped:])] if skipped else [frames[first]]
    return [*head, *frames[first + 1 : last], *([pack(unpack(frames[last])[:taken])] if taken else [])]


@F.arrow_udf(ARRANGED)
def arranged(stored: pa.Array, start: pa.Array, end: pa.Array, form: pa.Array) -> pa.Array:
    """The frames of a text in the order of its form, each part after its mark; the middle lies between two units."""
    rows = []
    for own, first, last, order in zip(*(c.to_pylist() for c in (stored, start, end, form)), strict=True):
        if order not in ORDERS:
            rows.append({"frames": own["frames"]})
            continue
        a, b = _place(own, first), _place(own, last)
        cuts = {"prefix": ((0, 0), a[:2]), "middle": (a[:2], b[:2]), "suffix": (b[:2], (len(own["frames"]), 0))}
        frames = [f for part in ORDERS[order] for f in (pack(MARKS[part]), *_between(own["frames"], *cuts[part]))]
        rows.append({"prefix_chars": a[2], "middle_chars": b[2] - a[2], "frames": frames})
    return pa.array(rows, pa.struct([("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("frames", pa.list_(pa.binary()))]))


@F.arrow_udf(FRAMES)
def original(frames: pa.Array, form: pa.Array) -> pa.Array:
    """The frames of the text that an arrangement of the given form was made from."""
    rows = []
    for own, order in zip(frames.to_pylist(), form.to_pylist(), strict=True):
        if order in ORDERS:
            is_mark = lambda frame: zstandard.frame_content_size(frame) == 3 and unpack(frame) in MARKS.values()
            at = [i for i, frame in enumerate(own) if is_mark(frame)]
            parts = {part: own[i + 1 : j] for part, i, j in zip(ORDERS[order], at, [*at[1:], len(own)], strict=True)}
            own = parts["prefix"] + parts["middle"] + parts["suffix"]
        rows.append(own)
    return pa.array(rows, pa.list_(pa.binary()))


@F.arrow_udf(T.StringType())
def read_text(frames: pa.Array) -> pa.Array:
    """The text that frames hold."""
    return pa.array([b"".join(map(unpack, own)).decode() for own in frames.to_pylist()], pa.string())


@F.arrow_udf(T.StringType())
def checksum(frames: pa.Array) -> pa.Array:
    """SHA-256 of the text that frames hold, with one frame unpacked at a time."""
    sums = []
    for own in frames:
        sha = hashlib.sha256()
        for frame in own:
            sha.update(unpack(frame.as_buffer()))
        sums.append(sha.hexdigest())
    return pa.array(sums, pa.string())


def frame_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, stored, marked): the texts as frames, and whether a text holds a mark of its own.

    A null text is an empty one; rows without ``doc_id`` are kept. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", framed(text).alias("stored"), text.rlike("<[PSM]>").alias("marked"))


def fill_in_middle(documents: DataFrame, epoch: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, frames): framed documents with their middle moved to the end.

    Form ``psm`` has the marked prefix, suffix and middle in this order, ``spm`` the suffix first. ``plain_percent`` of the texts stay
    ``plain``, as do empty ones and those that hold a mark. Cuts fall before any of a text's ``n`` units or at its
    end; they and the form are drawn from a hash of ``epoch`` and the id, a missing one counting as empty.
    """
    digits = F.sha2(F.concat(F.lit(f"{epoch}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    a, b, plain, spm = (F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    n = F.element_at("stored.units", -1)
    form = F.when((n == 0) | F.col("marked") | (plain % 100 >= 100 - plain_percent), "plain").when(spm % 100 < spm_percent, "spm").otherwise("psm")
    drawn = documents.select("doc_id", "stored", n.alias("n"), form.alias("form"), (a % (n + 1)).alias("a"), (b % (n + 1)).alias("b"))
    made = arranged("stored", F.least("a", "b"), F.greatest("a", "b"), "form")
    return drawn.select("doc_id", "n", "form", made.alias("made")).select("doc_id", "n", "form", "made.*")
