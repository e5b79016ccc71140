"""Repairing the turn order of conversations with the fewest edits.

A good conversation is empty or reads: perhaps one system turn, then user and assistant in turn, ending with the
assistant. Each conversation becomes a word with one letter per turn, which tells the turn's role and fault. Words
are read from their end: every distinct ending is one node of an acyclic word graph that all conversations share.
For each node and each state of the turn order, the cost to go and the first edit of the best way on are found
once. Endings are dealt out in sorted order, so a task holds only the nodes of the word at hand.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import cache
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What a conversation has reached: nothing yet, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# After each of these, the next turn that is not a system turn: its role, and what is reached then.
NEXT = (("user", USER), ("user", USER), ("assistant", ASSISTANT), ("user", USER))
REROLE, DELETE, INSERT, KEPT_TRUNCATED = 1, 2, 5, 5
# What counts as white space in a turn's text.
WHITE = r"\x20\x09-\x0D"


def _with_inserts(best: list[tuple[float, str]]) -> tuple[int, tuple[int, ...], str]:
    """The least cost, each state's cost above it, and each state's first edit, once missing turns may be put in."""
    for _ in range(2):
        best = [min(own, (INSERT + best[NEXT[state][1]][0], "I")) for state, own in enumerate(best)]
    least = min(cost for cost, _ in best)
    return int(least), tuple(int(cost - least) for cost, _ in best), "".join(edit for _, edit in best)


END = _with_inserts([(0, "."), (float("inf"), ""), (float("inf"), ""), (0, ".")])


@cache
def _node(letter: str, onward: tuple[int, ...]) -> tuple[int, tuple[int, ...], str]:
    """A turn's node from the costs of the ending after it; only differences of costs count, so few cases exist."""
    best, extra = [], KEPT_TRUNCATED if letter.isupper() else 0
    for state, (role, reached) in enumerate(NEXT):
        ways = [(DELETE + onward[state], "D")]
        if letter != "x":
            ways.append((REROLE + extra + onward[reached], "R"))
        if letter.lower() == role[0]:
            ways.append((extra + onward[reached], "K"))
        if letter in "sS" and state == START:
            ways.append((extra + onward[SYSTEM], "K"))
        best.append(min(ways))
    return _with_inserts(best)


def cheapest_edits(endings: Iterator[tuple[str]]) -> Iterator[tuple[str, int, str]]:
    """Each word, given from its end, with its least cost and its edits (of equals the first in the alphabet).

    Words that share an ending share its nodes where they follow each other, as they do in sorted order.
    """
    nodes, costs, last = [END], [END[0]], ""
    for (ending,) in endings:
        shared = len(os.path.commonprefix((last, ending)))
        del nodes[shared + 1 :], costs[shared + 1 :]
        for letter in ending[shared:]:
            nodes.append(_node(letter, nodes[-1][1]))
            costs.append(costs[-1] + nodes[-1][0])
        edits, state, at = [], START, len(ending)
        while (edit := nodes[at][2][state]) != ".":
            edits.append(edit)
            if edit != "D":
                state = SYSTEM if edit == "K" and ending[at - 1] in "sS" else NEXT[state][1]
            at -= edit != "I"
        yield ending, costs[-1] + nodes[-1][1][START], "".join(edits)
        last = ending


def _words(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Each conversation's faults and its word, from the end, out of its turns in order."""
    for conv_id, turns in groupby(rows, key=itemgetter(0)):
        first = last = before = None
        numbers, illegal, faults, seen, word = 0, 0, dict.fromkeys(("blank", "duplicate", "truncated"), 0), set(), []
        for _, turn, role, text, blank, ends in turns:
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
            fault = "blank" if blank else "duplicate" if (role, text) in seen else None if ends else "truncated"
            seen.add((role, text))
            if fault:
                faults[fault] += 1
            initial = (role or "")[:1]
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            letter = initial if initial in ("s", "u", "a") else "o"
            word.append({None: letter, "truncated": letter.upper()}.get(fault, "x"))
        yield conv_id, last - first + 1 - numbers if numbers else 0, *faults.values(), illegal, "".join(reversed(word))


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns that each conversation's edits leave; the edits come in a row before its turns."""
    for conv_id, turns in groupby(rows, key=itemgetter(0)):
        state, place = START, 0
        _, edits, *_ = next(turns)
        for edit in edits:
            role, text = (None, "") if edit == "I" else next(turns)[2:]
            if edit == "D":
                continue
            system = edit == "K" and role.startswith("s")
            role, state = role if edit == "K" else NEXT[state][0], SYSTEM if system else NEXT[state][1]
            yield conv_id, place, role, text
            place += 1


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Checksum of each conversation's turns, one line each."""
    for conv_id, turns in groupby(rows, key=itemgetter(0)):
        sha = hashlib.sha256()
        for _, place, role, text in turns:
            sha.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
        yield conv_id, sha.hexdigest()


def _streamed(function: Callable[[Iterator[tuple]], Iterator[tuple]], **columns: pa.DataType) -> Callable:
    """Let ``function`` turn a partition's rows into others that begin with a value of the same column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            schema = pa.schema([first.schema.field(0), *columns.items()])
            rows = (row for batch in chain([first], batches) for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
            for some in batched(function(rows), 500):
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)], schema=schema)

    return run


def _id_type(conversations: DataFrame) -> str:
    return f"conv_id {conversations.schema['conv_id'].dataType.simpleString()}"


def diagnose(conversations: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it.

    Turns are taken by ``turn`` (nulls first), those of one number by role and text. A turn's first fault counts:
    ``blank``, ``duplicate`` (role and text occurred before) or ``truncated`` (no ``.``, ``!`` or ``?`` at the end).
    ``gaps`` counts missing turn numbers and ``illegal`` neighbours that may not follow each other. ``audit`` has
    a letter for each edit in order and ``cost`` is their sum: Keep 0, Rerole 1, Delete 2 (a must for blank turns and
    duplicates), Insert 5, and 5 for every truncated turn that stays. A null role is like an unknown one, a null text
    is blank, and rows without ``conv_id`` form one conversation. An empty table gives no rows.
    """
    says = lambda pattern: F.coalesce(F.col("text").rlike(pattern), F.lit(False))
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select(
        "conv_id", "turn", "role", F.md5(F.col("text").cast("binary")).alias("text"), (~says(f"[^{WHITE}]")).alias("blank"), says(rf"[.!?][{WHITE}]*\z").alias("ends"))
    counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), pa.int64())
    found = turns.mapInArrow(_streamed(_words, **counts, ending=pa.string()), f"{_id_type(conversations)}, {' long, '.join(counts)} long, ending string")
    endings = found.select("ending").distinct().repartitionByRange("ending").sortWithinPartitions("ending")
    solved = endings.mapInArrow(_streamed(cheapest_edits, cost=pa.int64(), audit=pa.string()), "ending string, cost long, audit string")
    return found.join(solved, "ending").select("conv_id", *counts, "cost", "audit")


def repair(conversations: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """The turns (conv_id, place, role, text) that the edits of ``diagnose`` leave, inserted ones with empty text.

    A conversation's turns follow each other in one partition, in order of ``place``.
    """
    nothing = lambda kind: F.lit(None).cast(kind)
    turns = conversations.select("conv_id", nothing("string").alias("audit"), "role", "text", F.col("turn").cast("long").alias("turn"))
    edits = diagnosis.select("conv_id", "audit", nothing("string").alias("role"), nothing("string").alias("text"), nothing("long").alias("turn"))
    rows = turns.union(edits).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
    columns = {"place": pa.int64(), "role": pa.string(), "text": pa.string()}
    return rows.select("conv_id", "audit", "role", "text").mapInArrow(_streamed(_repaired, **columns), f"{_id_type(conversations)}, place long, role string, text string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """``diagnose`` with ``repaired_sha256``, a checksum of the repaired conversation as lines of ``role:text``."""
    diagnosis = diagnose(conversations)
    sums = repair(conversations, diagnosis).mapInArrow(_streamed(_digests, repaired_sha256=pa.string()), f"{_id_type(conversations)}, repaired_sha256 string")
    same = diagnosis["conv_id"].eqNullSafe(sums["conv_id"])
    return diagnosis.join(sums, same, "left").select(*[diagnosis[c] for c in diagnosis.columns], F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
