"""The mixing model's scores against a plain version that reads one text and one decision at a time."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from claimscope.llm import mixing


def _mixer(draw):
    words, counts = np.sort(draw.choice(10**6, 40, replace=False)), draw.integers(1, 500, 40)
    tree = mixing.WordTree(words, counts, 300)
    cells = 2 * mixing.SLOTS + len(tree.lengths)
    mixer = mixing.Mixer(tree, pd.DataFrame({"slot": np.arange(cells), "no": draw.integers(0, 90, cells), "yes": draw.integers(0, 90, cells)}))
    mixer.steps = draw.normal(0, 0.1, mixing.STEPS).astype(np.float32)
    return mixer


def _plain_score(mixer, leaves):
    weights, steps, before, total = mixer.weights.astype(float), mixer.steps.astype(float), [-1, -1], 0.0
    stretch = lambda p: math.log(p / (1 - p))
    for start in range(0, len(leaves), mixing.WORDS_A_STEP):
        moved, shifted = weights.copy(), steps.copy()
        for leaf in leaves[start : start + mixing.WORDS_A_STEP]:
            _, nodes, turns = mixer.tree.decisions(np.array([leaf]))
            for node, turn in zip(nodes, turns, strict=True):
                plain = float(mixer.plain[node])
                inputs, gate = [stretch(plain)], 0
                for kind in (0, 1):
                    cell = mixing._slots(np.array([node]), np.array([before[kind]]), kind)[0]
                    seen = float(mixer.seen[cell])
                    inputs.append(stretch((float(mixer.yes[cell]) + 8 * plain) / (seen + 8)))
                    gate = 2 * gate + (seen > 64)
                mixed = float(weights[gate] @ inputs)
                bucket = int(min(max(mixed + mixing.STEPS // 2, 0), mixing.STEPS - 1))
                p = 1 / (1 + math.exp(-(mixed + steps[bucket])))
                total += math.log(p if turn else 1 - p)
                moved[gate] += mixing.WEIGHT_RATE * (turn - p) * np.array(inputs)
                shifted[bucket] += mixing.STEP_RATE * (turn - p)
            if leaf != len(mixer.tree.words):
                before = [leaf, before[0]]
        weights, steps = moved, shifted
    return total


def test_texts_side_by_side_score_as_each_alone():
    draw = np.random.default_rng(2)
    mixer, sizes = _mixer(draw), [1, 7, 8, 9, 400, 16, 3, 65]
    leaves = draw.integers(0, 41, sum(sizes))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    scores, *_ = mixer.read(leaves, bounds)
    assert scores.tolist() == pytest.approx([_plain_score(mixer, leaves[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)], rel=1e-3)


def test_words_that_follow_the_same_words_are_decided_once():
    texts = pa.array(["red green blue " * 2000, "green red", "", None])
    hashes = [words for _, words, _ in mixing.hashed_words(texts)]
    words, counts = np.unique(np.concatenate(hashes), return_counts=True)
    tree, decided = mixing.WordTree(words, counts, 0), []
    decisions = tree.decisions
    tree.decisions = lambda leaves: decided.append(len(leaves)) or decisions(leaves)
    tally = mixing.tally_decisions([texts], tree)
    assert sum(decided) < 40  # of 6,006 words

    expected = np.zeros_like(tally)
    for text in texts.to_pylist():
        before = [-1, -1]
        for leaf in tree.leaves(np.concatenate([words[:-1] for _, words, _ in mixing.hashed_words(pa.array([text], pa.string()))] + [_end()])).tolist():
            _, nodes, turns = decisions(np.array([leaf]))
            for kind in (0, 1):
                np.add.at(expected, (mixing._slots(nodes, np.full(len(nodes), before[kind]), kind), turns), 1)
            np.add.at(expected, (2 * mixing.SLOTS + nodes, turns), 1)
            before = [leaf, before[0]]
    assert (tally == expected).all()


def _end():
    return next(mixing.hashed_words(pa.array([""])))[1]
