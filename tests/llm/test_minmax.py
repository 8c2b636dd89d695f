"""Near duplicates by min-max hashing against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from martforge.llm.minmax import band_keys, near_duplicates
from tests.llm.conftest import prose

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def edited(rng: random.Random, text: str, edits: int) -> str:
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("group_shingles", [4_000_000, 500])
def test_near_duplicates(spark, odd_texts, group_shingles):
    rng = random.Random(6)
    base = [prose(rng, n, 5000) for n in (4, 30, 80, 200, 400)]
    texts = odd_texts + base + [edited(rng, t, k) for t in base for k in (1, 2, 3, 4, 6, 9) for _ in range(3)]
    texts += [base[3].upper(), "a b", "A\tB", "b a", "é", "É"]
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
        sets.append({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, key string, class int")
    got = near_duplicates(docs, group_shingles=group_shingles).collect()
    assert sorted(tuple(r) for r in got) == [(i, len(sets[i]), label[i], label[i] == i) for i in range(len(texts))]


def test_null_and_repeated_ids(spark):
    """Made-up texts: two of them equal, one under a null id."""
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text), (5, text), (5, text), (7, None), (None, None), (None, "other words")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(key, got)) == sorted(
        [(-1, 37, 5, False), (5, 37, 5, True), (5, 37, 5, True), (7, 0, 7, True), (-1, 0, -1, True), (-1, 1, -1, True)]
    )


def test_equal_values_estimate_the_overlap():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 2**63, 1000).astype(np.uint64)
    sets = [x[:800], x[100:]]  # 700 of 1000 in common
    keys = band_keys(sets, 2000, 1)
    assert abs((keys[0] == keys[1]).mean() - 0.7) < 0.04


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
