"""Periodic runs against a comparison of all words."""

from __future__ import annotations

import random

import pytest

from martforge.llm.runs import periodic_runs


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by definition."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - p:
            j = i
            while j < len(words) - p and words[j] == words[j + p]:
                j += 1
            if j - i + p >= max(12, 2 * p):
                found.setdefault((i, j - i + p), p)
            i = j + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def texts() -> list[str | None]:
    """Made-up texts with planted repetitions, among them Thue-Morse and Fibonacci words."""
    rng = random.Random(8)
    made = ["a b " * 5, "a b " * 6, "x " * 500, ("p " * 49 + "q ") * 12, "\x0bé é " * 30]
    made.append(" ".join("ab"[bin(i).count("1") % 2] for i in range(700)))
    short, long = "a", "a b"
    while len(long) < 1500:
        short, long = long, f"{long} {short}"
    made.append(long)
    for _ in range(60):
        words = [f"w{rng.randrange(rng.choice([2, 5, 300]))}" for _ in range(rng.randrange(1, 900))]
        for _ in range(rng.randrange(4)):
            a, p = rng.randrange(len(words)), rng.randrange(1, len(words) // 2 + 2)
            for i in range(a + p, rng.randrange(a, len(words)) + 1):
                words[i] = words[i - p]
        made.append(" ".join(words))
    return made


@pytest.mark.parametrize("tile", [1 << 15, 128])
def test_runs_and_collapsed_texts(spark, odd_texts, tile):
    rows = [(i, t, "x", [1]) for i, t in enumerate(odd_texts + texts())]
    rows += [(None, "u v " * 9, "x", [1]), (None, "w " * 20, "x", [1]), (0, "v " * 15, "x", [1]), (0, "v " * 15, "x", [1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, runs array<int>")
    got = periodic_runs(docs, tile=tile).collect()
    expected = []
    for i, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = runs_of(words)
        gone = {k for start, length, p in runs for k in range(start + p, start + length)}
        expected.append((str(i), len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sorted((str(r["doc_id"]), r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in got) == sorted(expected)


def test_no_documents(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
