"""Collocations against plain Python counts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from martforge.llm import phrases
from martforge.llm.phrases import collocations

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, max_words, min_count, top):
    f, sizes = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            words = re.findall(r"[^\x20\x09]+", piece)
            if words:
                sizes[lang] += len(words)
            for size in range(1, max_words + 1):
                f.setdefault(lang, Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        hidden = set()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    if 100 * a >= 50 * counts[p[i : i + size]]:
                        hidden.add(p[i : i + size])
        scored = []
        for p, a in candidates.items():
            if p not in hidden:
                score, _, l, r = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(result)


def made_up_rows():
    """Made-up texts: a few words in varying order, fixed phrases among them."""
    rng = random.Random(4)
    fixed = ["new york city", "à la carte", "Of The", "a a a", "one two three four"]
    rows = [(None, None), ("en", ""), ("en", " \t"), ("en", "x" * 3000), (None, "new york city " * 20)]
    for i in range(300):
        words = [rng.choice(fixed) if rng.random() < 0.2 else f"w{int(rng.random() ** 3 * 60)}" for _ in range(rng.randrange(200))]
        rows.append((rng.choice(["en", "fr", None]), "".join(w + rng.choice([" "] * 12 + ["\t", ". ", "\n", ",", " ! "]) for w in words)))
    return rows + rows[-3:]


@pytest.mark.parametrize("max_words,top", [(3, 50), (4, 10_000)])
def test_collocations(spark, max_words, top):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, id string")
    got = sorted(tuple(r) for r in collocations(docs, max_words=max_words, top=top).collect())
    assert got == expected(rows, max_words, 10, top)
    assert len(got) > 60


def test_dense_and_sparse_tiles_count_alike(monkeypatch):
    rng = phrases.np.random.default_rng(2)
    ids = phrases.mixed(phrases.np.arange(3000, dtype=phrases.np.uint64))
    left, right = (ids[(rng.random(60_000) ** 4 * 3000).astype(int)] for _ in range(2))
    order = rng.permutation(2000)
    known = phrases.np.sort(ids[:2000])
    dense = phrases.counted(left, right, known, order)
    monkeypatch.setattr(phrases, "DENSE", 10**9)
    sparse = phrases.counted(left, right, known, order)
    assert sorted(zip(*dense)) == sorted(zip(*sparse))
    assert Counter(zip(left, right)) == {(a, b): n for a, b, n in zip(*dense)}


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
