"""The corpus jobs and the whole pipeline over folders of small made-up tables."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from martforge.llm import queries
from martforge.llm.leaks import find_leaks
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LICENSES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def folder_of(spark, tmp_path, rows, items=(("i1", "never found " * 8),)) -> str:
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(items), "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def row(doc_id, text, source="web"):
    return doc_id, text, "en", source, len(text or "")


@pytest.fixture
def odd_folder(spark, tmp_path, odd_texts):
    """Made-up notices and credentials among odd texts."""
    texts = odd_texts + [
        "The MIT License; mit license CC BY, GNU General\nPublic License",
        "free of charge to " * 8,
        'PASSWORD = "hunter2hunter2" AKIA' + "Z9" * 10 + " " + "ab12" * 8,
    ]
    rows = [row(i, t) for i, t in enumerate(texts)] + [row(None, "mit license"), row(0, "mit license"), row(0, "apache license")]
    return folder_of(spark, tmp_path, rows), rows


def test_license_job(spark, odd_folder):
    folder, rows = odd_folder
    expected = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
        places = [(i, label) for p, label in LICENSES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        at = [i for i, _ in places]
        expected.append((str(doc_id), len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))))
    got = queries.license_scan(spark, folder).collect()
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels")
    assert sorted(map(repr, expected)) == sorted(repr((str(r["doc_id"]), *[r[c] for c in columns])) for r in got)
    assert all(set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1 for r in got)
    assert [r["labels"] for r in got if r["n_words"] == 32] == [""]  # one phrase of a notice, over and over


def test_secret_job(spark, odd_folder):
    folder, rows = odd_folder
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    expected = []
    for doc_id, text, *_ in rows:
        found = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text or "") if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        kinds = Counter(x[3] for x in found)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))
        expected.append((str(doc_id), kinds["assign"], kinds["access"], kinds["hex"], sha256(listed.encode()).hexdigest()))
    got = queries.secret_scan(spark, folder).collect()
    assert sorted(expected) == sorted((str(r["doc_id"]), r["n_assign"], r["n_access"], r["n_hex"], r["base_sha256"]) for r in got)


def test_repeated_passage_job(spark, odd_texts, tmp_path):
    folder = folder_of(spark, tmp_path, [row(i, t) for i, t in enumerate(odd_texts)])
    got = {r["doc_id"]: r for r in queries.repeated_passages(spark, folder).collect()}
    seen = set()
    for i, text in enumerate(odd_texts):
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_sha256"]) == (len(words), len(gone), sha256(kept.encode()).hexdigest())


def test_items_of_one_repeated_phrase_are_found(spark):
    """A made-up item that says one phrase ten times."""
    text = "one small step now " * 10
    docs = spark.createDataFrame([(1, text), (2, "one small step now and nothing else")], "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame([("a", text)], "item_id string, text string")).collect()
    assert [(r["doc_id"], r["item_id"], r["coverage"]) for r in found] == [(1, "a", 1.0)]


def test_pipeline_with_odd_rows(spark, tmp_path):
    """Null ids stay, equal rows and near copies count once, benchmark items go."""
    rng = random.Random(9)
    texts = [prose(rng, 80, 5000) for _ in range(12)]
    leak = " ".join(f"item{i}word" for i in range(40))
    rows = [row(i, t) for i, t in enumerate(texts)]
    rows += [row(None, prose(rng, 80, 5000)), row(None, prose(rng, 80, 5000))]  # no id, different texts
    rows += [row(3, texts[3])] * 2 + [row(50, texts[4]), row(51, texts[5] + " more"), row(None, texts[6])]
    rows += [row(60, f"{texts[7][:100]} {leak}"), row(61, None), row(62, ""), row(63, "too short")]
    folder = folder_of(spark, tmp_path, rows, [("i1", leak)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r["text"] for r in docs.collect()) == sorted(texts + [rows[12][1], rows[13][1]])
    assert sorted(str(r["doc_id"]) for r in docs.collect()) == sorted([*map(str, range(12)), "None", "None"])
    mix = corpus_pipeline.run(spark, folder).collect()
    assert {r["text"] for r in mix} <= {r["text"] for r in docs.collect()} and all(r["copies"] in (1, 2) for r in mix)


def test_pipeline_without_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder_of(spark, tmp_path, [])).count() == 0
