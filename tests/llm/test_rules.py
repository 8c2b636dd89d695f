"""Operators with exact rules, against plain Python on odd texts."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import line_stage, quality_stage
from martforge.llm.licenses import scan_licenses
from martforge.llm.mixing import mix_sources
from martforge.llm.quality import quality_rules
from martforge.llm.secrets import ASSIGN, crc_digits, scan_secrets
from martforge.llm.urls import url_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, texts, source=lambda i: f"s{i % 3}"):
    rows = [(i, t, source(i), "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, words string")


def test_quality_statistics(spark, odd_texts):
    got = {r["doc_id"]: r for r in quality_rules(documents(spark, odd_texts)).collect()}
    assert len(got) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = got[i]
        assert r["n_words"] == len(words)
        assert r["word_chars"] == sum(map(len, words))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["n_repeat_words"] == len(repeated)
        assert r["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r["kept"] and r["base_failed"])


def test_quality_rejects_documents_of_recurring_lines(spark):
    # Made-up pages: one menu everywhere; the first 30 also have text of their own.
    menu = "\n".join(f"menu entry {'abcdefghij'[k]}" for k in range(10))
    own = lambda i: " ".join(f"own{i}x{k}" for k in range(60))
    texts = [f"{menu}\n{own(i)}" for i in range(30)] + [f"{menu}\ntail number{i}" for i in range(10)]
    got = quality_rules(documents(spark, texts, lambda i: None)).filter("not kept").collect()
    assert sorted(r["doc_id"] for r in got) == list(range(30, 40))


def test_recurring_lines_count_alike_in_large_sources_and_at_any_length(spark):
    # Made-up pages: 12 hold little but one long notice, in a source of 4,000 others.
    notice = " ".join("abcdefghijklmnopqrstuvwxyz"[k % 26] * (1 + k // 26) for k in range(40))
    page = F.when(F.col("id") < 12, F.concat(F.lit(f"{notice}\n"), F.hex(F.xxhash64("id"))))
    own = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(30)), lambda k: F.translate(F.hex(F.xxhash64("id", k)), "0123456789", "ghijklmnop")), " ")
    docs = spark.range(4_012).select(F.col("id").alias("doc_id"), F.coalesce(page, own).alias("text"), F.lit("x").alias("source"))
    assert sorted(r["doc_id"] for r in quality_rules(docs).filter("not kept").collect()) == list(range(12))


def test_near_copies_keep_their_text_until_one_is_chosen(spark):
    # Made-up pages: 60 near copies, each with one line missing and one of its own, and 30 pages with a common notice.
    letters = "abcdefghijklmnopqrstuvwxyz"
    name = lambda i: letters[i % 26] + letters[i // 26]
    story = [" ".join(f"{x}{y}" for y in letters[:8]) for x in letters[:20]]
    copies = ["\n".join([*story[: i % 20], *story[i % 20 + 1 :], f"sent by {name(i)}"]) for i in range(60)]
    pages = ["\n".join(["all rights are reserved", " ".join(f"{name(i)}{x}{y}" for x in letters[:5] for y in letters[:8])]) for i in range(30)]
    docs = documents(spark, copies + pages).withColumns({"source": F.lit("x"), "n_chars": F.length("text")})
    kept = line_stage(spark, quality_stage(spark, docs, ""), "")
    got = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert len(got) == 90
    assert all(got[i] == copies[i] for i in range(60))
    assert all("reserved" not in got[i] for i in range(60, 90))


def test_license_phrases_and_notices(spark, odd_texts):
    grant = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and any associated documentation files (the Software), to deal in the Software without restriction"
    )
    texts = odd_texts + ["The MIT  License; mit-license CC BY, GNU General\nPublic License", "gnu general public", grant]
    got = {}
    for r in scan_licenses(documents(spark, texts)).collect():
        got.setdefault(r["id"], []).append((r["exact"], r["label"], r["first_word"]))
    n = len(odd_texts)
    assert sorted(got) == [n, n + 2]
    assert sorted(got[n]) == [(True, "cc-by", 5), (True, "gpl", 7), (True, "mit", 1), (True, "mit", 3)]
    assert [x[:2] for x in got[n + 2]] == [(False, "mit")]


def test_secret_spans(spark, odd_texts):
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"
    # Made-up credentials; the second token has a wrong checksum.
    texts = odd_texts + [
        'É İ PASSWORD = "hunter2hunter2" token:token=abcdef token=abc secret_token: xyzxyz',
        f"AKIA{'Z9' * 10} AKIAshort {'ab12' * 8} ghp_{body}{crc_digits(body)} ghp_{body}000000",
    ]
    got = {r["doc_id"]: [(s["start"], s["end"], s["kind"]) for s in r["spans"]] for r in scan_secrets(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        want = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text or "") if len(m[2]) >= 6]
        want += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        want += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        assert sorted(x for x in got[i] if x[2] != "checked") == sorted(want)
    assert [x[2] for x in got[len(texts) - 1]].count("checked") == 1


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es", "block")]
    cases = {
        "http://WWW.Example.com/en/1?q=/x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/1#t": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "x://b.net/estate://c": ("b.net", "/estate://c", "net/es", "block"),
        "no scheme.com/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = list(cases) * 2
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = url_verdicts(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == len(urls)
    for r in got:
        assert tuple(r)[1:] == cases[urls[r["page_id"]]]


@pytest.mark.parametrize("share", [0.4, 1.5, 2.0])
def test_mix_hits_targets(spark, odd_texts, share):
    texts = odd_texts[:-4] + [f"word{i} " * (1 + i * 7 % 50) for i in range(400)]
    docs = documents(spark, texts, lambda i: [None, "b", "B", "é", "zz"][min(i % 13, 4)])
    rows = sorted(mix_sources(docs, share=share).collect())
    assert rows == sorted(mix_sources(docs, share=share).collect()) and len(rows) == len(texts)
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        s = source[r["doc_id"]]
        assert r["size"] == len(WORD.findall(texts[r["doc_id"]] or "")) and r["taken"] <= 2 * r["size"]
        sizes[s] += r["size"]
        taken[s] += r["taken"]
        target[s] = r["target"]
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    want, capped = {}, set()
    while True:  # share by weight, cap, share the excess again
        left = share * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)
        free = [s for s in order if s not in capped]
        want = {s: left * weight[s] / sum(weight[x] for x in free) for s in free} | {s: 2 * sizes[s] for s in capped}
        over = {s for s in free if want[s] > 2 * sizes[s] + 1e-6}
        if not over:
            break
        capped |= over
    for s in order:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - want[s]) <= max(30, 0.03 * want[s])


def test_one_document_closes_the_gap_of_a_source(spark):
    """Made-up rows without ids, all equal or all different."""
    rows = [(None, "one two three four five", "a")] * 300 + [(None, f"word{i} " * 5, "b") for i in range(300)]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=0.7).groupBy("target").sum("taken")
    assert all(abs(r["target"] - r["sum(taken)"]) <= 3 for r in mix.collect())


def test_varied_documents_are_preferred(spark):
    rows = [(i, " ".join(f"w{k % (2 if i % 2 else 20)}" for k in range(20)), "a") for i in range(2000)]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=0.3).filter("copies > 0").collect()
    varied = sum(r["doc_id"] % 2 == 0 for r in mix)
    assert len(mix) == 600 and 500 < varied < 600  # in proportion to 1 and 0.1: 545


def test_recurring_lines_are_cut_out(spark):
    own = lambda i: " ".join(f"{'abcdefghijklmnopqrstuvwxyz'[i]}{k}" for k in range(30))
    texts = [f"All rights  reserved\n\n{own(i)}\nall rights reserved" for i in range(12)] + [None]
    got = {r["doc_id"]: r["cleaned"] for r in quality_rules(documents(spark, texts, lambda i: "x")).collect()}
    assert got == {i: f"\n{own(i)}" for i in range(12)} | {12: None}


def test_hosts_of_many_labels(spark):
    pages = spark.createDataFrame([(1, "http://" + "a." * 20_000 + "example.com/en/x")], "page_id long, url string")
    rules = spark.createDataFrame([("example.com", "/en/", "block")], "host string, path string, verdict string")
    assert url_verdicts(pages, rules).first()["verdict"] == "block"


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).filter("doc_id < 0")
    assert quality_rules(docs).count() == 0
    assert scan_licenses(docs).count() == 0
    assert scan_secrets(docs).count() == 0
    assert mix_sources(docs).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_verdicts(pages, spark.createDataFrame([], "host string, path string, verdict string")).count() == 0
