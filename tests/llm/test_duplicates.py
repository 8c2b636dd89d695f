"""Duplicate, leak and boilerplate operators against plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from martforge.llm import words
from martforge.llm.extraction import block_cost, extract_main_text, main_text, minimum_cut, page_blocks
from martforge.llm.leaks import find_leaks, tiles
from martforge.llm.repeats import remove_repeats
from martforge.llm.similar import link_groups, similar_documents
from martforge.llm.templates import drop_recurring_lines
from martforge.llm.words import Words
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, key string, class int")


def edited(rng: random.Random, text: str, edits: int) -> str:
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def corpus(odd_texts):
    """Made-up texts with exact copies, near copies, shared and inner repeats."""
    rng = random.Random(5)
    base = [prose(rng, n, 5000) for n in (30, 80, 200, 400)]
    near = [edited(rng, t, k) for t in base for k in (1, 2, 4, 8, 12) for _ in range(3)]
    passage = prose(rng, 40, 5000)
    return odd_texts + base + near + base[:2] + [f"{passage} {prose(rng, 50, 5000)} {passage}" for _ in range(6)] + ["é É a", "É É A", "A é a"]


def test_repeated_passages(spark, odd_texts):
    texts = corpus(odd_texts)
    got = {r["doc_id"]: r for r in remove_repeats(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    seen = set()
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone |= set(range(k, k + 20))
            seen.add(window)
        assert got[i]["n_words"] == len(words)
        assert got[i]["kept"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert {k for s in got[i]["removed"] for k in range(s["start"], s["end"])} == gone


def test_similar_components(spark, odd_texts):
    texts = corpus(odd_texts)
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate(fold))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    for size in (4_000_000, 500):  # one task per group, and groups cut into blocks
        got = similar_documents(documents(spark, texts), block_shingles=size).collect()
        assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == [
            (i, len(sets[i]), label[i]) for i in range(len(texts))
        ]


def test_sets_with_own_shingles_link_to_the_largest_group():
    common = list(range(1, 85))
    grown = common + list(range(100, 116))  # 16 shingles that no other set has
    wide = common[4:] + list(range(200, 212))
    sets = [np.array(sorted(s), np.uint64) for s in (wide, common, grown, [x for x in wide if x != 5])]
    for order in ([0, 1, 2, 3], [2, 0, 3, 1], [3, 2, 1, 0]):
        assert len(set(link_groups([sets[k] for k in order], 75))) == 1


def test_leaks_found_in_any_order(spark, odd_texts):
    rng = random.Random(9)
    items = [prose(rng, 40, 5000) for _ in range(5)] + [None, "", "too short"]
    halves = items[1].split()
    texts = odd_texts + [
        f"{prose(rng, 30, 5000)} {items[0].upper()} end",
        " ".join(halves[20:] + ["between"] + halves[:20]),
        " ".join(items[2].split()[:15]),
    ]
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = sorted((r["doc_id"], r["item_id"], r["n_tiles"], r["coverage"]) for r in find_leaks(documents(spark, texts), tests).collect())
    n = len(odd_texts)
    assert got == [(n, 0, 1, 1.0), (n + 1, 1, 2, 1.0)]


def test_tiles_take_the_longest_first():
    item = np.arange(1, 13, dtype=np.uint64)
    text = np.array([9, 10, 11, 12, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 0, 4, 5, 6], np.uint64)
    assert tiles(item, text, 3) == [(0, 5, 9), (9, 1, 3)]


def test_recurring_templates_are_dropped(spark):
    own = lambda i: f"paragraph {'abcdefghijklmnopqrstuvwxyz'[i]} stands alone"
    texts = [f"{own(i)}\nposted on day {i} by user{i} at noon\nlast" for i in range(20)] + [None, "", "posted on day"]
    got = {r["doc_id"]: r["text"] for r in drop_recurring_lines(documents(spark, texts), min_documents=15).collect()}
    assert got[20] is None and got[21] == "" and got[22] == "posted on day"
    assert all("posted" not in got[i] and "last" not in got[i] for i in range(20))


def test_templates_recur_alike_in_large_corpora(spark):
    own = F.translate(F.hex(F.xxhash64("id")), "0123456789", "ghijklmnop")
    notice = F.when(F.col("id") < 12, "\nall rights are reserved").otherwise("")
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(own, notice).alias("text"))
    assert drop_recurring_lines(docs).filter("dropped_lines = 1").count() == 12


def test_long_recurring_lines_are_dropped(spark):
    letters = "abcdefghijklmnopqrst"
    notice = " ".join(f"{a}{b}" for a in letters[:6] for b in letters[:10])
    got = drop_recurring_lines(documents(spark, [f"{x}\n{notice}" for x in letters])).collect()
    assert sorted(r["text"] for r in got) == list(letters)


def test_lines_that_begin_alike_have_templates_of_their_own(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    word = lambda i, k: letters[i % 26] + letters[i // 26] + letters[k]
    begin = lambda end: f"see also the {end}"
    rare = [begin("terms of use here")] * 12 + [begin(f"page that {word(i, 0)} wrote") for i in range(12)]
    other = [begin(" ".join(word(i, k) for k in range(4))) for i in range(60)]
    short = [begin(word(i, 5)) for i in range(30)]
    texts = [f"{word(i, 9)}\n{line}" for i, line in enumerate(rare + other + short)]
    got = {r["doc_id"] for r in drop_recurring_lines(documents(spark, texts)).filter("dropped_lines > 0").collect()}
    assert got == set(range(len(rare)))


def test_main_text():
    page = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies on this site.</div><article><h1>A &amp; B</h1><p>First   line<br>goes on.
    <p>Second <b>one</b> is here.</p><form><input> Sign up</form><div id=comments><p>Nice text, thank you all.</p></div></article>
    <footer>&copy; site</footer>"""
    assert main_text(page) == "A & B\nFirst line goes on.\nSecond one is here."
    assert [main_text(x) for x in (None, "", "<div></nav>")] == ["", "", ""]


def test_neighbours_decide_where_names_and_words_do_not():
    line = "This is a longer line of the article, and it ends like one."
    page = f"<div><p>{line}</p><p>See <a href=x>the other part</a></p><p>{line}</p></div><div><a href=y>See the other part</a></div>"
    alone = [block_cost(b) > 0 for b in page_blocks(page)]
    assert alone == [True, False, True, False]
    assert main_text(page) == f"{line}\nSee the other part\n{line}"


def test_parts_of_articles_may_have_names_of_boilerplate():
    page = '<article><p>The first part is here.</p><div class="related-work"><p>Others have shown this.</p></div><div class="related-posts">More</div></article>'
    assert main_text(page) == "The first part is here.\nOthers have shown this."


def test_page_texts_of_a_table(spark):
    """Made-up pages: the first kind marks its article, the last has markup left open."""
    line = lambda i: f"Line {'abcdefgh'[i % 8]} tells a story that goes on for a while."
    marked = [f"<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{line(i)}</p></article><footer>Imprint</footer>" for i in range(40)]
    rows = [(i, "u", html, "x") for i, html in enumerate([*marked, None, "", "<a " * 50_000, f"<p>{line(0)}" * 2000])]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert [got[i] for i in range(40)] == [f"Title\n{line(i)}" for i in range(40)]
    assert got[40] == got[41] == "" and got[43] == "\n".join([line(0)] * 2000)
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_tiles_of_one_repeated_word():
    assert tiles(np.full(100, 7, np.uint64), np.full(50_000, 7, np.uint64), 5) == [(0, 0, 100)]


def test_long_texts_hash_like_short_ones(monkeypatch):
    text = pa.array([" ".join(f"w{i}" for i in range(500)), "", "é " * 300])
    whole = Words(text)
    monkeypatch.setattr(words, "PIECE", 64)
    assert (Words(text).hashes == whole.hashes).all() and (Words(text).rolling(7) == whole.rolling(7)).all()


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(2)
    for _ in range(100):
        n = rng.randint(1, 7)
        costs = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def price(labels):
            wrong = sum(abs(c) for c, x in zip(costs, labels) if x != (c > 0))
            return wrong + sum(w for a, b, w in edges if labels[a] != labels[b])

        best = min(price([bool(k >> i & 1) for i in range(n)]) for k in range(1 << n))
        assert abs(price(minimum_cut(costs, edges)) - best) < 1e-6


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).filter("doc_id < 0")
    assert remove_repeats(docs).count() == similar_documents(docs).count() == drop_recurring_lines(docs).count() == 0
    assert find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
