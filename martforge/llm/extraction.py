"""HTML extraction: the main text of web pages, separated from boilerplate by a
minimum cut."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tags end before the next "<" outside quotes, so unclosed ones cost no second look.
ATTRIBUTES = r"""(?:[^<>"']|"[^"]*"|'[^']*')*+"""
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|title|iframe)\b{ATTRIBUTES}>.*?(?:</\1\s*+>|\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9]*+)({ATTRIBUTES})>|<[!?/][^<>]*+>",
    re.DOTALL | re.IGNORECASE,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
NAME_PART = re.compile(r"[a-z]+")
WHITE = re.compile(r"\s+")

# Elements that hold blocks, and elements that only end one.
CONTAINERS = frozenset(
    "article main section div nav header footer aside form ul ol dl table figure details body blockquote button fieldset dialog".split()
)
BREAKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption pre hr figcaption summary address option head html".split())
# What elements and names say for and against main text, beside the words in them.
ELEMENT_COST = {
    "article": 3.0, "main": 2.0, "nav": -8.0, "footer": -8.0, "aside": -8.0, "form": -8.0, "button": -8.0, "dialog": -8.0, "header": -5.0,
}
GOOD_NAMES = frozenset("article content entry post story main body".split())
BAD_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disclaimer footer login menu modal nav navbar navigation newsletter popup promo promoted sidebar signup sponsor sponsored subscribe "
    "toolbar widget".split()
)
# These also name parts of articles: they only count alone or with general words.
UNSURE_NAMES = frozenset("header notice notices related reply replies search share sharing social".split())
GENERAL_NAMES = frozenset("area articles bar block box buttons container items links list page posts section site top wrapper".split())
NAME_COST, GOOD_NAME_COST = -8.0, 2.0
MOST_EVIDENCE = 3.0
NEIGHBOUR, SIBLING = 0.5, 1.0

# Log-odds of main text by ``block_features``; the start of what is learnt.
TEXT_WEIGHTS = (-1.5, 0.8, -4.0, 1.0, -1.0)
MOST_LOG_ODDS = 2.5
SURE = 2.0  # evidence from which on a block is an example to learn from
SAMPLE_PAGES, SAMPLE_BLOCKS = 500, 20_000


def name_cost(attributes: str) -> float:
    """Evidence of an element's class, id and role."""
    names = [set(NAME_PART.findall(x)) for found in NAMED.findall(attributes) for x in "".join(found).lower().split()]
    if any(x & BAD_NAMES or (x & UNSURE_NAMES and x <= UNSURE_NAMES | GENERAL_NAMES) for x in names):
        return NAME_COST
    return GOOD_NAME_COST if any(x & GOOD_NAMES for x in names) else 0.0


def inner_evidence(outer: float, change: float) -> float:
    """Evidence inside an element. Several good signs are no better than one,
    and none makes up for the boilerplate around it."""
    return outer if outer < 0 < change else min(MOST_EVIDENCE, outer + change)


class Block(NamedTuple):
    text: str
    parent: int  # number of the element that holds the block
    cost: float  # evidence of the elements around it
    linked: int  # characters inside links


def page_blocks(html: str) -> list[Block]:
    """Runs of text between block elements, in page order. Elements that are
    never closed end with the element around them."""
    blocks: list[Block] = []
    stack = [("", 0, 0.0)]  # element, its number, evidence down to it
    parts: list[str] = []
    count = linked = in_link = last = 0

    def finish() -> None:
        nonlocal linked
        text = WHITE.sub(" ", unescape("".join(parts))).strip()
        parts.clear()
        if text:
            blocks.append(Block(text, stack[-1][1], stack[-1][2], linked))
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) if in_link else 0

    for tag in MARKUP.finditer(html):
        if tag.start() > last:
            take(html[last : tag.start()])
        last = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            in_link = 0 if tag[2] else 1
        elif name == "br":
            parts.append(" ")
        elif name in BREAKS:
            finish()
        elif name in CONTAINERS:
            finish()
            if not tag[2]:
                count += 1
                change = ELEMENT_COST.get(name, 0.0) + name_cost(tag[4])
                stack.append((name, count, inner_evidence(stack[-1][2], change)))
            elif any(name == x[0] for x in stack):
                while stack.pop()[0] != name:
                    pass
            in_link = 0
    take(html[last:])
    finish()
    return blocks


def block_features(block: Block) -> tuple[float, ...]:
    """Signs of main text in the words of a block: how many there are, links,
    a sentence's end, and characters that aren't letters."""
    words = block.text.count(" ") + 1
    marks = 1 - (sum(map(str.isalpha, block.text)) + words - 1) / len(block.text)
    return (
        1.0,
        min(np.log1p(words), 6.0),
        min(1.0, block.linked / len(block.text)),
        float(block.text[-1] in ".!?:;\"')”»…。"),
        10 * max(0.0, marks - 0.05),
    )


def learnt_weights(features: np.ndarray, is_main: np.ndarray, start: tuple[float, ...] = TEXT_WEIGHTS) -> tuple[float, ...]:
    """Logistic regression by Newton's method, with both labels of equal weight
    in all. Weights are drawn to ``start``, so few examples change little."""
    weights = prior = np.array(start)
    share = is_main.mean()
    weight = np.where(is_main > 0, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9))
    for _ in range(20):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (weight * (is_main - chance)) - (weights - prior)
        curve = (features * (weight * chance * (1 - chance))[:, None]).T @ features + np.eye(len(prior))
        weights = weights + np.linalg.solve(curve, slope)
    return tuple(weights.tolist())


def block_cost(block: Block, weights: tuple[float, ...] = TEXT_WEIGHTS) -> float:
    """What it costs to call a block boilerplate, less what it costs to call it
    main text: the evidence around it and the log-odds of its words."""
    odds = sum(x * w for x, w in zip(block_features(block), weights))
    return block.cost + max(-MOST_LOG_ODDS, min(MOST_LOG_ODDS, odds))


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels of least total cost: each node pays its cost for the label against
    its sign, each edge its weight when its ends differ. True is positive.

    Each positive node sends flow along shortest paths to negative ones. When it
    has some left and no path, what it still reaches keeps its label, and no
    later flow can leave from there.
    """
    spare = list(costs)
    capacity: list[dict[int, float]] = [{} for _ in costs]
    for a, b, weight in edges:
        capacity[a][b] = capacity[a].get(b, 0.0) + weight
        capacity[b][a] = capacity[b].get(a, 0.0) + weight
    positive = [False] * len(costs)
    for source in range(len(costs)):
        while spare[source] > 1e-9 and not positive[source]:
            queue, before, end = deque([source]), {source: -1}, -1
            while queue and end < 0:
                a = queue.popleft()
                for b, room in capacity[a].items():
                    if room > 1e-9 and b not in before and not positive[b]:
                        before[b] = a
                        if spare[b] < -1e-9:
                            end = b
                            break
                        queue.append(b)
            if end < 0:
                for a in before:
                    positive[a] = True
                break
            path = [end]
            while before[path[-1]] >= 0:
                path.append(before[path[-1]])
            sent = min(spare[source], -spare[end], *(capacity[a][b] for b, a in zip(path, path[1:])))
            spare[source] -= sent
            spare[end] += sent
            for b, a in zip(path, path[1:]):
                capacity[a][b] -= sent
                capacity[b][a] += sent
    return positive


def main_text(html: str | None, weights: tuple[float, ...] = TEXT_WEIGHTS) -> str:
    blocks = page_blocks(html or "")
    edges, latest = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEIGHBOUR))
        if block.parent in latest:
            edges.append((latest[block.parent], i, SIBLING))
        latest[block.parent] = i
    kept = minimum_cut([block_cost(b, weights) for b in blocks], edges)
    return "\n".join(b.text for b, k in zip(blocks, kept) if k)


def example_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of the blocks whose elements leave no doubt, and their label."""
    for batch in batches:
        for html in batch.column("html"):
            blocks = [b for b in page_blocks(html.as_py() or "") if abs(b.cost) >= SURE]
            features = pa.array([block_features(b) for b in blocks], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([features, pa.array([b.cost > 0 for b in blocks], pa.bool_())], names=["features", "is_main"])


def text_weights(pages: DataFrame, html: str, sample_pages: int, sample_blocks: int) -> tuple[float, ...]:
    """Learn what main text looks like from pages that mark it. The sample is
    bounded: ``sample_pages`` pages, first by a hash, and ``sample_blocks`` blocks."""
    sample = pages.select(F.col(html).cast("string").alias("html")).orderBy(F.xxhash64("html")).limit(sample_pages)
    rows = sample.mapInArrow(example_batches, "features array<double>, is_main boolean").limit(sample_blocks).toArrow()
    if not len(rows):
        return TEXT_WEIGHTS
    features = np.array(rows.column("features").to_pylist())
    return learnt_weights(features, rows.column("is_main").to_numpy().astype(float))


def extract_batches(weights: tuple[float, ...]):
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            texts = pa.array([main_text(html.as_py(), weights) for html in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), texts], names=["id", "url", "text"])

    return batches


def extract_main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url: str = "url",
    html: str = "html",
    sample_pages: int = SAMPLE_PAGES,
    sample_blocks: int = SAMPLE_BLOCKS,
) -> DataFrame:
    """The id, url and ``text`` of every page: headings and paragraphs of the
    article, one per line, without menus, adverts, forms, comments and the like.

    A page is cut into blocks. The elements around a block and a classifier of
    its words give it a cost for either label; blocks that are neighbours or
    have one parent pay for different labels. The cheapest labelling is a
    minimum cut. The classifier learns from a sample of pages whose elements
    mark the article, and so helps with those that don't.

    Null and empty pages have an empty text; broken markup is read as far as it
    goes; texts of any length are read whole, in time proportional to them;
    repeated rows are all returned.
    """
    kinds = {c: pages.schema[c].dataType.simpleString() for c in (id_col, url)}
    rows = pages.select(F.col(id_col).alias("id"), F.col(url).alias("url"), F.col(html).cast("string").alias("html"))
    return rows.mapInArrow(extract_batches(text_weights(pages, html, sample_pages, sample_blocks)), f"id {kinds[id_col]}, url {kinds[url]}, text string").withColumnsRenamed({"id": id_col, "url": url})
