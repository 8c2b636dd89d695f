"""Small made-up documents with odd rows, shared by the corpus tests."""

from __future__ import annotations

import random

import pytest


def prose(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    """Made-up text: random words, now and then a line break or a tab."""
    gaps = [" "] * 12 + ["\n", "\t", "  ", "\r\n"]
    return "".join(f"w{rng.randrange(vocabulary)}{rng.choice(gaps)}" for _ in range(words))


ODD_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "été\x0bnaïve\u00a0joined \u2003 wide",
    "same line\nsame line\n\nsame line ",
    "a b c d e f g h " * 40,
    "x" * 5000,
]


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    texts = ODD_TEXTS + [prose(rng, n) for n in (3, 19, 20, 21, 60, 200, 3000)]
    return texts + texts[-3:]  # repeated rows
