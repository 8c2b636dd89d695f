"""Secret scans: find credentials in documents."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,kind:string>>"
# Kinds in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "checked")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Published token format: a prefix, 30 random letters or digits, and their
# CRC-32 as six base-62 digits.
CHECKED = re.compile(r"(?:gh[opsru]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("gho_", "ghp_", "ghs_", "ghr_", "ghu_", "npm_"),
}


def crc_digits(body: str) -> str:
    """CRC-32 of a token body as six base-62 digits."""
    n, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        n, digit = divmod(n, 62)
        digits = BASE62[digit] + digits
    return digits


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, keywords in KEYWORDS.items():
        for keyword in keywords:
            automaton.add_word(keyword, (kind, len(keyword)))
    automaton.make_automaton()
    return automaton


def accept(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 6
    if kind == "access":
        return match.end() - match.start() >= 20
    return crc_digits(match[1]) == match[2]


def find_secrets(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """Spans of one text as (start, end, kind).

    One pass of the automaton over the text with A-Z in lower case finds every
    keyword; the pattern of its kind is then tried at that place only, and never
    inside the previous match of the kind, which gives the same matches as
    searching the whole text. Long hexadecimal runs have no keyword.
    """
    found = [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    lower = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    patterns = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}
    free = dict.fromkeys(patterns, 0)
    hits = sorted((last - length + 1, kind) for last, (kind, length) in automaton.iter(lower))
    for start, kind in hits:
        if start >= free[kind] and (match := patterns[kind].match(text, start)):
            free[kind] = match.end()
            if accept(kind, match):
                found.append((start, match.end(), kind))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = keyword_automaton()
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
    for batch in batches:
        spans = [
            [{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(text.as_py() or "", automaton)]
            for text in batch.column(1)
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["id", "spans"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` of every document: credentials found in the whole
    text, with start and end in code points.

    Kinds: ``assign`` (a value of 6 or more characters given to a name such as
    password or api_key), ``access`` (access key ids), ``hex`` (24 or more
    hexadecimal digits) and ``checked`` (tokens whose embedded checksum is
    right). Null and empty texts have no spans; every input row gives one row.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(scan_batches, f"id {kind}, spans {SPANS}").withColumnRenamed("id", id_col)
