"""Secrets in texts: three fixed formats, and values in a credential's place that would be costly to guess.

The cost of guessing a value is that of its cheapest reading: a dynamic program
cuts it into words that are common in passwords or in the documents, dates, repeated characters, keyboard walks and spans
that need brute force, and multiplies the guesses each part takes.  A made-up
placeholder such as ``changeme123`` is cheap, a generated key is not.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorage.session import saved

SPANS_SCHEMA = ("doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
                "n_guess long, top_guess_log10 double")
KINDS = ("assign", "access", "hex", "guess")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_HEX_MARKS = bytes(0x68 if chr(i) in "0123456789abcdef" else 0x20 for i in range(256))
# Long names may end a longer one (dbPassword, PGPASSWORD); short ones need a word's start or a capital (dbPass).
_CONTEXT = re.compile(r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?"""
                      r"""|(?:api|access|private|secret|client|auth)[_-]?key"""
                      r"""|(?:(?<![a-z])|(?-i:(?<=[a-z])(?=[A-Z])))(?:pass|bearer|auth|pin))["']?[ \t]*[:=]"""
                      r"""[ \t]*["']?([^\s"'<>]{6,})""", re.IGNORECASE | re.ASCII)
_CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "credential", "bearer", "auth", "pin", "key")

# Words most often found in passwords and placeholders, commonest first.
COMMON_WORDS = """password admin welcome login letmein master monkey dragon qwerty secret test user guest root hello
change default example sample changeme token passwd pass demo football baseball princess sunshine shadow summer winter
spring autumn love money freedom superman batman michael jordan charlie thomas daniel jessica ashley hunter ranger
soccer hockey killer pepper ginger cookie summer orange purple yellow silver golden black white green blue red house
computer internet server database system manager service account company office london paris berlin madrid secure
private public local value string here your my the enter insert replace none null undefined true false""".split()
_WORD_RANK = {w: r for r, w in reversed(list(enumerate(COMMON_WORDS, 1)))}
_LONGEST_WORD = 30
# A whole word of the text, neither part of a mixed string nor in the place of a credential's value.
_PLAIN_WORD = r"""(?<![\p{L}\p{N}_$@#%&*+/=:-])(?<![:=][ \t"']{1,3})\p{L}{4,30}(?![\p{L}\p{N}_$@#%&*+/=-])"""
_LEET = str.maketrans("4301$@57", "aeoisast")
_KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_NEXT_KEY = {pair for row in _KEY_ROWS for line in (row, row[::-1]) for pair in zip(line, line[1:], strict=False)}
_DATE = re.compile(r"(?:19|20)\d\d[-/.]?[01]\d[-/.]?[0-3]\d|[0-3]\d[-/.]?[01]\d[-/.]?(?:19|20)\d\d|(?:19|20)\d\d")
_DATE_COST = math.log10(365 * 120)


def word_ranks(docs: DataFrame, *, min_count: int = 5, min_share: float = 1e-7) -> dict[str, int]:
    """Words of four to thirty letters by their frequency in all rows of ``docs``, the commonest first, from rank 1.

    A word counts where it stands in running text, not where a credential's
    value would.  Kept are words found ``min_count`` times and at least once
    in ``1 / min_share`` words, which bounds the dictionary for any input.
    """
    counts = saved(docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_PLAIN_WORD), F.lit(0))).alias("word"))
                   .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    found = counts.where(F.col("n") >= min_share * total).collect()
    return {r["word"]: i for i, r in enumerate(sorted(found, key=lambda r: (-r["n"], r["word"])), 1)}


def guess_cost(value: str, ranks: Mapping[str, int] = _WORD_RANK) -> float:
    """Log10 of the guesses that the cheapest reading of ``value`` takes; 0 for the empty value.

    ``ranks`` gives more words besides those common in passwords.
    The work grows in proportion to the length: words and dates have a longest
    form, and repeats and walks are taken to their full extent.
    """
    low = value.lower()
    plain = low.translate(_LEET)
    pool = sum(size for size, found in ((10, any(map(str.isdigit, value))), (26, value != value.upper()),
                                        (26, value != low), (33, not value.isalnum())) if found)
    brute = math.log10(pool or 10)
    cost = [0.0] + [math.inf] * len(value)
    repeat = walk = 0
    for end in range(1, len(value) + 1):
        offers = [(end - 1, brute)]
        repeat = repeat + 1 if end > 1 and low[end - 1] == low[end - 2] else 1
        walk = walk + 1 if end > 1 and (low[end - 2], low[end - 1]) in _NEXT_KEY else 1
        if repeat >= 3:
            offers.append((end - repeat, brute + math.log10(repeat)))
        if walk >= 3:
            offers.append((end - walk, math.log10(47 * 2 * walk)))
        for size in range(2, min(_LONGEST_WORD, end) + 1):
            word = plain[end - size:end]
            rank = min(_WORD_RANK.get(word, math.inf), ranks.get(word, math.inf))
            if rank < math.inf:
                changed = value[end - size:end] != word
                offers.append((end - size, math.log10(rank * (4 if changed else 1) + 1)))
        for size in (4, 8, 10):
            if size <= end and _DATE.fullmatch(value, end - size, end):
                offers.append((end - size, _DATE_COST if size > 4 else 2.1))
        cost[end] = min(cost[start] + more for start, more in offers)
    return cost[-1]


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the fixed formats: leftmost matches of each kind that do not overlap."""
    spans = []
    if "=" in text or ":" in text:
        low = text.lower()
        if any(word in low for word in _ASSIGN_WORDS):
            spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    if b"h" * 16 in text.encode("latin-1", "replace").translate(_HEX_MARKS):
        spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return spans


def credential_values(text: str, ranks: Mapping[str, int] = _WORD_RANK) -> Iterator[tuple[int, int, float]]:
    """``(start, end, cost)`` of the values that stand where a credential would."""
    if "=" not in text and ":" not in text:
        return
    low = text.lower()
    if any(word in low for word in _CONTEXT_WORDS):
        for m in _CONTEXT.finditer(text):
            value = m[1].rstrip(".,;:)]}")
            if len(value) >= 6:
                yield m.start(1), m.start(1) + len(value), guess_cost(value, ranks)


def find_secrets(text: str, min_guess_log10: float = 10.0,
                 ranks: Mapping[str, int] = _WORD_RANK) -> tuple[list[tuple[int, int, str]], float]:
    """All secret spans of ``text`` in order, and the highest guess cost of a credential value (0 without one).

    A value that costs ``10 ** min_guess_log10`` guesses or more is added as
    ``guess`` unless a fixed format covers it already.
    """
    spans, top = base_spans(text), 0.0
    fixed = list(spans)
    for start, end, cost in credential_values(text, ranks):
        top = max(top, cost)
        if cost >= min_guess_log10 and not any(a < end and start < b for a, b, _ in fixed):
            spans.append((start, end, "guess"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))), top


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame, *, min_guess_log10: float = 10.0) -> DataFrame:
    """Secret counts and spans for every row of ``docs``, over its whole text.

    Spans read ``kind:start:end`` in code points, the end excluded.  A null or
    empty text has none; an empty table gives an empty result.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(docs))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(7)]
            for text in batch.column(1):
                spans, top = find_secrets(text.as_py() or "", min_guess_log10, ranks.value)
                count = {k: sum(kind == k for _, _, kind in spans) for k in KINDS}
                base = [s for s in spans if s[2] != "guess"]
                row = (count["assign"], count["access"], count["hex"],
                       hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans), count["guess"], top)
                for column, value in zip(columns, row, strict=True):
                    column.append(value)
            types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                [f.split()[0] for f in SPANS_SCHEMA.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(scan, SPANS_SCHEMA)


def mask_secrets(docs: DataFrame, *, min_guess_log10: float = 10.0, mask: str = "[secret]") -> DataFrame:
    """``docs`` with each secret span of ``text`` replaced by ``mask``; overlapping spans become one mask.

    Keeps every row and column; null texts stay null.
    """
    at = docs.columns.index("text")
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(docs))

    def masked(text: str | None) -> str | None:
        spans, _ = find_secrets(text, min_guess_log10, ranks.value) if text else ([], 0.0)
        if not spans:
            return text
        out, done = [], 0
        for start, end, _ in spans:
            if start >= done:
                out += [text[done:start], mask]
            done = max(done, end)
        return "".join([*out, text[done:]])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([masked(t.as_py()) for t in batch.column(at)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], texts, *batch.columns[at + 1:]],
                                             batch.schema.names)

    return docs.mapInArrow(replace, docs.schema)
