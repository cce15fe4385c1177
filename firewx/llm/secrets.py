"""Find secrets in texts: known shapes, then strings that look random.

Three patterns find assigned values, access keys and long hex strings.  What they
leave of every long run of key characters is a candidate: a window slides
over it while counts per character are kept up to date, so its Shannon entropy
costs one step per character.  Each character class (hex, letters and digits,
base64) has its own threshold, as it has its own largest possible entropy.  An
allow-list takes out what is random by nature but no secret.

Spans count code points, end exclusive, and cover the whole text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import takewhile

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firewx.llm import text as T

#: Kinds of spans in their order at equal starts.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
MIN_ASSIGNED = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Characters in the sliding window, and so the length of the shortest candidate.
WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
#: Character classes from narrow to wide with the least entropy, in bits per character, of a secret.
CLASSES = (
    (re.compile(r"[0-9]+"), math.inf),
    (re.compile(r"[0-9a-fA-F]+"), 3.0),
    (re.compile(r"[A-Za-z]+"), math.inf),
    (re.compile(r"[A-Za-z0-9]+"), 3.6),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.9),
)
#: Random-looking strings that are no secrets: UUIDs, paths and hyphenated or joined plain words.
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|/*[A-Za-z]*[0-9]*([-_/=+]+([A-Za-z]+|[0-9]+))*[-_/=+]*")
#: Inside a string they mark it as a sample; as a word of their own they say nothing of the strings beside it.
PLACEHOLDER = re.compile(r"example|placeholder|abcdefgh|12345678", re.IGNORECASE)
_SEGMENT = re.compile(r"[A-Za-z0-9]+")
_PLAIN_WORDS = re.compile(r"[a-z]*(?:[A-Z][a-z]+)*[0-9]*|[A-Z]+[0-9]*")

SPANS = "array<struct<kind: string, start: int, end: int>>"

#: x * log2(x) for every count a window can hold.
_XLOGX = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def highest_entropy(s: str) -> float:
    """Largest Shannon entropy, in bits per character, of any window of ``s`` (at least one window long)."""
    counts: dict[str, int] = dict.fromkeys(s, 0)
    total = 0.0
    for c in s[:WINDOW]:
        total += _XLOGX[counts[c] + 1] - _XLOGX[counts[c]]
        counts[c] += 1
    least = total
    for old, new in zip(s, s[WINDOW:]):
        if old != new:
            n, m = counts[old], counts[new]
            total += _XLOGX[n - 1] - _XLOGX[n] + _XLOGX[m + 1] - _XLOGX[m]
            counts[old], counts[new] = n - 1, m + 1
            least = min(least, total)
    return math.log2(WINDOW) - least / WINDOW


def looks_random(s: str) -> bool:
    threshold = next(limit for chars, limit in CLASSES if chars.fullmatch(s))
    return threshold < math.inf and not ALLOWED.fullmatch(s) and highest_entropy(s) >= threshold


def _between(start: int, end: int, cuts: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What ``cuts``, in order of their starts, leave from ``start`` to ``end``, in parts of a window or more."""
    for cut, cut_end in cuts:
        if cut - start >= WINDOW:
            yield start, cut
        start = max(start, cut_end)
    if end - start >= WINDOW:
        yield start, end


def _without_samples(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """The parts of a run of key characters that no placeholder marks as samples."""
    if not PLACEHOLDER.search(text, start, end):
        yield start, end
        return
    marked = [m for m in _SEGMENT.finditer(text, start, end) if PLACEHOLDER.search(m[0])]
    for part in _between(start, end, [m.span() for m in marked if _PLAIN_WORDS.fullmatch(m[0])]):
        if PLACEHOLDER.search(text, *part):
            # A sample key may hold separators; a string as long as a key beside it is none of its parts.
            yield from (m.span() for m in _SEGMENT.finditer(text, *part) if len(m[0]) >= WINDOW and not PLACEHOLDER.search(m[0]))
        else:
            yield part


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` by start, then by kind.

    Assigned values of fewer than six characters are no match, though the search
    goes on behind them.  Entropy spans never overlap one of the other kinds.
    """
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = sorted((start, end) for _, start, end in spans)
    i = 0
    for m in CANDIDATE.finditer(text):
        while i < len(known) and known[i][1] <= m.start():
            i += 1
        touching = takewhile(lambda span: span[0] < m.end(), (known[j] for j in range(i, len(known))))
        for part in _between(*m.span(), touching):
            spans += [("entropy", *p) for p in _without_samples(text, *part) if looks_random(text[slice(*p)])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t)] for t in batch])


def scan(docs: DataFrame, text: str = "text", out: str = "secrets") -> DataFrame:
    """``docs`` with the spans of its secrets as column ``out`` (replaced if it is there).

    A null or empty text has an empty array.
    """
    spans = F.pandas_udf(_spans, SPANS)
    return T.to_python(docs).withColumn(out, spans(T.whole(F.col(text))))


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping spans become one mark."""
    t = F.col(text)

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(t, done["at"] + 1, s["start"] - done["at"])
        new = F.struct(F.concat(done["text"], gap, F.lit(mark)).alias("text"), s["end"].alias("at"))
        longer = F.struct(done["text"].alias("text"), F.greatest(done["at"], s["end"]).alias("at"))
        return F.when(s["start"] >= done["at"], new).otherwise(longer)

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    clean = F.aggregate("_secrets", start, step, lambda d: F.concat(
        d["text"], F.substring(t, d["at"] + 1, F.length(t))))
    found = scan(docs, text, "_secrets")
    return found.withColumn(text, F.when(F.size("_secrets") > 0, clean).otherwise(t)).drop("_secrets")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Counts and spans of the secrets in every stored document."""
    found = scan(T.read(spark, base, "documents").select("doc_id", "text"))
    s = F.col("secrets")
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter(s, lambda x: x["kind"] == kind)).cast("long")
    base_spans = F.filter(s, lambda x: x["kind"] != "entropy")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(written(base_spans), 256).alias("base_sha256"),
                        written(s).alias("spans"))
