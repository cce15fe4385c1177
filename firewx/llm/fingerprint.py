"""Document fingerprints from closed syncmers over words.

A window of :data:`K` words is an anchor if the smallest hash among its inner
word groups of :data:`S` lies at one of its two ends.  Whether a window is
chosen depends on its own words alone, never on what surrounds it, so a passage
keeps its anchors wherever it moves to, and any ``K - S + 1`` windows in a row
hold at least one.  Anchors carry their word position, which lets two texts be
aligned as well as compared.

All column expressions: whole-array operations, no window is built as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firewx.llm import text as T

#: Words in a window.
K = 5
#: Words in an inner group.
S = 2


def _shifted(a: Column, by: int) -> Column:
    return F.slice(a, F.lit(by + 1), F.size(a))


def syncmers(text: Column) -> Column:
    """Anchors of a text, in order: ``array<struct<at: int, hash: int>>``, ``at`` counting words from 0.

    Words compare in lower case.  A text whose windows hold no anchor, or that is
    shorter than one window, has one anchor over all its words; a text
    without words (null and empty included) has none.
    """
    def chosen(pairs: Column) -> Column:
        def pick(low: Column, windows: Column) -> Column:
            ends = F.zip_with(pairs, _shifted(pairs, K - S), lambda a, b: F.least(a, b))
            marked = F.zip_with(F.zip_with(ends, low, lambda a, b: a == b), windows,
                                lambda edge, h: F.when(edge, h))
            return F.filter(F.transform(F.slice(marked, F.lit(1), F.size(pairs) - (K - 1)),
                                        lambda h, i: F.struct(i.alias("at"), h.alias("hash"))),
                            lambda a: a["hash"].isNotNull())

        # Smallest of 2, then of 4 = K - S + 1 neighbouring groups.
        two = F.zip_with(pairs, _shifted(pairs, 1), lambda a, b: F.least(a, b))
        four = T.let(two, lambda m: F.zip_with(m, _shifted(m, 2), lambda a, b: F.least(a, b)))
        # Groups 0, 2 and 3 cover all five words of a window.
        ends = F.zip_with(_shifted(pairs, 2), _shifted(pairs, 3), lambda a, b: F.hash(a, b))
        return pick(four, F.zip_with(pairs, ends, lambda a, b: F.hash(a, b)))

    def anchors(words: Column) -> Column:
        hashes = F.transform(words, lambda w: F.hash(w))
        pairs = T.let(hashes, lambda h: F.zip_with(h, _shifted(h, 1), lambda a, b: F.hash(a, b)))
        all_words = F.array(F.struct(F.lit(0).alias("at"), F.hash(words).alias("hash")))
        none = F.slice(all_words, 1, 0)
        found = F.when(F.size(words) >= K, T.let(pairs, chosen)).otherwise(none)
        return F.when(F.size(words) == 0, none).otherwise(
            T.let(found, lambda a: F.when(F.size(a) > 0, a).otherwise(all_words)))

    return T.let(T.words(F.lower(text)), anchors)


def digest(anchors: Column) -> Column:
    """The anchors as text: eight hex digits each, in order."""
    return F.array_join(F.transform(anchors["hash"], lambda h: F.lpad(F.right(F.hex(h), F.lit(8)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of two texts' distinct anchors that both have, 0 to 1; two texts without words are alike."""
    both = F.size(F.array_intersect(a["hash"], b["hash"]))
    either = F.size(F.array_union(a["hash"], b["hash"]))
    return F.when(either == 0, 1.0).otherwise(both / either)


def fingerprint(docs: DataFrame, text: str = "text", out: str = "anchors") -> DataFrame:
    """``docs`` with the anchors of its column ``text`` as column ``out`` (replaced if it is there)."""
    return docs.withColumn(out, syncmers(F.col(text)))
