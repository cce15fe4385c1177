"""How the sources of a language differ in their terms, from exact counts over the whole corpus.

The first pass over the texts counts in how many documents of its language each
term occurs, and keeps those of some.  The kept terms are numbered without gaps by
minimal perfect hashes, one for each shard of a bounded number of terms.  These are
broadcast, and the second pass turns terms into numbers: a hash gives a number to any
term, so the key stored under it tells whether it is a kept one.  Per shard, one task
then adds the counts of every source into an array over the numbers.

A broadcast holds :data:`PASS_TERMS` terms or so.  A larger vocabulary takes more passes over the texts, never a
larger broadcast.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firewx.llm import text as T
from firewx.llm.shingles import mixed, words as hashes_of_words
from firewx.session import materialize

#: Documents of a language that a term has to occur in.
MIN_DOCS = 3
#: Terms that are listed per source at most.
TOP = 200
#: What all shares of a source sum up to, about.
UNIT = 1_000_000_000
#: Terms in the shards of one number, about, and in all shards that are broadcast at once.
SHARD_TERMS = 8192
PASS_TERMS = 4_000_000
#: Distinct terms that a task counts before it hands them on.
HELD = 1_000_000
#: Bytes of a text that are split at once.
PART = 1 << 20
#: Levels of a perfect hash; keys that still collide have equal hashes.
LEVELS = 40

#: Bytes of a term: letters in lower case and everything beyond ASCII; the rest separates terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of a bounded length."""
    text, at = text.translate(_TERM_BYTES), 0
    while at < len(text):
        end = text.find(b" ", at + PART)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def hashes(found: list[bytes]) -> np.ndarray:
    """A number from 0 to 2^63 - 1 per term."""
    return hashes_of_words(b" ".join(found)) >> np.uint64(1)


class Shard:
    """A minimal perfect hash of some terms, with the terms in the order of their numbers.

    Every level has a place for each key that is left; keys alone in their place stay there.  A key's number
    is that of taken places before its own.
    """

    def __init__(self, sizes: bytes, places: bytes, keys: bytes):
        self.sizes = np.frombuffer(sizes, "<i8")
        self.taken = np.unpackbits(np.frombuffer(places, np.uint8), count=int(self.sizes.sum())).astype(bool)
        self.number = np.cumsum(self.taken) - 1
        self.keys = keys
        self.ends = np.append(np.flatnonzero(np.frombuffer(keys, np.uint8) == 32), len(keys))
        hashed = int(self.taken.sum())
        self.others = {key: hashed + i for i, key in enumerate(keys.split(b" ")[hashed:])} if hashed < len(self.ends) else {}

    @staticmethod
    def build(keys: list[bytes]) -> tuple[bytes, bytes, bytes]:
        left, hashed, sizes, places, order = np.arange(len(keys)), hashes(keys), [], [], []
        while len(left) and len(sizes) < LEVELS:
            at = Shard._place(hashed[left], len(sizes), len(left))
            alone = np.bincount(at, minlength=len(left)) == 1
            stays = alone[at]
            order += left[stays][np.argsort(at[stays])].tolist()
            sizes.append(len(left))
            places.append(alone)
            left = left[~stays]
        packed = np.packbits(np.concatenate(places)) if places else np.zeros(0, np.uint8)
        return np.array(sizes, "<i8").tobytes(), packed.tobytes(), b" ".join(keys[i] for i in order + left.tolist())

    @staticmethod
    def _place(hashed: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mixed(hashed + seed) % np.uint64(size)).astype(np.int64)

    def numbers(self, found: list[bytes], hashed: np.ndarray) -> np.ndarray:
        """The numbers of terms with their hashes, -1 for those that aren't in the shard."""
        out, open_, before = np.full(len(found), -1), np.arange(len(found)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = before + self._place(hashed[open_], level, size)
            hit = self.taken[at]
            out[open_[hit]] = self.number[at[hit]]
            open_, before = open_[~hit], before + size
        begins = np.append(0, self.ends + 1)
        for i, (term, n) in enumerate(zip(found, out.tolist())):
            if n < 0 or self.keys[begins[n]:self.ends[n]] != term:
                out[i] = self.others.get(term, -1)
        return out


def _document_counts(docs: DataFrame) -> DataFrame:
    """``(lang, term, docs)`` in parts: documents of each language that hold a term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, seen in held.items():
                yield pa.record_batch({"lang": pa.array([lang] * len(seen), pa.string()),
                                       "term": pa.array(seen.keys(), pa.binary()), "docs": pa.array(seen.values(), pa.int64())})
            held.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                held[lang].update(set().union(*terms(text.as_py())))
                if len(held[lang]) > HELD:
                    yield from rows()
            if sum(map(len, held.values())) > HELD:
                yield from rows()
        yield from rows()

    return docs.select("lang", "text").mapInArrow(count, "lang string, term binary, docs long")


def _shards(kept: DataFrame, n_shards: int) -> DataFrame:
    """``kept`` (lang, term) as rows ``(lang, shard, n, sizes, places, keys)``, ``n`` counting the terms of the shard."""
    def hash_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashed = hashes(batch["term"].to_pylist()).astype(np.int64)
            yield pa.record_batch([*batch.columns, pa.array(hashed)], ["lang", "term", "hash"])

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*key, len(rows), *Shard.build(rows["term"].tolist()))])

    dealt = kept.mapInArrow(hash_, "lang string, term binary, hash long").withColumn("shard", F.col("hash") % n_shards)
    return dealt.groupBy("lang", "shard").applyInPandas(
        build, "lang string, shard long, n long, sizes binary, places binary, keys binary")


def _numbered_counts(docs: DataFrame, shards: Callable[[], list], n_shards: int) -> DataFrame:
    """``(lang, shard, source, numbers, counts, total)`` in parts: occurrences of the terms in ``shards``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_lang: dict[str, dict[int, Shard]] = defaultdict(dict)
        for lang, shard, *content in shards():
            by_lang[lang][shard] = Shard(*content)
        held: dict[tuple[str, str], Counter] = defaultdict(Counter)

        def rows(lang: str) -> Iterator[tuple]:
            sources = {source: seen for (of, source), seen in held.items() if of == lang}
            every = list(set().union(*sources.values()))
            hashed = hashes(every)
            at, order = {term: i for i, term in enumerate(every)}, (hashed % np.uint64(n_shards)).astype(np.int64)
            number = np.full(len(every), -1)
            grouped = np.argsort(order, kind="stable")
            edges = np.searchsorted(order[grouped], np.arange(n_shards + 1))
            for shard, content in by_lang[lang].items():
                part = grouped[edges[shard]:edges[shard + 1]]
                number[part] = content.numbers([every[i] for i in part.tolist()], hashed[part])
            for source, seen in sources.items():
                i = np.fromiter(map(at.__getitem__, seen), np.int64, len(seen))
                n = np.fromiter(seen.values(), np.int64, len(seen))
                i, n = i[number[i] >= 0], n[number[i] >= 0]
                by_shard = np.argsort(order[i], kind="stable")
                i, n = i[by_shard], n[by_shard]
                starts = np.flatnonzero(np.diff(order[i], prepend=-1))
                for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(i)]):
                    yield lang, int(order[i[a]]), source, number[i[a:b]].astype("<i4").tobytes(), n[a:b].tobytes(), int(n[a:b].sum())

        def flush() -> Iterator[pa.RecordBatch]:
            for lang in {lang for lang, _ in held} & by_lang.keys():
                columns = list(zip(*rows(lang)))
                if columns:
                    types = [pa.string(), pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.int64()]
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["lang", "shard", "source", "numbers", "counts", "total"])
            held.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                seen = held[lang, source]
                for part in terms(text.as_py()):
                    seen.update(part)
                if len(seen) > HELD:
                    yield from flush()
            if sum(map(len, held.values())) > HELD:
                yield from flush()
        yield from flush()

    return docs.mapInArrow(count, "lang string, shard long, source string, numbers binary, counts binary, total long")


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(UNIT * (counts + 1) / total)``, three digits at a time so that no product overflows."""
    rest, out = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + digits
    return out + 1


def _compared(rows: DataFrame, top: int) -> DataFrame:
    """``(lang, source, part, item, value)``: what each shard adds to the pairs of sources, and its best terms per source.

    ``rows`` has, for each shard, one row with its keys and all sources of its language, and the counts of its terms.
    """
    def compare(keys: bytes, n_terms: int, sources: list[dict], counts: np.ndarray, lang: str) -> pd.DataFrame:
        totals = np.array([s["total"] for s in sources])
        names = [s["source"] for s in sources]
        of_source = shares(counts, totals[:, None] + n_terms)
        of_lang = shares(counts.sum(0), totals.sum() + n_terms)
        found, words = [], keys.split(b" ")
        place = np.empty(len(words), np.int64)
        place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        for i, name in enumerate(names):
            p = of_source[i]
            apart = ((p - of_source) ** 2 // of_source).sum(1).tolist()
            found += [(lang, name, "pair", other, value) for j, (other, value) in enumerate(zip(names, apart)) if j != i]
            more = np.flatnonzero((counts[i] > 0) & (p > of_lang))
            value = (p[more] - of_lang[more]) ** 2 // of_lang[more]
            best = np.lexsort((place[more], -value))[:top]
            found += [(lang, name, "term", words[t].decode(), v) for t, v in zip(more[best].tolist(), value[best].tolist())]
        return pd.DataFrame(found, columns=["lang", "source", "part", "item", "value"])

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        head, counts, row_of = None, None, {}
        for frame in frames:
            for r in frame.itertuples(index=False):
                if r.keys is not None:  # the first row of a shard
                    if head is not None:
                        yield compare(*head[:3], counts, head[3])
                    head = r.keys, r.n_terms, r.sources, r.lang
                    counts = np.zeros((len(r.sources), r.keys.count(b" ") + 1), np.int64)
                    row_of = {s["source"]: i for i, s in enumerate(r.sources)}
                else:
                    counts[row_of[r.source], np.frombuffer(r.numbers, "<i4")] += np.frombuffer(r.counts, np.int64)
        if head is not None:
            yield compare(*head[:3], counts, head[3])

    # Nulls sort first, so the row with the keys comes before the counts.
    dealt = rows.repartition("lang", "shard").sortWithinPartitions("lang", "shard", F.col("source").asc_nulls_first())
    return dealt.mapInPandas(read, "lang string, source string, part string, item string, value long")


def divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
               min_docs: int = MIN_DOCS, top: int = TOP) -> DataFrame:
    """How far each source lies from the others of its language, and the terms that set it apart.

    A term is a run of letters, ASCII ones in lower case, and of anything beyond ASCII.  A language
    keeps the terms that at least ``min_docs`` of its documents hold.  Each source gives a kept term
    the share ``p = 1 + floor(UNIT * (count + 1) / (N + V))``, with ``N`` occurrences of all ``V`` kept terms; so does
    each language as a whole.  A share ``p`` lies ``floor((p - q)^2 / q)`` from another share ``q``.

    Returns ``(lang, source, part, item, value, rank)``.  Rows of the part ``pair`` sum this over all kept terms for
    every other source of the language; those of the part ``term`` have it for the ``top`` terms whose share is larger
    than the language's.  Ranks go by falling value, then by item.  Nulls count as empty strings, repeated
    rows as often as they occur.  Sources without any kept term are compared like the others; where a language has no
    kept term, all values are 0.
    """
    docs = T.to_python(docs).select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(to) for c, to in ((lang, "lang"), (source, "source"))],
                       T.whole(F.col(text)).cast("binary").alias("text"))
    spark = docs.sparkSession
    kept = _document_counts(docs).groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    kept = materialize(kept.select("lang", "term"), "terms")
    n_terms = kept.count()
    n_shards = -(-n_terms // SHARD_TERMS) or 1
    shards = materialize(_shards(kept, n_shards), "shards")
    passes = -(-n_terms // PASS_TERMS)
    counted = []
    for i in range(passes):
        mine = shards.where(F.pmod(F.xxhash64("lang", "shard"), F.lit(passes)) == i)
        sent = spark.sparkContext.broadcast(
            [tuple(r) for r in mine.select("lang", "shard", "sizes", "places", "keys").collect()])
        counted.append(materialize(_numbered_counts(docs, lambda sent=sent: sent.value, n_shards), "counts"))
        sent.unpersist()

    groups = docs.select("lang", "source", F.lit(0).cast("long").alias("total"))
    for part in counted:
        groups = groups.union(part.select("lang", "source", "total"))
    groups = materialize(groups.groupBy("lang", "source").agg(F.sum("total").alias("total")), "sources")
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    values = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    if counted:
        of_lang = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"))
        sizes = shards.groupBy("lang").agg(F.sum("n").alias("n_terms"))
        rows = shards.select("lang", "shard", "keys").join(of_lang.join(sizes, "lang"), "lang")
        for part in counted:
            rows = rows.unionByName(part.drop("total"), allowMissingColumns=True)
        values = values.union(_compared(rows, top))
    values = values.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = values.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """The sources of the stored documents compared by their terms."""
    return divergence(T.read(spark, base, "documents").select("text", "lang", "source"))
