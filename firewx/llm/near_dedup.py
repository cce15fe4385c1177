"""Groups of near-duplicate documents by min-max hashing, confirmed on full shingle sets.

Each permutation of the shingles gives two signature values, its smallest and its
largest hash, so a signature costs half the usual hash evaluations.  Documents
that agree on a band of values may be similar; everything such agreements connect
is one loose group.  Loose groups are cut into blocks of a bounded size, and the full
shingle sets of a block are compared in one task, which hands on the links that
join its documents, never all similar pairs.

Every block first meets only the first one of its group.  That joins a large group of
true copies as a whole, at a cost that grows with its size and not with its square.  Blocks meet
each other only for what is still open then: documents that agree on a band but
are in different components.

Documents with equal shingle sets are one node from the start, so exact copies
cost nothing however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firewx.llm import text as T
from firewx.llm.components import components
from firewx.llm.shingles import shingles
from firewx.session import materialize

#: Words in a shingle.
WORDS = 5
#: Least similarity of a link: 100 * shared shingles / all shingles of both documents.
PERCENT = 80
#: Permutations; each gives two values.
PERMUTATIONS = 64
#: Values that must agree, in one band of the signature, to bring documents together.  With 25
#: bands of 5, a pair at a similarity of 0.8 is missed once in 20,000 times, at 0.85 once in two million.
BAND = 5
#: Shingles in a block of documents that are compared at once, and what a shorter document counts for at least.
BLOCK = 50_000
LEAST_COUNTED = 64

_MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 63, (PERMUTATIONS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BANDS = 2 * PERMUTATIONS // BAND


def signature(hashes: np.ndarray) -> np.ndarray:
    """Smallest hashes under each permutation, then the largest ones."""
    least, most = np.full(PERMUTATIONS, np.uint64(-1 % (1 << 64))), np.zeros(PERMUTATIONS, np.uint64)
    for i in range(0, len(hashes), 4096):
        part = hashes[i:i + 4096] * _MULTIPLIERS
        np.minimum(least, part.min(axis=1), out=least)
        np.maximum(most, part.max(axis=1), out=most)
    return np.concatenate([least, most])


def bands(hashes: np.ndarray) -> np.ndarray:
    """One number per band of the signature; equal where all values of the band are."""
    values = signature(hashes)[:_BANDS * BAND].reshape(_BANDS, BAND)
    total = np.arange(_BANDS, dtype=np.uint64)
    for i in range(BAND):
        total = (total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + values[:, i]
    return (total ^ (total >> np.uint64(32))).view(np.int64)


def digest(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def _sketches(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``(key, node, n_shingles, bands)`` per document; no bands for one without shingles."""
    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [shingles(t, words) for t in frame["text"]]
            yield pd.DataFrame({"key": frame["key"], "node": [digest(s) for s in sets],
                                "n_shingles": [len(s) for s in sets],
                                "bands": [bands(s) if len(s) else [] for s in sets]})

    given = T.to_python(docs).select(F.col(key).cast("string").alias("key"), T.whole(F.col(text)).cast("binary").alias("text"))
    out = given.mapInPandas(sketch, "key string, node binary, n_shingles long, bands array<long>")
    return out.withColumn("key", F.col("key").cast(docs.schema[key].dataType))


def joining_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that join similar sets into their components, one pair less than each has members."""
    n = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), n)
    shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    shared = count[shingle] > 1
    owner, column = owner[shared], np.unique(shingle[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        i, j = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[i:j], column[i:j] - start] = 1
        both += has @ has.T
    alike = 100 * both >= percent * (n[:, None] + n[None, :] - both)
    links, left = [], np.ones(len(sets), bool)
    for first in range(len(sets)):
        if left[first]:
            left[first] = False
            reached = [first]
            for at in reached:
                new = np.flatnonzero(alike[at] & left)
                left[new] = False
                reached += new.tolist()
                links += [(at, to) for to in new.tolist()]
    return links


def _confirmed(rows: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between nodes of ``rows`` (pair, node, set) that share a ``pair`` of blocks."""
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair, nodes, sets = None, [], []

        def links() -> pd.DataFrame:
            found = joining_links(sets, percent) if len(sets) > 1 else []
            return pd.DataFrame([(nodes[i], nodes[j]) for i, j in found], columns=["a", "b"])

        for frame in frames:
            for p, node, s in zip(frame["pair"], frame["node"], frame["set"]):
                if p != pair:
                    yield links()
                    pair, nodes, sets = p, [], []
                nodes.append(node)
                sets.append(np.frombuffer(s, np.uint64))
        yield links()

    return rows.repartition("pair").sortWithinPartitions("pair").mapInPandas(compare, "a long, b long")


def _full_sets(docs: DataFrame, wanted: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``wanted`` (key, digest and more) with the shingles of each document as ``set``."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [shingles(t, words) for t in frame.pop("text")]
            same = [digest(s) == node for s, node in zip(sets, frame["digest"])]  # a key may occur with other texts
            yield frame.assign(set=[s.tobytes() for s in sets])[same]

    texts = docs.select(F.col(key).alias("_key"), T.whole(F.col(text)).cast("binary").alias("text"))
    texts = T.likely_among(texts, F.col("_key"), wanted.select("key"))
    rows = wanted.join(texts, F.col("_key").eqNullSafe(F.col("key"))).drop("key", "_key")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInPandas(read, f"{fields}, set binary")


def _shared(members: DataFrame) -> DataFrame:
    """``members`` (node, band) whose band has others too, with the smallest of its nodes as ``hub``."""
    hubs = members.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last").drop("last")
    hubs = materialize(hubs, "hubs")
    return T.likely_among(members, F.col("band"), hubs.select("band")).join(hubs, "band")


def _loose(shared: DataFrame) -> DataFrame:
    """``(node, component)``: nodes that the bands of ``shared`` (node, hub) connect."""
    return components(shared.select(F.col("hub").alias("a"), F.col("node").alias("b")))


def _in_blocks(loose: DataFrame, nodes: DataFrame) -> DataFrame:
    """``loose`` with the key of each node, its block and the number of ``blocks`` of its component."""
    sized = loose.join(nodes.select("node", "digest", "key", "n"), "node")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum(F.greatest("n", F.lit(LEAST_COUNTED))) / BLOCK).cast("int").alias("blocks"))
    return sized.join(blocks, "component").select(
        "key", "node", "digest", "component", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"))


def _meeting(others: Column) -> Column:
    """Names of the pairs of blocks in which a row's block meets the blocks ``others``."""
    return F.transform(others, lambda other: F.concat_ws(":", "component", F.least("block", other), F.greatest("block", other)))


def groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS,
           percent: int = PERCENT) -> DataFrame:
    """``(key, n_shingles, component_id, kept)`` per row of ``docs``.

    Documents are linked if they share at least ``percent`` of all shingles that
    either has.  ``component_id`` is the smallest key that links lead to, and ``kept``
    marks the document with that key.  A text of fewer than ``words`` words is one
    shingle; a null or empty text, or one of white space, has none and is linked with
    nothing.  Rows that repeat a key are judged alike if their texts are.  A row with a
    null key belongs to its component but is never the one kept.
    """
    sketches = materialize(_sketches(docs, key, text, words), "sketches")
    nodes = sketches.where("n_shingles > 0").groupBy("node").agg(
        F.min("key").alias("key"), F.max("n_shingles").alias("n"), F.first("bands").alias("bands"))
    # Numbered once and stored: the tables that follow hold numbers instead of digests.
    nodes = materialize(nodes.withColumnRenamed("node", "digest").withColumn("node", F.monotonically_increasing_id()), "nodes")

    def links(blocked: DataFrame, others: Column) -> DataFrame:
        sets = _full_sets(docs, blocked, key, text, words)
        return _confirmed(sets.select("node", "set", F.explode(_meeting(others)).alias("pair")), percent)

    shared = materialize(_shared(nodes.select("node", F.explode("bands").alias("band"))), "shared-bands")
    blocked = materialize(_in_blocks(_loose(shared), nodes), "blocks")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    first = materialize(links(blocked, F.when(F.col("block") == 0, every).otherwise(F.array(F.lit(0)))), "links")
    joined = components(first)

    label = F.coalesce("component", "node")
    large = blocked.where("blocks > 1").select("node").join(joined, "node", "left").select("node", label.alias("component"))
    placed = shared.join(large, "node")
    open_bands = placed.groupBy("band").agg(F.min("component").alias("one"), F.max("component").alias("other")).where("one < other")
    rest = materialize(placed.join(open_bands, "band").select("node", "hub"), "open")
    if not rest.isEmpty():
        joined = components(first.union(links(_in_blocks(_loose(rest), nodes), every)))

    joined = nodes.select("node", "digest", "key").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = joined.groupBy("component").agg(F.min("key").alias("component_id"))
    found = joined.join(least, "component").select(F.col("digest").alias("node"), "component_id")
    out = sketches.drop("bands").join(found, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key"))
    return out.select(F.col("key").alias(key), "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("key") == component, F.lit(False)).alias("kept"))


def deduplicate(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS,
                percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of every group of near-duplicates: that with the smallest key.

    Rows are told apart by key and text together, so that other texts under a repeated or
    null key stay; rows that repeat both are one document.  Documents without words are no
    copies of each other and stay.
    """
    written = F.coalesce(F.lpad(F.col(key).cast("string"), 20, "0"), F.lit("~"))
    named = docs.withColumn("_row", F.concat(written, F.lit(":"), F.md5(T.whole(F.col(text)))))
    kept = groups(named, "_row", text, words, percent).where("kept").select("_row").distinct()
    return named.join(kept, "_row").dropDuplicates(["_row"]).select(*docs.columns)


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the stored documents: shingles of three words, similar from 0.85."""
    return groups(T.read(spark, base, "documents"), words=3, percent=85)
