"""Short codes for vectors: each is cut into parts, and each part is named by the nearest entry of a codebook.

Everything is counted in whole numbers, so the same vectors give the same codes
on any number of machines.  The nearest entry is found with a geometric
near-neighbour access tree over the entries: a few of them are split points, every
other entry belongs to the nearest split point, and for each group the tree keeps how near and
how far it lies from every split point.  By these ranges a part's distances to the split points
rule out whole groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firewx.llm import text as T
from firewx.session import materialize

#: Parts of a vector.
PARTS = 4
#: Entries in a part's codebook, at most 256 as each is written in two hex digits.
ENTRIES = 256
#: Times that entries are moved to the middle of their parts.
ROUNDS = 4
#: Steps per unit into which components are rounded down.
SCALE = 1024
#: Squared distances stay below this, up to which doubles hold every whole number.
EXACT = 1 << 53
#: Split points of a node, and entries up to which a node has none.
SPLITS = 16
LEAF = 32


def squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries: whole numbers below :data:`EXACT`."""
    return (points ** 2).sum(1)[:, None] - 2 * (points @ entries.T) + (entries ** 2).sum(1)


class Tree:
    """Finds the nearest of numbered entries; of equally near ones that with the smallest number."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None):
        numbers = np.arange(len(entries)) if numbers is None else numbers
        chosen = np.ones(len(entries), bool)
        if len(entries) > LEAF:
            # Split points far from each other: each next one is the farthest from those before.
            far, chosen = squared(entries, entries[:1])[:, 0], ~chosen
            chosen[0] = True
            while chosen.sum() < SPLITS:
                new = int(np.argmax(np.where(chosen, -1, far)))
                chosen[new] = True
                far = np.minimum(far, squared(entries, entries[new:new + 1])[:, 0])
        self.points, self.numbers, self.children = entries[chosen], numbers[chosen], []
        rest, rest_numbers = entries[~chosen], numbers[~chosen]
        apart = squared(rest, self.points)
        nearest = apart.argmin(1)
        for split in np.unique(nearest):
            group = nearest == split
            distances = np.sqrt(apart[group])
            # Rounded outwards, so that no entry is ruled out by an error in the last digit.
            low, high = distances.min(0) * (1 - 1e-12) - 1e-6, distances.max(0) * (1 + 1e-12) + 1e-6
            self.children.append((Tree(rest[group], rest_numbers[group]), low, high))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry and its squared distance, per point."""
        number, best = np.full(len(points), -1), np.full(len(points), np.inf)
        self._search(points, np.arange(len(points)), number, best)
        return number, best.astype(np.int64)

    def _search(self, points: np.ndarray, rows: np.ndarray, number: np.ndarray, best: np.ndarray) -> None:
        apart = squared(points[rows], self.points)
        at = apart.argmin(1)  # the first of equal ones, and numbers ascend
        found, distance = self.numbers[at], apart[np.arange(len(rows)), at]
        better = (distance < best[rows]) | ((distance == best[rows]) & (found < number[rows]))
        number[rows[better]], best[rows[better]] = found[better], distance[better]
        if not self.children:
            return
        apart = np.sqrt(apart)
        for child, low, high in self.children:
            reach = np.sqrt(best[rows])[:, None]
            # Only what is farther than the best for certain goes; an equally near entry may have a smaller number.
            ruled_out = ((apart - reach > high) | (apart + reach < low)).any(1)
            if not ruled_out.all():
                child._search(points, rows[~ruled_out], number, best)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def _parts(batch: pa.Array, length: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """``(vectors, parts, components)`` in steps of 1 / SCALE, and which rows of the batch they are."""
    rows = np.diff(batch.offsets.to_numpy()) == length
    values = batch.filter(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.floor(values.reshape(-1, length) * SCALE)
    width = -(-length // parts)
    small = (4 * width * whole ** 2 < EXACT).all(1)
    rows[np.flatnonzero(rows)[~small]] = False
    return np.pad(whole[small], ((0, 0), (0, width * parts - length))).reshape(-1, parts, width), np.flatnonzero(rows)


class Codebooks(NamedTuple):
    """The entries of each part, and the length of the vectors that they come from."""

    parts: list[np.ndarray]
    length: int

    def digest(self) -> str:
        """A checksum over all components of all entries, in order."""
        return hashlib.sha256(",".join(str(int(x)) for b in self.parts for x in b.ravel()).encode()).hexdigest()


def _moved(vectors: DataFrame, books: list[np.ndarray], length: int) -> list[np.ndarray]:
    """Codebooks whose entries lie in the middle of the parts nearest to them, rounded down; unused ones stay."""
    width = books[0].shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Tree(b) for b in books]
        counts = [np.zeros(len(b), np.int64) for b in books]
        sums = [np.zeros(b.shape, np.int64) for b in books]
        for batch in batches:
            points = _parts(batch.column(0), length, len(books))[0]
            for part, tree in enumerate(trees):
                entry = tree.nearest(points[:, part])[0]
                counts[part] += np.bincount(entry, minlength=len(counts[part]))
                np.add.at(sums[part], entry, points[:, part].astype(np.int64))
        for part, n in enumerate(counts):
            used = np.flatnonzero(n)
            yield pa.record_batch({"part": pa.array(np.full(len(used), part, np.int32)), "entry": pa.array(used.astype(np.int32)),
                                   "n": pa.array(n[used]), "sums": pa.array(list(sums[part][used]), pa.list_(pa.int64()))})

    partial = vectors.mapInArrow(add, "part int, entry int, n long, sums array<long>")
    total = partial.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)])
    books = [b.copy() for b in books]
    for part, entry, n, *summed in total.collect():  # one row per entry
        books[part][entry] = [s // n for s in summed]
    return books


def learn(vectors: DataFrame, key: str, vector: str, parts: int = PARTS, entries: int = ENTRIES,
          rounds: int = ROUNDS) -> Codebooks:
    """One codebook per part, learnt from all usable vectors; none if there are no such vectors.

    They start as the vectors with the smallest keys (null keys last, equal ones by their
    vectors).  Vectors of another length than the first one, or with components too
    large for exact distances, teach nothing.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    vectors = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where(usable(F.col("vector")) & (F.size("vector") > 0))
    first = vectors.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        return Codebooks([], 0)
    length = len(first[0]["vector"])
    start = _parts(pa.array([r["vector"] for r in first], pa.list_(pa.float64())), length, parts)[0]
    books = [start[:, part] for part in range(parts)]
    for _ in range(rounds if len(start) else 0):
        books = _moved(vectors.select("vector"), books, length)
    return Codebooks(books if len(start) else [], length)


def encode(vectors: DataFrame, codebooks: Codebooks, vector: str = "embedding") -> DataFrame:
    """``vectors`` with ``code``, the entries' numbers in hex, and ``error``, their squared distances in sum.

    Rows without a usable vector of the codebooks' length, and those with components too large for exact
    distances, get nulls.  Equal vectors get equal codes.  Columns
    named ``code`` or ``error`` are replaced.
    """
    books, length = codebooks

    @F.arrow_udf("struct<code string, error long>")
    def name(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = [Tree(b) for b in books]
        for batch in batches:
            codes, errors = np.full(len(batch), None, object), np.full(len(batch), None, object)
            points, rows = _parts(batch, length, len(books))
            found = [tree.nearest(points[:, part]) for part, tree in enumerate(trees)]
            digits = np.stack([number for number, _ in found], 1).astype(np.uint8).tobytes().hex()
            step = 2 * len(books)
            codes[rows] = [digits[i:i + step] for i in range(0, len(digits), step)]
            errors[rows] = sum(distance for _, distance in found)
            yield pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(errors, pa.int64())], ["code", "error"])

    if not books:
        return vectors.withColumns({"code": F.lit(None).cast("string"), "error": F.lit(None).cast("long")})
    given = F.when(usable(F.col(vector)), F.col(vector)).otherwise(F.array().cast(vectors.schema[vector].dataType))
    named = vectors.withColumn("_code", name.asNondeterministic()(given))
    return named.withColumns({"code": F.col("_code.code"), "error": F.col("_code.error")}).drop("_code")


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """The code of every usable stored embedding, its error and that of all embeddings with its label."""
    vectors = T.read(spark, base, "embeddings").where(usable(F.col("embedding")))
    books = learn(vectors, "vec_id", "embedding")
    coded = materialize(encode(vectors, books).select("vec_id", "label", "code", "error"), "codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")))
