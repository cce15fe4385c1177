"""Closed-syncmer fingerprints: anchors depend on their window alone, and cover the text."""

import random

import pytest
from pyspark.sql import functions as F

from firewx.llm import fingerprint as fp


def words(rng, n):
    return " ".join(f"w{rng.randint(0, 5000)}" for _ in range(n))


def anchors_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string").withColumn("anchors", F.lit("old"))
    rows = sorted(fp.fingerprint(docs).collect(), key=lambda r: r["i"])
    return [[(a["at"], a["hash"]) for a in r["anchors"]] for r in rows]


def test_a_passage_keeps_its_anchors_wherever_it_stands(spark):
    rng = random.Random(8)
    passage = words(rng, 60)
    alone, inside = anchors_of(spark, [passage, f"{words(rng, 37)} {passage} {words(rng, 21)}"])
    assert alone
    assert [(at + 37, h) for at, h in alone] == [(at, h) for at, h in inside if 37 <= at <= 37 + 60 - fp.K]


def test_anchors_leave_no_long_gap(spark):
    (found,) = anchors_of(spark, [words(random.Random(3), 5000)])
    at = [0, *[a for a, _ in found], 5000 - fp.K]
    assert max(b - a for a, b in zip(at, at[1:])) <= fp.K - fp.S + 1
    assert len(found) < 5000 * 0.6


def test_odd_texts(spark):
    none, empty, blank, one, other_case, short, again = anchors_of(spark, [None, "", " \n", "One", "one", "a b c d", "a b c d"])
    assert none == empty == blank == []
    assert one == other_case and len(one) == len(short) == 1
    assert short == again != one


def test_likeness(spark):
    rng = random.Random(5)
    a, b = words(rng, 200), words(rng, 200)
    half = " ".join(a.split()[:100] + b.split()[:100])
    pairs = spark.createDataFrame([(a, a), (a, half), (a, b), ("", None)], "a string, b string")
    both = fp.fingerprint(fp.fingerprint(pairs, "a", "x"), "b", "y").select(fp.likeness(F.col("x"), F.col("y")).alias("near"))
    same, part, none, empty = (r["near"] for r in both.collect())
    assert same == empty == 1 and none == 0
    assert part == pytest.approx(1 / 3, abs=0.1)
