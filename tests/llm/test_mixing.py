"""Source mixing against step-by-step water-filling, on made-up sources."""

import random

import pytest
from pyspark.sql import functions as F

from firewx.llm import mixing


def plain_targets(sizes, weights, share, max_epochs):
    """Clamps sources above their cap and shares the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    cap = {s: max_epochs * sizes[s] for s in names}
    clamped = set()
    while True:
        free = [s for s in names if s not in clamped]
        left = share * sum(sizes.values()) - sum(cap[s] for s in clamped)
        target = {s: cap[s] if s in clamped else left * weight[s] / sum(weight[x] for x in free) for s in names}
        above = {s for s in free if target[s] > cap[s]}
        if not above:
            return target
        clamped |= above


@pytest.mark.parametrize("share", [0.5, 1.5, 2.0])
def test_targets_equal_water_filling(spark, share):
    rng = random.Random(int(10 * share))
    for _ in range(5):
        sizes = {s: int(rng.lognormvariate(6, 2)) + 1 for s in [None, *map(chr, rng.sample(range(97, 123), rng.randint(1, 8)))]}
        given = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r["source"]: r["target"] for r in mixing.source_targets(given, share=share).collect()}
        assert got == pytest.approx(plain_targets(sizes, mixing.WEIGHTS, share, mixing.MAX_EPOCHS))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice(["a", "b", "c", "c", "c", "c", None]), " ".join(["w"] * rng.randint(0, 30))) for i in range(3000)]
    rows += [(1, "a", "again"), (None, "b", "no key"), (5000, "b", None), (5001, "only empty", "")]
    return spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "'x' as target", "length(text) as n_chars")


def test_sources_come_near_their_targets(docs):
    rows = mixing.repetitions(docs).toPandas()
    assert len(rows) == docs.count()
    assert ((rows["taken"] >= 0) & (rows["taken"] <= 2 * rows["size"])).all()
    for _, source in rows.groupby("source", dropna=False):
        assert source["taken"].sum() == pytest.approx(source["target"].iloc[0], abs=20)
        assert source["size"].sum() == source["source_size"].iloc[0]


def test_reruns_agree(docs):
    taken = lambda d: sorted(mixing.repetitions(d).select("doc_id", "text", "taken").toPandas().astype(str).itertuples(index=False, name=None))
    assert taken(docs) == taken(docs.repartition(5))


def test_mix_holds_the_words_taken(docs):
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    words = mixed.select(mixing.word_count(mixed["text"]).alias("n")).groupBy().sum("n").first()[0]
    assert words == mixing.repetitions(docs).groupBy().sum("taken").first()[0]


@pytest.mark.parametrize("buckets", [1, 16])
def test_one_document_per_source_is_cut_and_keeps_its_white_space(spark, monkeypatch, buckets):
    monkeypatch.setattr(mixing, "BUCKETS", buckets)
    text = "\n".join(f"  word{i}\t\tand  more" for i in range(9))
    docs = spark.range(500).selectExpr("id as doc_id", "concat('s', id % 3) as source").withColumn("text", F.lit(text))
    rows = mixing.repetitions(docs).toPandas()
    for _, source in rows.groupby("source"):
        assert (source["taken"] % source["size"] > 0).sum() <= 1
        assert source["taken"].sum() == pytest.approx(source["target"].iloc[0], abs=1)
    parts = [r["text"] for r in mixing.mix(docs).where(F.col("text") != text).collect()]
    assert 1 <= len(parts) <= 3 and all(text.startswith(part) for part in parts)


def test_empty_table(docs):
    assert mixing.repetitions(docs.limit(0)).count() == 0
