"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np

from firewx.llm import near_dedup
from firewx.llm.shingles import shingles


def plain_shingles(text, size):
    low = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def plain_groups(texts, size, percent):
    """Smallest id reachable over all pairs that are similar enough."""
    sets = {i: plain_shingles(t, size) for i, t in texts}
    label = {i: i for i in sets}
    near = {i: [j for j in sets if sets[i] and sets[j]
                and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])] for i in sets}
    while True:
        new = {i: min([label[i]] + [label[j] for j in near[i]]) for i in label}
        if new == label:
            return sets, label
        label = new


def made_up_texts():
    """Made-up texts: groups of copies with few or many changed words, odd rows and repeats."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts, i = [], 100
    for _ in range(12):
        first = rng.choices(vocabulary, k=rng.randint(5, 120))
        for _ in range(rng.randint(1, 12)):
            copy = [rng.choice(vocabulary) if rng.random() < 0.02 else w for w in first]
            texts.append((i, " ".join(copy)))
            i += 1
    odd = [None, "", " \n\t", "one", "ONE", "two words", "Two  words", "É É É", "é é é", "  x  ", "a b c d e f", "A b\tc d\ne f"]
    return texts + [(j, t) for j, t in enumerate(odd)]


def test_shingle_counts_equal_plain_sets():
    for _, t in made_up_texts():
        for size in (1, 3, 5):
            assert len(shingles((t or "").encode(), size)) == len(plain_shingles(t, size))


def test_groups_equal_all_pairs(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, node string, bands int")
    for size, percent, block in ((3, 85, 200_000), (5, 80, 300)):
        monkeypatch.setattr(near_dedup, "BLOCK", block)  # small blocks, so that groups span several
        sets, label = plain_groups(texts, size, percent)
        got = near_dedup.groups(docs, words=size, percent=percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == \
            {i: (len(sets[i]), label[i], label[i] == i) for i in sets}
        assert len(got) == len(texts)


def test_repeated_and_null_keys_and_no_rows(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "z y x w"), (2, "other words here now"), (1, "unlike the rest of it")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, near_dedup.groups(docs, words=3).collect()), key=str)
    assert got == sorted([(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False), (None, 2, None, False),
                          (2, 2, 2, True), (1, 3, 1, True)], key=str)
    assert near_dedup.groups(docs.where("false")).count() == 0


def test_signature_estimates_similarity():
    rng = np.random.default_rng(2)
    x = np.unique(rng.integers(0, 1 << 63, 30_000, dtype=np.uint64) * np.uint64(2))
    a, b = x[:20_000], x[5_000:25_000]  # 15,000 of 25,000 in common
    same = np.mean([np.mean(near_dedup.signature(a + np.uint64(i)) == near_dedup.signature(b + np.uint64(i))) for i in range(20)])
    assert abs(same - 0.6) < 0.04


def test_filter_before_a_join_keeps_every_partner_and_few_others(spark):
    from pyspark.sql import functions as F

    from firewx.llm import text

    rows = spark.range(200_000).withColumn("key", F.when(F.col("id") % 1000 > 0, F.col("id").cast("string")))
    wanted = spark.range(0, 200_000, 7).select(F.col("id").cast("string").alias("key"))
    kept = text.likely_among(rows, F.col("key"), wanted)
    partners = wanted.join(rows, "key").count()
    assert kept.columns == rows.columns and kept.join(wanted, "key", "left_semi").count() == partners
    assert partners <= kept.count() < 1.01 * partners + 300
