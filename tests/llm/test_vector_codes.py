import hashlib
import math
import os

import numpy as np
import pytest

from firewx.llm import vector_codes


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """The codes of ``(key, vector)`` rows and the codebooks, by comparing every part with every entry."""
    points = {k: [math.floor(1024 * x) for x in v] for k, v in rows}
    width = len(next(iter(points.values()))) // parts
    cut = {k: [p[i * width:(i + 1) * width] for i in range(parts)] for k, p in points.items()}
    books = [np.array([cut[k][part] for k in sorted(cut)[:entries]]) for part in range(parts)]

    def assign(part):
        x = np.array([cut[k][part] for k in cut])
        d = ((x[:, None] - books[part][None]) ** 2).sum(2)
        return x, d.argmin(1), d.min(1)

    for _ in range(rounds):
        for part in range(parts):
            x, nearest, _ = assign(part)
            for entry in np.unique(nearest):
                books[part][entry] = x[nearest == entry].sum(0) // (nearest == entry).sum()
    last = [assign(part) for part in range(parts)]
    codes = ["".join(f"{last[part][1][i]:02x}" for part in range(parts)) for i in range(len(cut))]
    errors = [int(sum(last[part][2][i] for part in range(parts))) for i in range(len(cut))]
    return dict(zip(cut, zip(codes, errors))), books


@pytest.mark.parametrize("spread", [2, 40, 5000])
def test_tree_finds_the_nearest_entry_and_the_first_of_equal_ones(spread):
    draw = np.random.default_rng(spread)
    entries = draw.integers(-spread, spread, (256, 6)).astype(float)
    points = np.concatenate([draw.integers(-spread, spread, (3000, 6)), entries]).astype(float)
    number, distance = vector_codes.Tree(entries).nearest(points)
    apart = ((points[:, None] - entries[None]) ** 2).sum(2)
    assert number.tolist() == apart.argmin(1).tolist()
    assert distance.tolist() == apart.min(1).tolist()


def test_tree_rules_out_groups():
    draw = np.random.default_rng(1)
    centres = draw.integers(-100_000, 100_000, (16, 4))
    entries = (np.repeat(centres, 16, 0) + draw.integers(-9, 9, (256, 4))).astype(float)
    tree, searched = vector_codes.Tree(entries), []
    for child, _, _ in tree.children:
        search = child._search
        child._search = lambda points, rows, *rest, search=search: (searched.append(len(rows)), search(points, rows, *rest))
    tree.nearest(entries)
    assert sum(searched) < 2 * len(entries)


def test_stored_embeddings(spark, data_dir):
    rows = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")).collect()
    kept = [r for r in rows if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    want, books = plain_codes([(r.vec_id, r.embedding) for r in kept])
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    by_label = {}
    for r in kept:
        by_label[r.label] = by_label.get(r.label, 0) + want[r.vec_id][1]
    got = {r.vec_id: r for r in vector_codes.embedding_codes(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    labels = {r.vec_id: r.label for r in kept}
    for key, r in got.items():
        assert (r.code, r.error) == want[key]
        assert r.label_error == by_label[labels[key]]
        assert r.codebooks_sha256 == digest


def test_odd_rows(spark):
    rows = [(1, [0.5, 1.0, -0.25, 0.0], 7), (2, [0.5, 1.0, -0.25, 0.0], 7), (None, [0.1, 0.2, 0.3, 0.4], 7), (3, None, 7),
            (4, [1.0, None, 1.0, 1.0], 7), (5, [float("nan"), 0.0, 0.0, 0.0], 7), (6, [1.0, 2.0], 7), (7, [], 7), (8, [1e30, 0.0, 0.0, 0.0], 7)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code int")
    books = vector_codes.learn(vectors, "vec_id", "embedding")
    got = {r.vec_id: (r.code, r.error) for r in vector_codes.encode(vectors, books).collect()}
    assert got[1] == got[2] == ("00000000", 0)  # equal entries: the first one
    assert got[None] == ("02020202", 0)
    assert all(got[k] == (None, None) for k in (3, 4, 5, 6, 7, 8))


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_codes.learn(none, "vec_id", "embedding") == ([], 0)
    assert vector_codes.encode(none, vector_codes.Codebooks([], 0)).collect() == []


def test_long_vectors_and_lengths_that_parts_do_not_divide(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(size=1001).tolist()) for i in range(40)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    books = vector_codes.learn(vectors, "vec_id", "embedding", entries=8)
    coded = vector_codes.encode(vectors, books).collect()
    assert len(coded) == 40 and all(len(r.code) == 8 and r.error >= 0 for r in coded)
