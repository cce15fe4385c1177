"""Packing: every token in exactly one piece, sequences without gaps, and little padding."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from firewx.llm import packing

#: Made-up texts: null, empty, repeated, with a control string, and one far longer than a sequence.
TEXTS = [(1, "one two three"), (2, None), (3, ""), (4, "word " * 5000), (5, "ends here <|endoftext|> or not"),
         (6, "é à 漢字 \r\n\t x"), (6, "é à 漢字 \r\n\t x"), (None, "no key"), (None, "no key, other text")]


@pytest.fixture(scope="module")
def packed(spark, tmp_path_factory):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").selectExpr("*", "0 as offset", "'x' as sequence_id")
    path = str(tmp_path_factory.mktemp("pieces") / "cut")
    packing.pieces(docs, packing.rank_file()).write.parquet(path)
    return packing.pack(spark.read.parquet(path)).toPandas()


def test_pieces_hold_the_tokens_of_every_text(packed):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = [(key, (*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END)) for key, text in TEXTS]
    wanted = sorted((k if k is not None else -1, i, ids[i:i + 1024]) for k, ids in expected for i in range(0, len(ids), 1024))
    keys = packed["doc_id"].fillna(-1).astype(int)
    got = sorted((k, start, tuple(np.frombuffer(ids, "<u4").tolist())) for k, start, ids in zip(keys, packed["start"], packed["ids"]))
    assert got == wanted


def assert_gapless(packed, max_len):
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        ends = rows["offset"] + rows["length"]
        assert rows["offset"].tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= max_len


def test_sequences_have_no_gaps(packed):
    assert_gapless(packed, 1024)


def test_many_pieces_waste_little_room(spark, tmp_path):
    rng = random.Random(1)
    lengths = [min(1024, int(rng.lognormvariate(5, 1)) + 1) for _ in range(20_000)] + [300] * 10_000
    spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long").write.parquet(str(tmp_path / "cut"))
    packed = packing.pack(spark.read.parquet(str(tmp_path / "cut"))).toPandas()
    assert sorted(packed["doc_id"]) == list(range(len(lengths)))
    assert_gapless(packed, 1024)
    assert packed["sequence_id"].nunique() <= 1.01 * sum(lengths) / 1024 + 1


def test_plan_places_every_length_as_often_as_it_occurs():
    histogram = {700: 5, 324: 7, 200: 11, 50: 3, 1: 40}
    patterns = packing.plan(histogram)
    counted = defaultdict(int)
    for pattern, packs in patterns:
        assert sum(pattern) <= packing.MAX_LEN
        for length in pattern:
            counted[length] += packs
    assert counted == histogram


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    packing.pieces(docs, packing.rank_file()).write.parquet(str(tmp_path / "cut"))
    assert packing.pack(spark.read.parquet(str(tmp_path / "cut"))).count() == 0


@pytest.mark.parametrize("space", [" ", "\n", " \t", "　"])
def test_a_very_long_run_of_white_space(space):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with open(packing.rank_file(), "rb") as f:
        ranks = f.read()
    run = space * (1_000_000 // len(space))
    for text in (run, f"before{run}after  it", f"a{run}\x1cb", f"ends{run}<|endoftext|>{run}"):
        assert np.frombuffer(packing.token_ids(ranks, text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
