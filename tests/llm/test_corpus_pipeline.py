"""The corpus pipeline, stage by stage, on made-up documents with odd rows."""

import random

import pytest

import corpus_pipeline
from firewx.llm import packing

ENGLISH = "the of and to in is was that for with from they have this river house garden night morning people".split()
SPANISH = "el la de que y en un ser se no haber por con su para casa noche mañana gente jardín".split()


def sentence(rng, vocabulary, n=60):
    return " ".join(rng.choice(vocabulary) + rng.choice(["", "", "s", "a"]) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(11)
    rows = [(i, sentence(rng, (ENGLISH, SPANISH)[i % 2]), ("en", "es")[i % 2], f"s{i % 3}", 0) for i in range(60)]
    copy = rows[7][1]
    rows += [(100, copy, "es", "s1", 0), (101, copy, None, None, 0), (101, copy, None, None, 0), (None, copy, "es", "s1", 0)]
    rows += [(None, sentence(rng, ENGLISH), None, "s0", 0), (None, sentence(rng, ENGLISH), None, "s0", 0)]
    rows += [(102, None, "en", "s0", 0), (103, "", None, "s0", 0), (104, "12 34", "en", "s0", 0)]
    # A made-up credential.
    rows += [(105, sentence(rng, ENGLISH) + " password=hunter22", "en", "s0", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_stages(spark, docs):
    stage = dict(corpus_pipeline.STAGES)
    known = stage["language"](spark, docs, "")
    assert known.columns == docs.columns
    rows = known.collect()
    assert len(rows) == docs.count() - 3
    assert all(r["lang"] == ("en", "es")[r["doc_id"] % 2] for r in rows if r["doc_id"] is not None and r["doc_id"] < 60)

    single = stage["near_duplicates"](spark, known, "")
    assert single.columns == docs.columns
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in single.collect()) == [
        *((False, i) for i in range(60)), (False, 105), (True, 0), (True, 0)]

    clean = stage["secrets"](spark, single, "")
    assert clean.count() == single.count()
    (found,) = clean.where("doc_id = 105").collect()
    assert found["text"].endswith(" [secret]") and found["n_chars"] == len(found["text"])

    mixed = stage["mixing"](spark, clean, "")
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert all(r["n_chars"] == len(r["text"]) for r in mixed.collect())

    packed = stage["packing"](spark, mixed, "").toPandas()
    assert packed.groupby("sequence_id")["length"].sum().max() <= packing.MAX_LEN
    assert (packed["start"] == 0).sum() == mixed.count()


def test_labels_that_cannot_be_learnt_stay(spark, docs):
    rare = spark.createDataFrame([(200, "kissa ja koira menivät taloon", "fi", "s0", 0)], docs.schema)
    known = corpus_pipeline.identify_language(spark, docs.union(rare), "")
    assert [r["lang"] for r in known.where("doc_id = 200").collect()] == ["fi"]


def test_run_over_stored_documents(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).where("length < 1 or sequence_id is null").count() == 0


def test_empty_table(spark, docs, tmp_path):
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
