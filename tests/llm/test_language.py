"""Language identification: the automaton against plain search, and accuracy on held-out documents."""

import random

import pytest
from pyspark.sql import functions as F

from firewx.llm import language
from firewx.llm import text as T


def plain_phrases(sample, word):
    """Longest matches found by searching the sample itself."""
    count = at = 0
    while at < len(word):
        end = at + 1
        while end < len(word) and word[at:end + 1] in sample:
            end += 1
        count, at = count + 1, end
    return count


def test_automaton_equals_plain_search():
    rng = random.Random(6)
    for _ in range(200):
        sample = "".join(rng.choices("abc ", k=rng.randint(1, 60)))
        word = "".join(rng.choices("abcd", k=rng.randint(1, 20)))
        assert language.SuffixAutomaton(sample).phrases(word) == plain_phrases(sample, word), (sample, word)


def test_held_out_documents_get_their_language(spark, small_dir):
    docs = T.read(spark, small_dir, "documents")
    test = language.held_out(F.col("doc_id"))
    samples = language.learn(docs.where(~test))
    rows = language.identify(docs.where(test & F.col("lang").isNotNull()), samples).where("lang_pred != 'und'").collect()
    assert rows and sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows)


def test_rare_languages_are_learnt(spark):
    """Whether a language is learnt depends on its own text, not on how much there is of the others."""
    many = spark.range(30_000).selectExpr("id as doc_id", "'the cat and the dog went to the house' as text", "'en' as lang")
    few = spark.range(20).selectExpr("-1 - id as doc_id", "repeat('el gato y el perro fueron a la casa ', 5) as text", "'es' as lang")
    least = spark.createDataFrame([(-100, "kissa ja koira", "fi")], "doc_id long, text string, lang string")
    assert [lang for lang, _ in language.learn(many.union(few).union(least))] == ["en", "es"]


def test_model_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(language, "MODEL_CHARS", 3_000)
    docs = spark.range(60).selectExpr("id as doc_id", "repeat('some words ', 50) as text", "concat('l', id % 6) as lang")
    assert [len(sample) for _, sample in language.learn(docs)] == [500] * 6


SAMPLES = (("en", " the cat and the dog went to the house and the garden "), ("es", " el gato y el perro fueron a la casa y al patio "))


@pytest.mark.parametrize("text, expected", [
    ("The dog and the cat", "en"), ("EL PERRO y la casa", "es"), ("", "und"), ("12 34 -- !", "und"),
    ("The dog and the cat " * 20_000, "en"), ("漢字", "en")])
def test_classify(text, expected):
    lang, score = language.classify(text, language.Phrases(SAMPLES))
    assert lang == expected and 0 <= score <= 1


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "the dog"), (3, "la casa"), (3, "la casa")], "doc_id long, text string")
    found = language.identify(docs.withColumn("score", F.lit("old")), SAMPLES)
    assert [r["lang_pred"] for r in found.collect()] == ["und", "und", "en", "es", "es"]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language.learn(unlabelled) == ()
    assert {r["lang_pred"] for r in language.identify(docs, ()).collect()} == {"und"}


def test_a_filter_on_the_language_runs_the_model_once(spark):
    docs = spark.createDataFrame([(1, "the cat")], "doc_id long, text string")
    known = language.identify(docs, (("en", " the cat "),)).where("lang_pred != 'und'").select("doc_id", "lang_pred")
    assert known._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
