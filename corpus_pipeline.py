"""From raw documents to packed training sequences, in five stages.

Every stage is a function ``(spark, docs, base) -> DataFrame`` over all that the
stage before it kept.  :func:`run` writes each result as Parquet before the next
stage reads it, so a lost executor never sets the work back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firewx.llm import language, mixing, near_dedup, packing, secrets
from firewx.llm import text as T
from firewx.session import materialize


def identify_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in a known language, with ``lang`` set to what their text says; those without a letter go.

    Learns from the labels in ``docs``.  A label with too little text to be learnt stays, as no other can be right for it.
    Without any label that can be learnt nothing can be told, and all documents stay as they are.
    """
    samples = language.learn(docs.select("doc_id", "text", "lang"))
    if not samples:
        return docs
    known = language.identify(docs, samples).where(F.col("lang_pred") != language.UNKNOWN)
    learnt = F.col("lang").isNull() | F.col("lang").isin([lang for lang, _ in samples])
    return known.withColumn("lang", F.when(learnt, F.col("lang_pred")).otherwise(F.col("lang"))).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.deduplicate(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    clean = secrets.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents repeated, kept or left out so that the sources come in their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of all documents in pieces, each with its place in a training sequence."""
    return packing.pack(materialize(packing.pieces(docs, packing.rank_file()), "pieces"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the stored documents; returns what the last one does."""
    docs = T.read(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, base), name)
    return STAGES[-1][1](spark, docs, base)
