"""Mix sources to target weights by capped water-filling.

Every source asks for a share of the mix in proportion to its weight but can
give at most ``max_epochs`` times its own size.  Sources below their share are
clamped there and what they leave is shared out again by weight.  All sources
then lie at one common level of words per unit of weight, or at their cap, and
that level has a closed form over the sources sorted by cap per weight, so no
loop is needed.

A target becomes repetitions of documents: all of them ``floor(target / size)``
times, and a seeded selection once more.  The selection orders a source's
documents by a seeded hash, cut into buckets: buckets before the cut are taken
whole, and only the documents of the bucket on the cut are sorted and taken one by
one until the target is reached.  So a source hits its target to the word, at most
one of its documents is taken in part, and no source is ever gathered or sorted in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firewx.llm import text as T

#: Weights of the sources in code-point order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix per word of the input.
SHARE = 1.5
#: How often a source may be repeated at most.
MAX_EPOCHS = 2.0
#: Buckets into which a source's documents are dealt by their seeded hash.
BUCKETS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(T.WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Target words per source, from rows ``(source, source_size)``, one per source.

    Sources take ``weights`` in code-point order of their names, null last.
    """
    every = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    given = F.array(*[F.lit(float(w)) for w in weights])
    s = sizes.withColumn("weight", F.get(given, (F.row_number().over(by_name) - 1) % len(weights)))
    s = s.withColumn("cap", max_epochs * F.col("source_size"))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    # The level rises while sources are clamped and falls after the first one that is not.
    s = s.withColumn("level", left / F.sum("weight").over(later))
    level = F.max("level").over(every)
    return s.select("source", "source_size",
                    F.least(F.col("cap"), F.col("weight") * level).alias("target"))


def repetitions(docs: DataFrame, key: str = "doc_id", seed: int = 17, weights: tuple[float, ...] = WEIGHTS,
                share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken`` (words the mix takes of it).

    ``docs`` has ``source``, ``text`` and the column named by ``key``; columns
    with the four names of the result are replaced.  ``taken`` is a number of whole
    repetitions of ``size``, plus a part of it for the one document on its source's cut.
    Null and empty texts have size 0 and are never taken; null sources form
    one source.
    """
    own = ["size", "source_size", "target", "taken"]
    order = F.xxhash64(F.lit(seed), F.col(key))
    bucket = F.pmod(order, F.lit(BUCKETS)).cast("int")
    # The source as a key that is never null, so that the join below stays an equi-join.
    name = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    dealt = docs.drop(*own).withColumns({"_bucket": bucket, "_name": name})
    size = word_count(F.col("text"))

    per_bucket = dealt.withColumn("size", size).groupBy("source", "_name", "_bucket").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("_name").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    totals = per_bucket.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(totals, weights, share, max_epochs)
    targets = targets.withColumn("_name", name).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    targets = targets.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    # Words that the mix takes of a bucket beyond whole repetitions.
    room = F.greatest(F.lit(0), F.least(F.col("words"), F.round(F.col("rest")).cast("long") - F.col("before")))
    cuts = per_bucket.drop("source").join(targets, "_name").select(
        "_name", "_bucket", "source_size", "target", "whole", "words", room.alias("room"))
    on_cut = (F.col("room") > 0) & (F.col("room") < F.col("words"))

    # Joined by bucket as well, so that the documents of a large source meet in many tasks.
    clear = dealt.withColumn("size", size).join(cuts.where(~on_cut), ["_name", "_bucket"])
    clear = clear.withColumn("part", F.when(F.col("room") > 0, F.col("size")).otherwise(0))
    # One bucket per source, so the join leaves few documents to sort; equal rows may change places.
    in_turn = Window.partitionBy("_name").orderBy(order, F.xxhash64("text")).rowsBetween(Window.unboundedPreceding, -1)
    cut = dealt.join(F.broadcast(cuts.where(on_cut)), ["_name", "_bucket"]).withColumn("size", size)
    left = F.col("room") - F.coalesce(F.sum("size").over(in_turn), F.lit(0))
    cut = cut.withColumn("part", F.greatest(F.lit(0), F.least(F.col("size"), left)))
    return (clear.unionByName(cut)
            .withColumn("taken", (F.col("whole") * F.col("size") + F.col("part")).cast("long"))
            .select(*[c for c in docs.columns if c not in own], *own))


def mix(docs: DataFrame, key: str = "doc_id", seed: int = 17) -> DataFrame:
    """The mixed corpus: each document as often as :func:`repetitions` takes it.

    Keeps the columns of ``docs``.  A document that is taken in part keeps its
    first words up to that part, with the white space between them.
    """
    taken = repetitions(docs, key, seed)
    full = F.floor(F.col("taken") / F.col("size")).cast("int")
    part = (F.col("taken") % F.col("size")).cast("int")
    copies = F.concat(F.array_repeat(F.lit(0), full), F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<int>")))
    out = taken.where(F.col("taken") > 0).withColumn("_words", F.explode(copies))
    # Every word with the white space before it.
    words = F.regexp_extract_all(F.col("text"), F.lit(f"(?:{T.SPACE})?{T.WORD}"), F.lit(0))
    cut = F.array_join(F.slice(words, 1, F.col("_words")), "")
    text = F.when(F.col("_words") == 0, F.col("text")).otherwise(cut)
    out = out.withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every stored document the mix takes, with its source's target."""
    docs = T.read(spark, base, "documents").select("doc_id", "source", "text")
    return repetitions(docs).select("doc_id", "size", "source_size", "target", "taken")
