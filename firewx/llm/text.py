"""Small column helpers that the text operators share."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: The same white space, for splitting between words.
SPACE = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base, f"{table}.parquet"))


#: Documents that go to a Python worker at once.
ROWS_AT_ONCE = 1000


def to_python(docs: DataFrame) -> DataFrame:
    """``docs`` as they are, after making sure that Python workers get their texts in small batches.

    Spark hands over 10,000 rows at once, meant for rows of a few numbers; of whole documents that is a lot of memory on
    both sides.  The session's setting is lowered, unless it was changed from Spark's own value.
    """
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if conf.get(name) == "10000":
        conf.set(name, str(ROWS_AT_ONCE))
    return docs


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    The optimizer inlines a plain alias into the lambdas that use it and would
    compute it again for every array element; a lambda's own argument is bound.
    """
    return F.transform(F.array(value), body)[0]


def whole(text: Column) -> Column:
    """The text itself, empty where it is null."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text as an array, empty where it has none."""
    return F.filter(F.split(whole(text), SPACE), lambda w: w != "")


def window_hashes(items: Column, size: int) -> Column:
    """A hash of every window of ``size`` items, a power of two, in order.

    Windows double in length: two neighbouring hashes of n items make one of
    2n.  The last ``size - 1`` entries stand for shorter windows at the end.
    """
    def doubled(hashes: Column, step: int) -> Column:
        return let(hashes, lambda h: F.zip_with(
            h, F.slice(h, F.lit(step + 1), F.size(h)), lambda a, b: F.xxhash64(a, b)))

    out, step = F.transform(items, lambda x: F.xxhash64(x)), 1
    while step < size:
        out, step = doubled(out, step), 2 * step
    return out


#: Bits of the filter that :func:`likely_among` broadcasts: 16 MB at most, however many keys there are.
FILTER_BITS = 1 << 27
_WORD_BITS = 1 << 15  # bits in a bitmap of Spark's aggregate


def likely_among(df: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is the value of a row of ``wanted`` (one column), and a few others.

    Before a join with ``wanted`` this keeps most rows without a partner out of the shuffle.  Every row
    with a partner stays.  Far more than 100 million wanted keys would let most rows pass.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS))
    at = place(F.col(wanted.columns[0]))
    words = wanted.groupBy(F.floor(at / _WORD_BITS).alias("_word")).agg(F.bitmap_construct_agg(at % _WORD_BITS).alias("_bits"))
    bit = F.col("_at") % _WORD_BITS
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    placed = df.withColumn("_at", place(key)).withColumn("_word", F.floor(F.col("_at") / _WORD_BITS))
    return placed.join(F.broadcast(words), "_word").where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*df.columns)
