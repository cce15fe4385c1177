"""Pack tokenised documents into fixed-length training sequences.

Documents become token ids, and those longer than a sequence are cut into full
pieces and a rest.  Pieces are then packed by shortest-pack-first over the
histogram of their lengths: lengths are placed longest first, always into the
pack with the most room, and what is updated is the number of packs of each
pattern, never a list of packs.  The histogram has at most ``max_len`` entries
however large the corpus is, so this plan is small and made on the driver.
Pieces find their place in it by their rank among the pieces of their length.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firewx.llm import text as T
from firewx.session import materialize

#: Tokens in a sequence.
MAX_LEN = 1024
#: Token that ends every document.
END = 0
#: Pieces that are ranked together in one window; more pieces mean more windows, not larger ones.
RANKED_TOGETHER = 4096
#: Tokens that a Python worker hands back to Spark at once.
BATCH_TOKENS = 1_000_000
#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Control strings that texts may hold, with their ids.
CONTROL = {"<|endoftext|>": 50256}
#: Runs of white space that are too long for the split pattern, which tries every shorter one.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(maxsize=2)
def encoding(ranks: bytes, split: str = SPLIT) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content; built once in each Python worker."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=merges, special_tokens=CONTROL)


def token_ids(ranks: bytes, text: str) -> bytes:
    """The ids of a text as little-endian 32-bit numbers.

    A very long run of white space is encoded apart from the rest, which gives the same ids: its last
    character belongs to what follows, unless that is a control string or the end.
    """
    ids = lambda part, split=SPLIT: encoding(ranks, split).encode_to_numpy(part, allowed_special="all").astype("<u4").tobytes()
    parts, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end()
        if end < len(text) and not text.startswith(tuple(CONTROL), end):
            end -= 1
        parts += [ids(text[at:run.start()]), ids(text[run.start():end], r"[\s\S]+")]
        at = end
    return b"".join([*parts, ids(text[at:])])


def pieces(docs: DataFrame, ranks_at: str, key: str = "doc_id", text: str = "text",
           max_len: int = MAX_LEN) -> DataFrame:
    """Documents as pieces of at most ``max_len`` tokens: ``(key, start, length, doc_tokens, ids)``.

    ``ranks_at`` names a file with the ranks of a byte-level BPE vocabulary, read once where the
    job is started.  ``ids`` are little-endian unsigned 32-bit numbers
    (``numpy.frombuffer(ids, "<u4")``).  Every document ends with :data:`END`, so a
    null or empty text is one piece of one token.
    """
    with open(ranks_at, "rb") as f:
        ranks = f.read()
    end = END.to_bytes(4, "little")

    names = ["key", "start", "length", "doc_tokens", "ids"]
    schema = pa.schema(list(zip(names, [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary()])))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for k, t in zip(batch["key"], batch["text"]):  # one text at a time leaves the Arrow batch
                ids = token_ids(ranks, t.as_py()) + end
                n = len(ids) // 4
                rows += [(k.as_py(), i, min(max_len, n - i), n, ids[4 * i:4 * (i + max_len)]) for i in range(0, n, max_len)]
                held += n
                if held >= BATCH_TOKENS:
                    yield pa.record_batch(list(zip(*rows)), schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    # Keys travel as text, so that any type, and null, comes back as it was.
    given = T.to_python(docs).select(F.col(key).cast("string").alias("key"), T.whole(F.col(text)).alias("text"))
    out = given.mapInArrow(cut, "key string, start long, length long, doc_tokens long, ids binary")
    return out.select(F.col("key").cast(docs.schema[key].dataType).alias(key), "start", "length", "doc_tokens", "ids")


def plan(histogram: dict[int, int], max_len: int = MAX_LEN) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns ``(lengths, packs)`` for ``{length: pieces}``, by shortest-pack-first."""
    by_room: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)

    def add(room: int, pattern: tuple[int, ...], packs: int) -> None:
        if packs:
            by_room[room][pattern] = by_room[room].get(pattern, 0) + packs

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, packs in by_room.items() if packs), default=0)
            if room < length:  # new packs; each takes this length as often as it fits
                fit = max_len // length
                add(max_len - fit * length, (length,) * fit, left // fit)
                if left % fit:
                    add(max_len - left % fit * length, (length,) * (left % fit), 1)
                break
            pattern, packs = by_room[room].popitem()
            used = min(packs, left)
            add(room, pattern, packs - used)
            add(room - length, (*pattern, length), used)
            left -= used
    return sorted((p for packs in by_room.values() for p in packs.items()), reverse=True)


def places(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Where ranks go: ``(length, first_rank, end_rank, first_sequence, offset)``."""
    taken: dict[int, int] = defaultdict(int)
    out, sequence = [], 0
    for pattern, packs in patterns:
        offset = 0
        for length in pattern:
            out.append((length, taken[length], taken[length] + packs, sequence, offset))
            taken[length] += packs
            offset += length
        sequence += packs
    return out


def pack(cut: DataFrame, max_len: int = MAX_LEN) -> DataFrame:
    """``cut`` (a stored table of :func:`pieces`, of which only ``length`` is needed) with ``sequence_id`` and ``offset``.

    Every row is one piece and gets one place; pieces of a sequence lie one
    after the other from offset 0.  Repeated rows are packed as often as they
    occur.  ``cut`` is read twice, so it has to give the same rows each time.
    """
    spark = cut.sparkSession
    cut = cut.drop("sequence_id", "offset")
    histogram = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    windows = sum(histogram.values()) // RANKED_TOGETHER + 1
    # Told apart by all they hold: a key may be null or repeated with other texts.
    dealt = cut.withColumn("_row", F.xxhash64(*cut.columns)).withColumn("_window", F.pmod("_row", F.lit(windows)))
    earlier = Window.partitionBy("length").orderBy("_window").rowsBetween(Window.unboundedPreceding, -1)
    first = (dealt.groupBy("length", "_window").agg(F.count("*").alias("_n"))
             .select("length", "_window", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first")))
    own = Window.partitionBy("length", "_window").orderBy("_row")
    ranked = (dealt.withColumn("_own", F.row_number().over(own) - 1).join(first, ["length", "_window"])
              .withColumn("_rank", F.col("_first") + F.col("_own")))
    # One row per part of a pattern: bounded by max_len, not by the corpus.
    table = spark.createDataFrame(places(plan(histogram, max_len)),
                                  "_length long, _from long, _to long, _sequence long, offset long")
    here = ((F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    return (ranked.join(F.broadcast(table), here)
            .withColumn("sequence_id", F.col("_sequence") + F.col("_rank") - F.col("_from"))
            .select(*cut.columns, "sequence_id", "offset"))


def rank_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_packs(spark: SparkSession, base: str) -> DataFrame:
    """Every piece of the stored documents with its place, and a checksum in place of its token ids."""
    cut = pieces(T.read(spark, base, "documents").select("doc_id", "text"), rank_file())
    cut = materialize(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return pack(cut).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
