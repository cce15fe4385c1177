"""Format conversations as training examples, one for every reply.

Prefix-target expansion: each assistant turn becomes an example of its own, with
all turns before it as context, and only the text of that reply is trained on.

A turn is written as ``<|turn|>role<|text|>text<|end|>`` and a line feed.  Strings
in a role or text that this template or a common tokenizer would take as control
strings get a backslash behind their first character, which reading takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firewx.llm import text as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
#: The role whose turns are replies.
REPLY = "assistant"
#: Control strings without their first character; none of them holds a character that starts one.
_CONTROL = r"(\||/?s>|/?SYS>|unk>|pad>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` with a backslash more in every control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """What :func:`escape` was given."""
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _CONTROL, "$1$2$3")


def examples(turns: DataFrame) -> DataFrame:
    """``(conv_id, example, text, target_start, target_end)`` from rows ``(conv_id, turn, role, text)``.

    The reply to train on lies at ``target_start`` to ``target_end`` (code points from 0,
    end exclusive).  Examples count from 1 in each conversation.  Turns behind the last
    reply, and conversations without any, have an example of their own whose target is
    null: nothing in it is trained on, and nothing of the table is lost.

    Turns go by their number, those without one last, then by role and text; repeated
    rows are repeated turns.  Null roles and texts are empty.  A row without a ``conv_id``
    is a conversation by itself.  An example holds a whole conversation up to its reply, so
    a conversation has to fit into one row.
    """
    role, text = T.whole(F.col("role")), T.whole(F.col("text"))
    start = F.concat(F.lit(TURN), escape(role), F.lit(TEXT))
    turn = F.struct(F.col("turn").isNull().alias("last"), F.col("turn").alias("number"), role.alias("role"), text.alias("plain"),
                    F.length(start).alias("head"), F.concat(start, escape(text), F.lit(END)).alias("written"))
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    whole = turns.groupBy("conv_id", alone.alias("_alone")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    replies = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: F.col("turns")[i - 1]["role"] == REPLY)
    ends = F.array_union(replies, F.array(F.size("turns")))
    out = whole.select("conv_id", "turns", F.posexplode(ends).alias("example", "upto"))
    last = F.col("turns")[F.col("upto") - 1]
    written = F.array_join(F.slice("turns", F.lit(1), F.col("upto"))["written"], "")
    target_end = F.when(last["role"] == REPLY, F.length("text") - len(END))
    target_start = F.when(last["role"] == REPLY, F.length("text") - F.length(last["written"]) + last["head"])
    return out.withColumn("text", written).select(
        "conv_id", (F.col("example") + 1).alias("example"), "text",
        target_start.alias("target_start"), target_end.alias("target_end"))


def turns_of(text: Column) -> Column:
    """The turns of a formatted text: ``array<struct<role: string, text: string>>``."""
    written = F.split(text, r"<\|end\|>\n")
    parts = F.transform(F.slice(written, F.lit(1), F.size(written) - 1), lambda t: F.split(t, r"<\|text\|>"))
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring(p[0], len(TURN) + 1, 1 << 30)).alias("role"), unescape(p[1]).alias("text")))


def target_of(text: Column, start: Column, end: Column) -> Column:
    """The reply that an example trains on, as it was before formatting; empty where it has none."""
    return F.coalesce(unescape(F.substring(text, start + 1, end - start)), F.lit(""))
