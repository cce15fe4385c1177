"""Line-first quality rules.

Lines are judged before documents.  A line fails if it is navigation (words
strung on separators), lacks sentence punctuation although it is long enough
for a sentence, is made of symbols or capitals, or holds a boilerplate phrase.
Failing lines are removed; a document that loses too much of its text that way
is rejected.  Base counts (symbols, repeated lines, repeated word windows)
reject a document by themselves.

Everything is a column expression over one row, so the job has no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firewx.llm import text as T

#: Words per window in the count of repeated words.
WINDOW = 8
#: A document with fewer words fails.
MIN_WORDS = 20
#: Percent of a document's words that may lie in repeated windows.
MAX_REPEATED = 30
#: Share of a document's characters that removed lines may hold.
MAX_LOST = 0.5
#: Phrases that only page furniture uses, in English, German, French and Spanish, lower case; a line of few words that holds one fails.
BOILERPLATE = (
    "accept all cookies", "accept cookies", "cookie policy", "cookie settings", "uses cookies", "we use cookies",
    "enable javascript", "javascript is disabled", "all rights reserved", "privacy policy", "terms of service", "terms of use",
    "lorem ipsum", "log in to your account", "sign up for our", "sign up now", "subscribe to our",
    "alle cookies akzeptieren", "cookie-einstellungen", "verwendet cookies", "verwenden cookies", "javascript aktivieren", "aktivieren sie javascript",
    "alle rechte vorbehalten", "datenschutzerklärung", "nutzungsbedingungen", "abonnieren sie unseren", "newsletter abonnieren",
    "accepter les cookies", "utilise des cookies", "utilisons des cookies", "activer javascript", "activez javascript",
    "tous droits réservés", "politique de confidentialité", "conditions d'utilisation", "mentions légales", "abonnez-vous à notre",
    "aceptar cookies", "aceptar las cookies", "utiliza cookies", "utilizamos cookies", "activar javascript", "active javascript",
    "todos los derechos reservados", "política de privacidad", "política de cookies", "términos de uso", "condiciones de uso", "suscríbete a nuestro")
#: Lines of at most this many words can be boilerplate as a whole.
SHORT_LINE = 30

_SYMBOLS = "#*$%&|<>"
#: The phrases as whole words.
_FURNITURE = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(BOILERPLATE)})(?![\p{{L}}\p{{N}}])"


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of :data:`WINDOW` words found twice or more in the text.

    Most texts repeat no window, which one pass over the window hashes shows.
    For the others the hashes are sorted with their positions; equal neighbours
    mark the repeated windows, and their positions in order give the words covered.
    The cost stays at sorting, also for very long texts that repeat one passage.
    """
    def covered(hashes: Column) -> Column:
        def by_position(s: Column) -> Column:
            same = lambda x, y: F.coalesce(x["h"] == y["h"], F.lit(False))
            marked = F.transform(s, lambda x, i: F.when(
                same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1)), x["i"]))
            return F.sort_array(F.array_compact(marked))

        def union(p: Column) -> Column:
            step = F.transform(p, lambda x, i: F.coalesce(
                F.least(F.get(p, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(step, F.lit(0).cast("long"), lambda a, x: a + x)

        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return T.let(T.let(pairs, by_position), union)

    def windows(w: Column) -> Column:
        hashes = F.slice(T.window_hashes(w, WINDOW), F.lit(1), F.size(w) - WINDOW + 1)
        return T.let(hashes, lambda h: F.when(
            F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))

    return T.let(words, lambda w: F.when(F.size(w) > WINDOW, windows(w)).otherwise(F.lit(0).cast("long")))


def without(text: Column, characters: str) -> Column:
    """The text without the given characters."""
    return F.translate(text, characters, "")


def line_fails(line: Column) -> Column:
    """Whether a line of text fails the punctuation, navigation, symbol or boilerplate rule.

    A line without a word never fails: it holds no text to lose.
    """
    def rules(n_words: Column) -> Column:
        navigation = F.regexp_count(line, F.lit("[|»›•·]")) * 3 >= n_words
        symbols = F.regexp_count(line, F.lit("[#*$%&<>!]{2,}")) * 3 >= n_words
        unpunctuated = (n_words >= 12) & ~line.rlike("[.!?;:,…。！？؟।]")
        furniture = (n_words <= SHORT_LINE) & F.lower(line).rlike(_FURNITURE)
        return (n_words > 0) & (navigation | symbols | unpunctuated | furniture)

    return T.let(F.regexp_count(line, F.lit(T.WORD)), rules)


def clean_lines(text: Column) -> Column:
    """The text without its failing lines."""
    return F.array_join(F.filter(F.split(T.whole(text), "\n"), lambda x: ~line_fails(x)), "\n")


def assess(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts, ``clean_text``, ``base_failed`` and ``kept``.

    Null texts count as empty.  A document without words has no lost text but
    fails on its length.  Columns with the names of the result are replaced.
    """
    t = T.whole(F.col(text))
    letters = without(t, " \t\n\x0b\x0c\r")
    with_word = F.filter(F.split(t, "\n"), lambda x: x.rlike(T.WORD))
    counted = T.let(T.words(F.col(text)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    out = docs.withColumn("_counted", counted).withColumns({
        "n_words": F.col("_counted.n_words"),
        "word_chars": F.length(letters).cast("long"),
        "n_symbols": F.regexp_count(t, F.lit(f"[{_SYMBOLS}]")).cast("long"),
        "n_dup_lines": T.let(with_word, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": F.col("_counted.n_repeat_words"),
        "clean_text": clean_lines(F.col(text)),
    }).drop("_counted")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    left = F.length(without(F.col("clean_text"), " \t\n\x0b\x0c\r"))
    return out.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (left >= (1 - MAX_LOST) * F.col("word_chars")))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict of every stored document."""
    docs = T.read(spark, base, "documents").select("doc_id", "text")
    return assess(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                               "n_repeat_words", "base_failed", "kept")
