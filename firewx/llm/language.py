"""Language identification by cross-parsing against suffix automata.

For each language, labelled sample text goes into a suffix automaton, which
knows every substring of the sample.  A word is parsed from left to right into
the longest phrases that the automaton knows; a language that fits needs few,
long phrases.  The phrases a text needs, per letter, are its cross-parsing
entropy under that language, and the least wins.

Words are parsed with a space on either side and each distinct word only once
per task, so the cost of a text hardly grows with its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firewx.llm import text as T

#: Letters of sample text per language at most.
SAMPLE_CHARS = 60_000
#: Letters of all samples together; beyond 20 languages each gets an equal, smaller part, so that the model stays bounded.
MODEL_CHARS = 1_200_000
#: Labelled documents looked at per language to fill the sample.
SAMPLE_DOCS = 200
#: Characters of labelled text from which a language is learnt, however large the others are; less says too little about it.
MIN_CHARS = 2_000
#: Distinct words whose parse a task remembers; beyond them it starts anew.
REMEMBERED = 200_000
#: Bits for the phrases of a text under one language.
DIGIT = 40

LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


class SuffixAutomaton:
    """All substrings of a text, as a minimal automaton built one character at a time."""

    def __init__(self, text: str):
        steps: list[dict] = [{}]
        link, length, last = [-1], [0], 0
        for c in text:
            new = len(length)
            steps.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and c not in steps[at]:
                steps[at][c] = new
                at = link[at]
            if at >= 0:
                to = steps[at][c]
                if length[to] == length[at] + 1:
                    link[new] = to
                else:
                    copy = len(length)
                    steps.append(dict(steps[to]))
                    length.append(length[at] + 1)
                    link.append(link[to])
                    link[to] = link[new] = copy
                    while at >= 0 and steps[at].get(c) == to:
                        steps[at][c] = copy
                        at = link[at]
            last = new
        # States point to each other from here on, which saves a lookup per letter.
        for state in steps:
            for c, to in state.items():
                state[c] = steps[to]
        self.root = steps[0]

    def phrases(self, word: str) -> int:
        """Longest-match phrases that ``word`` falls into; an unknown character is a phrase of its own."""
        root = state = self.root
        count = 1
        for c in word:
            if c in state:
                state = state[c]
            else:
                count += state is not root
                if c in root:
                    state = root[c]
                else:
                    count, state = count + 1, root
        return count - (state is root)  # the phrase that an unknown last character leaves open is empty


class Phrases(dict[str, int]):
    """Phrases of a word under every language, as the digits of one number with :data:`DIGIT` bits each.

    Words are parsed when they are first asked for.  One sum then counts a text for all languages.
    """

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in samples]
        # Words are parsed one by one, so a word that the sample repeats would only take memory.
        self.automata = [SuffixAutomaton(f" {' '.join(dict.fromkeys(sample.split()))} ") for _, sample in samples]

    def __missing__(self, word: str) -> int:
        self[word] = code = sum(a.phrases(f" {word} ") << i * DIGIT for i, a in enumerate(self.automata))
        return code

    def totals(self, words: list[str]) -> list[int]:
        if len(self) > REMEMBERED:
            self.clear()
        total = sum(map(self.__getitem__, words))
        return [total >> i * DIGIT & (1 << DIGIT) - 1 for i in range(len(self.automata))]


def classify(text: str, phrases: Phrases) -> tuple[str, float]:
    """The language of a text and the margin to the second best, 0 to 1.

    A text without a letter is :data:`UNKNOWN` with score 0; ties go to the first language.
    """
    words = LETTERS.findall(text.lower())
    if not words or not phrases.languages:
        return UNKNOWN, 0.0
    totals = phrases.totals(words)
    best = min(range(len(totals)), key=totals.__getitem__)
    second = min((x for i, x in enumerate(totals) if i != best), default=2 * totals[best])
    return phrases.languages[best], 1 - totals[best] / second


def learn(labelled: DataFrame, key: str = "doc_id") -> tuple[tuple[str, str], ...]:
    """Sample text per language from rows ``(key, text, lang)``; null labels and texts are left out.

    Takes about :data:`SAMPLE_DOCS` documents per language by the hash of their
    key and cuts their words at :data:`SAMPLE_CHARS` characters, so the result is small and the
    same in every run.  Labels with less than :data:`MIN_CHARS` characters of text are not learnt.
    Returns ``((lang, sample), ...)`` by language.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("docs"), F.sum(F.length("text")).alias("chars"))
    counts = {r["lang"]: r["docs"] for r in sizes.where(F.col("chars") >= MIN_CHARS).collect()}
    langs = sorted(counts)
    if not langs:
        return ()
    longest = min(SAMPLE_CHARS, MODEL_CHARS // len(langs))
    draw = F.pmod(F.xxhash64(key, F.lit("language sample")), F.lit(1 << 40)) / float(1 << 40)
    limit = F.create_map(*[F.lit(x) for lang in langs for x in (lang, min(1.0, SAMPLE_DOCS / counts[lang]))])
    text = F.substring("text", 1, longest // 10)
    drawn = labelled.where(draw < limit[F.col("lang")]).select("lang", draw.alias("draw"), text.alias("text"))
    samples = {lang: [] for lang in langs}
    for row in sorted(drawn.collect(), key=lambda r: (r["draw"], r["text"])):
        samples[row["lang"]] += LETTERS.findall(row["text"].lower())
    return tuple((lang, f" {' '.join(words)} "[:longest]) for lang, words in samples.items() if words)


def identify(docs: DataFrame, samples: tuple[tuple[str, str], ...], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (replaced if they are there), read from ``text`` alone."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        phrases = Phrases(samples)  # lives as long as the task, so that its memory is free for later ones
        for batch in texts:
            yield pd.DataFrame([classify(t, phrases) for t in batch], columns=["lang_pred", "score"])

    # Marked so that a filter on the result doesn't make Spark run the model twice.
    return (T.to_python(docs).withColumn("_language", predict.asNondeterministic()(T.whole(F.col(text))))
            .withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")})
            .drop("_language"))


def held_out(key: Column) -> Column:
    """The fifth of the documents that training never sees."""
    return F.crc32(key.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every stored document, learnt from the documents not held out."""
    docs = T.read(spark, base, "documents")
    samples = learn(docs.select("doc_id", "text", "lang").where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), samples).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
