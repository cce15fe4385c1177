"""Quality counts against a plain statement of the rules, on made-up texts and on stored ones."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from firewx.llm import quality
from firewx.llm import text as T


def plain_counts(text):
    words = re.findall(T.WORD, text or "")
    places = defaultdict(list)
    for i in range(len(words) - quality.WINDOW + 1):
        places[tuple(words[i:i + quality.WINDOW])].append(i)
    repeated = {i + j for at in places.values() if len(at) > 1 for i in at for j in range(quality.WINDOW)}
    lines = [x for x in (text or "").split("\n") if re.search(T.WORD, x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated)}


def made_up_texts():
    """Made-up texts: odd white space, repeated windows that overlap, touch the end or lie apart."""
    rng = random.Random(4)
    texts = [None, "", " \n\t", "one", "a " * 9, "a " * 8, "  x y", "# | <b>\n# | <b>\n", "1 2 3 4 5 6 7 8 9\n" * 3]
    for _ in range(150):
        passage = [rng.choice("abcdef") for _ in range(rng.randint(3, 14))]
        parts = [passage if rng.random() < 0.5 else [str(rng.randint(0, 99)) for _ in range(rng.randint(1, 9))] for _ in range(rng.randint(1, 8))]
        texts.append(rng.choice(" \n").join(w for p in parts for w in p))
    return texts


def test_counts(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "'x' as n_words", "1 as kept")
    for row in quality.assess(docs).collect():
        expected = plain_counts(texts[row["doc_id"]])
        assert {k: row[k] for k in expected} == expected, texts[row["doc_id"]]
        n = expected["n_words"]
        assert row["base_failed"] == (n < 20 or 100 * expected["n_repeat_words"] > 30 * n)


def test_counts_of_stored_texts(spark, data_dir):
    docs = T.read(spark, data_dir, "documents").select("text")
    for row in quality.assess(docs).collect():
        expected = plain_counts(row["text"])
        assert {k: row[k] for k in expected} == expected


GOOD = "The river rose over night, and by noon the lower fields stood under water."


@pytest.mark.parametrize("line, fails", [
    (GOOD, False),
    ("", False),
    ("A short heading", False),
    ("Home | News | Sport | Contact", True),
    ("We use cookies to improve your visit.", True),
    ("one two three four five six seven eight nine ten eleven twelve", True),
    ("*** === *** !!!", True),
])
def test_line_rules(spark, line, fails):
    row = spark.createDataFrame([(line,)], "line string").select(quality.line_fails(F.col("line"))).first()
    assert row[0] == fails


def test_documents_that_lose_too_much_are_rejected(spark):
    menu = "Home | News | Sport | Contact\n"
    texts = [f"{GOOD}\nBoats were seen in the east, they say.\n{menu}", f"{GOOD} It fell again by night.\n{menu * 9}"]
    rows = quality.assess(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [r["kept"] for r in rows] == [True, False]
    assert menu.strip() not in rows[0]["clean_text"] and GOOD in rows[0]["clean_text"]


@pytest.mark.parametrize("line, fails", [
    ("The analog input is read by the second board.", False), ("Bake each cookie for ten minutes, then let it cool.", False),
    ("He wrote the page in javascript, and it worked.", False), ("This site uses cookies.", True),
    ("Diese Website verwendet Cookies.", True), ("Alle Rechte vorbehalten.", True), ("Nous utilisons des cookies.", True),
    ("Tous droits réservés.", True), ("Utilizamos cookies para mejorar.", True), ("Todos los derechos reservados.", True)])
def test_phrases_of_page_furniture(spark, line, fails):
    assert spark.range(1).select(quality.line_fails(F.lit(line))).first()[0] is fails
