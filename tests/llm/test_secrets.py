"""Secret scans against plain statements of the rules. All credentials here are made up for the test."""

import math
import random
import string
from collections import Counter

import pytest

from firewx.llm import secrets

ACCESS = "AKIA" + "Z7Q2" * 4
HEX = "0123456789abcdef" * 2
RANDOM = "q8Zr2Lw0vXc5Tn9Bd4Hs7Kf1"
SECRET = "u7Gq/Zr2Lw0vXc5+Tn9Bd4Hs7Kf1aP3yE6mJ8oWi"


def plain_entropy(s):
    """Largest entropy over all windows, each counted anew."""
    def entropy(w):
        return -sum(n / len(w) * math.log2(n / len(w)) for n in Counter(w).values())
    return max(entropy(s[i:i + secrets.WINDOW]) for i in range(len(s) - secrets.WINDOW + 1))


def test_sliding_entropy_equals_counting_anew():
    rng = random.Random(2)
    for _ in range(300):
        alphabet = rng.choice(["ab", string.hexdigits, string.ascii_letters + string.digits])
        s = "".join(rng.choices(alphabet, k=rng.randint(secrets.WINDOW, 90)))
        assert secrets.highest_entropy(s) == pytest.approx(plain_entropy(s))


@pytest.mark.parametrize("text, spans", [
    ("", []),
    ("password: hunter2!", [("assign", 0, 17)]),
    ("password: short", []),
    ('API_KEY = "abcdef"', [("assign", 0, 17)]),
    ("apikey=abc token=abcdef", [("assign", 11, 23)]),
    ("token:token:abcdef", []),
    (f"é {ACCESS}.", [("access", 2, 22)]),
    ("AKIA" + "A" * 15, []),
    (f"id {HEX}", [("hex", 3, 35)]),
    (f"secret={HEX}", [("assign", 0, 39), ("hex", 7, 39)]),
    (f"see {RANDOM} there", [("entropy", 4, 28)]),
    (f"see {RANDOM}Example there", []),
    (f"{ACCESS}/{SECRET}", [("access", 0, 20), ("entropy", 20, 61)]),
    (f"{RANDOM}/{HEX}/{RANDOM}", [("entropy", 0, 25), ("hex", 25, 57), ("entropy", 57, 82)]),
    (f"/example/{SECRET}", [("entropy", 8, 49)]),
    (f"/myExamples2/{RANDOM}", [("entropy", 12, 37)]),
    (f"{RANDOM}/K7Rq2EXAMPLEKEY", [("entropy", 0, 24)]),
    ("wJ4lrXUtnF3MI/K7MD2NG/bPxRf1CYEXAMPLEKEY", []),
    ("123e4567-e89b-12d3-a456-426614174000", []),
    ("internationalization-of-long-hyphenated-words", []),
    ("https://example.org/some/long/path/to/an/article-about-things", []),
    ("11111111111111111111222222222222", [("hex", 0, 32)]),
])
def test_spans(text, spans):
    assert secrets.find_secrets(text) == spans


def test_scan_and_redact_whole_table(spark):
    long = "plain words " * 20_000
    rows = [(1, None), (2, ""), (3, f"a secret={HEX} b"), (3, f"a secret={HEX} b"), (4, long + ACCESS), (None, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'old' as secrets")
    found = secrets.scan(docs).collect()
    assert [len(r["secrets"]) for r in found] == [0, 0, 2, 2, 1, 0]
    assert found[4]["secrets"][0]["start"] == len(long)
    clean = secrets.redact(docs)
    assert clean.columns == docs.columns
    assert [r["text"] for r in clean.collect()] == [None, "", "a [secret] b", "a [secret] b", long + "[secret]", "clean"]
    assert secrets.scan(docs.limit(0)).count() == 0
