import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from firewx.llm import term_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(rows):
    """The same report for ``(text, lang, source)`` rows, straight from its definition."""
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        docs[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)
    out = set()
    for lang, seen in docs.items():
        kept = [t for t, n in seen.items() if n >= 3]
        sources = [s for of, s in counts if of == lang]

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pair = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in sources if o != s]
            term = [(-((p[s][t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", sorted(pair)), ("term", sorted(term)[:200])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def table(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string, source string")


def same(spark, rows):
    got = [tuple(r) for r in term_divergence.divergence(table(spark, rows)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_divergence(rows)


def test_stored_documents(spark, data_dir):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("text", "lang", "source").collect()]
    got = [tuple(r) for r in term_divergence.source_divergence(spark, data_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_divergence(rows)


def test_nulls_repeated_rows_ties_and_sources_without_terms(spark):
    rows = [("The cat, the DOG É", "en", "a")] * 3 + [("the bird", "en", "b"), (None, "en", None), ("12 34", "en", ""), ("the", None, "a"),
            ("nur einmal", "de", "x"), ("", "de", "y")]
    same(spark, rows)


def test_many_shards_passes_and_flushes(spark, monkeypatch):
    for name, value in (("SHARD_TERMS", 5), ("PASS_TERMS", 20), ("HELD", 10), ("PART", 30)):
        monkeypatch.setattr(term_divergence, name, value)
    draw = np.random.default_rng(4)
    words = [f"{a}{b}" for a in "abcdefghé" for b in "aeiouy"]
    rows = [(" ".join(draw.choice(words, 40)), lang, source) for lang in ("en", "de") for source in "pqr" for _ in range(3)]
    same(spark, rows)


def test_empty_table(spark):
    assert term_divergence.divergence(table(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [63, 3])
def test_shard_numbers_its_terms_without_gaps_and_knows_no_others(monkeypatch, bits):
    full = term_divergence.hashes
    monkeypatch.setattr(term_divergence, "hashes", lambda found: full(found) >> np.uint64(63 - bits))
    terms, others = [b"t%d" % i for i in range(500)], [b"o%d" % i for i in range(500)]
    shard = term_divergence.Shard(*term_divergence.Shard.build(terms))
    assert sorted(shard.numbers(terms, term_divergence.hashes(terms)).tolist()) == list(range(500))
    assert set(shard.numbers(others, term_divergence.hashes(others)).tolist()) == {-1}


def test_shares_are_exact_for_large_counts():
    counts = [0, 5, 10**12, 9 * 10**14]
    total = sum(counts) + 4
    got = term_divergence.shares(np.array(counts), np.array(total)).tolist()
    assert got == [1 + 10**9 * (c + 1) // total for c in counts]
