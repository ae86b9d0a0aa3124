"""Source comparison against summing over all terms. The texts are made up for the test."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from roadlens.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, count int, p int, rank int"


def plain_divergence(rows: list[tuple], top: int = 200) -> set[tuple]:
    langs, documents = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words)
        langs[lang or ""][source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang, sources in langs.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def shares(counts):
            below = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // below for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        share = {s: shares(c) for s, c in sources.items()}
        for s, p in share.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o) for o, q in share.items() if o != s]
            terms = [((p[t] - whole[t]) ** 2 // whole[t], t) for t in kept if sources[s][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item, value, k + 1) for k, (value, item) in enumerate(found)
                        if part == "pair" or k < top}
    return out


def test_divergence_equals_summing_over_all_terms(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "CHARS_AT_ONCE", 500)
    rng = np.random.default_rng(8)
    words = [f"{a}{b}" for a in ("Ka", "lo", "MI", "é", "щ", "x1", "don't") for b in ("na", "Tu", "ß", "漢", "re")]
    rows = []
    for i in range(160):
        size = int(rng.integers(0, 30))
        text = " ".join(words[int(k)] for k in rng.zipf(1.4, size) % len(words))
        rows.append((text, ["en", "de", None][i % 3], ["a", "b", "c", "", None][int(rng.integers(0, 5))]))
    rows += [rows[5]] * 40 + [(None, "en", "a"), (None, None, None), ("", "en", "only empty"), ("lonely", "fr", "a"),
                              ("words", "fr", "b"), ("word " * 30_000, "de", "long")]
    df = spark.createDataFrame([(i, *r, "own", 1, 2, 3) for i, r in enumerate(rows)], SCHEMA).repartition(3)
    got = source_divergence.source_divergence(df)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_divergence(rows)
    few = source_divergence.source_divergence(df, top_terms=2)
    assert {tuple(r) for r in few.collect()} == plain_divergence(rows, top=2)


def test_an_empty_table_gives_no_rows(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
