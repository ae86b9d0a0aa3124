"""Text scores against counting and mixing one byte after another. The texts are made up for the test."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.llm import text_scoring as ts

SCHEMA = "doc_id long, text string, held_out boolean, block int, word string, gram int, n int, id string"
WORDS = "The river ran past a mill and its old wheel turned slowly in the cold water near Zürich 漢字".split()


def spell(text: str) -> list[int]:
    common = " abcdefghijklmnopqrstuvwxyz\n,."
    signs = []
    for byte in re.sub("[A-Z]", lambda m: m[0].lower(), text).encode() + b"\xff":
        known = common.find(chr(byte)) if byte < 128 else -1
        signs += [known] if known >= 0 else [30 + (byte > 127), byte // 16, byte % 16]
    return signs


def plain_bits(texts: list[str], learnt: list[bool]) -> list[float]:
    """Bits of each text, with counts in dictionaries and a loop over signs, bits and predictors."""
    follow = defaultdict(Counter)
    for text, use in zip(texts, learnt):
        data = [0] * 4 + spell(text)
        for i in range(4, len(data)) if use else ():
            for order in (1, 2, 4):
                follow[tuple(data[i - order:i])][data[i]] += 1
    out = []
    for text in texts:
        data, bits = [0] * 4 + spell(text), 0.0
        for i in range(4, len(data)):
            if (i - 4) % 4096 == 0:
                weights = np.ones((3, 5))
            odds = np.zeros((3, 5))
            for k, order in enumerate((1, 2, 4)):
                counts = follow.get(tuple(data[i - order:i]), {})
                for bit in range(5):
                    total = sum(n for s, n in counts.items() if s >> (5 - bit) == data[i] >> (5 - bit))
                    taken = sum(n for s, n in counts.items() if s >> (4 - bit) == data[i] >> (4 - bit))
                    odds[k, bit] = max(-127, min(127, round(16 * math.log((taken + 0.3) / (total - taken + 0.3))))) / 16
            odds *= np.array(ts.GATE)[odds.any(axis=1).sum()][:, None]
            miss = 1 / (1 + np.exp(np.maximum((weights * odds).sum(0), -9)))
            bits -= np.log2(1 - miss).sum()
            weights += 0.02 * miss * odds
        out.append(bits)
    return out


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(2)
    some = [" ".join(rng.choice(WORDS, int(rng.integers(1, 60)))) for _ in range(40)]
    return [*some, some[0], None, "", " \n\t", "a\x00b", "word " * 1500, "never seen xyzzy"]


def test_scores_equal_counting_by_hand(spark, texts, monkeypatch):
    monkeypatch.setattr(ts, "BLOCK_CHARS", 1500)
    rows = [(None if i == 3 else i, t, i % 5 == 2 or i == len(texts) - 1, 1, "own", 2, 3, "own") for i, t in enumerate(texts)]
    got = ts.text_scores(spark.createDataFrame(rows, SCHEMA).repartition(2), F.col("held_out")).collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == len(rows) == len(by_id)

    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in texts]
    counts = Counter(w for t, row in zip(tokens, rows) if not row[2] for w in t)
    total, bits = sum(counts.values()), plain_bits([t or "" for t in texts], [not row[2] for row in rows])
    for row, words, cost in zip(rows, tokens, bits):
        r = by_id[row[0]]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (row[2], len(words), total)
        assert r.n_known == sum(counts[w] > 0 for w in words)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert r.score == pytest.approx(-cost * math.log10(2), rel=1e-3)
        assert r.bits_per_byte == pytest.approx(cost / (len((row[1] or "").encode()) + 1), rel=1e-3)


def test_unseen_text_of_the_same_kind_is_likelier_than_its_letters_shuffled(spark):
    rng = np.random.default_rng(6)
    seen = [(i, " ".join(rng.choice(WORDS, 40)), False) for i in range(60)]
    fresh = " ".join(rng.choice(WORDS, 40))
    rows = [*seen, (100, fresh, True), (101, "".join(rng.permutation(list(fresh))), True)]
    df = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    score = {r.doc_id: r.score for r in ts.text_scores(df, F.col("held_out")).collect()}
    assert score[100] > score[101] / 3


def test_an_empty_table_gives_no_rows(spark):
    assert ts.text_scores(spark.createDataFrame([], SCHEMA), F.col("held_out")).count() == 0
