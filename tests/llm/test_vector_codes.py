"""Vector codes against measuring every entry. The vectors are made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from roadlens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, id int, v string, far int, kept int, code int"


def plain_codes(vectors: list[tuple], parts: int, entries: int, rounds: int):
    """``{id: (code, error)}`` and the codebooks, one distance after another, with Python's whole numbers."""
    whole = sorted((key, [math.floor(256 * float(np.float32(x))) for x in v]) for key, v in vectors)
    width = len(whole[0][1]) // parts
    cut = [(key, [tuple(v[p * width:(p + 1) * width]) for p in range(parts)]) for key, v in whole]
    books = [[c[p] for _, c in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            near = [nearest(c[p], book)[1] for _, c in cut]
            for e in range(len(book)):
                mine = [c[p] for (_, c), n in zip(cut, near) if n == e]
                if mine:
                    book[e] = tuple(sum(x) // len(mine) for x in zip(*mine))
    found = {}
    for key, c in cut:
        best = [nearest(c[p], books[p]) for p in range(parts)]
        found[key] = ("".join(f"{i:02x}" for _, i in best), sum(d for d, _ in best))
    return found, books


@pytest.mark.parametrize("count", [300, 5])
def test_codes_equal_measuring_every_entry(spark, count):
    rng = np.random.default_rng(3)
    values = rng.normal(0, 0.1, (count, 64)).round(2)
    values[count // 2:count // 2 + 2] = values[0]  # copies
    vectors = [(int(i) * 3, v.tolist()) for i, v in enumerate(values)]
    odd = [(1, None), (2, [None] * 64), (4, [float("nan")] * 64), (5, [float("inf")] * 64), (7, []), (8, [0.5] * 7)]
    rows = [(key, v, key % 3 or None, 1, "own", 1, 1, 1) for key, v in vectors + odd]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    coded, books = vector_codes.quantized(df, keep=["label"])
    expected, plain_books = plain_codes(vectors, 16, 64, 2)
    assert {r.id: (r.code, r.error) for r in coded.collect()} == expected
    assert [[tuple(e) for e in book] for book in books.tolist()] == plain_books


def test_label_errors_add_up_and_nulls_go_together(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(0, 1, 32).tolist(), [None, 1, 2][i % 3]) for i in range(90)]
    spark.createDataFrame(rows + rows[:1], "vec_id long, embedding array<float>, label int").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    got = vector_codes.vector_code_report(spark, str(tmp_path)).collect()
    assert len(got) == 91 and len({r.codebooks_sha256 for r in got}) == 1
    for label in range(3):
        mine = [r for r in got if r.vec_id % 3 == label]
        assert {r.label_error for r in mine} == {sum(r.error for r in mine)}


def test_no_vectors_give_no_codes(spark):
    coded, books = vector_codes.quantized(spark.createDataFrame([], SCHEMA))
    assert coded.columns == ["id", "code", "error"] and coded.count() == 0 and books.size == 0
