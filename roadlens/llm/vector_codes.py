"""Short codes for vectors by product quantization, in exact integer arithmetic.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in a small codebook for its position. Codebooks are refined
over all vectors. To find the nearest entry without measuring all of them,
the distances of every part to a few fixed pivots are worked out once: what a
part's and an entry's distances to a pivot differ by is a lower bound of the
distance between them, so the entry with the least bound is measured first
and only those that could still beat or equal it are measured too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.common import read_table
from roadlens.session import staged

PARTS = 16
ENTRIES = 64  # of a codebook; two hex digits hold up to 256
ROUNDS = 2
PIVOTS = 4
SCALE = 256
LARGEST = 2.0**18  # of a component, so that squared distances fit 64 bits

Books = np.ndarray  # (part, entry, position) of whole numbers


def whole_vectors(df: DataFrame, key: str, vector: str, keep: Sequence[str] = ()) -> DataFrame:
    """``(id, v, kept columns)`` with each component x as floor(256 x); vectors that can't be coded are left out."""
    v = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    rows = df.select(F.col(key).alias("id"), v.alias("v"), F.struct(F.lit(0), *keep).alias("kept"))
    return (rows.where(F.col("v").isNotNull() & usable & (F.size("v") > 0))
            .withColumn("v", F.transform("v", lambda x: F.floor(x * SCALE).try_cast("int"))))


def _floor_root(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares).astype(np.int64)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    gap = a - b
    return (gap * gap).sum(-1)


def spread_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the entries, each the farthest from those before it."""
    chosen = [0]
    gap = _squared(entries, entries[0])
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, _squared(entries, entries[chosen[-1]]))
    return entries[chosen]


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """``(pivot, point)`` distances, rounded down."""
    return np.stack([_floor_root(_squared(points, p)) for p in pivots])


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
                    entries_to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every point, the first of equals, and its squared distance."""
    bounds = np.zeros((len(points), len(entries)), np.int64)
    for mine, theirs in zip(to_pivots, entries_to_pivots, strict=True):
        np.maximum(bounds, np.abs(mine[:, None] - theirs), out=bounds)
    # Both distances were rounded down, so their difference can be too large by almost one.
    np.maximum(bounds - 1, 0, out=bounds)
    least = _squared(points, entries[bounds.argmin(1)])
    at, entry = np.nonzero(bounds * bounds <= least[:, None])
    measured = _squared(points[at], entries[entry])
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    least = np.minimum.reduceat(measured, starts)
    hit = np.flatnonzero(measured == least[at])[::-1]
    nearest = np.empty(len(points), np.int64)
    nearest[at[hit]] = entry[hit]  # of a repeated place the last value stays: the lowest entry
    return nearest, least


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _with_pivot_distances(rows: DataFrame, pivots: list[np.ndarray]) -> DataFrame:
    """Every vector with the distances of its parts to their pivots, part by part."""
    parts, width = len(pivots), pivots[0].shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch["v"], parts * width).reshape(-1, parts, width)
            far = np.concatenate([pivot_distances(v[:, p], pivots[p]) for p in range(parts)]).T.astype(np.int32)
            offsets = np.arange(0, far.size + 1, far.shape[1], dtype=np.int32)
            lists = pa.ListArray.from_arrays(offsets, far.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "far"])

    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in rows.schema)}, far array<int>"
    return rows.mapInArrow(measure, schema)


def _assigned(batch: pa.RecordBatch, books: Books, pivots: list[np.ndarray]):
    """``(part number, parts, nearest entries, squared distances)`` for every part of a batch."""
    parts, _, width = books.shape
    v = _matrix(batch["v"], parts * width).reshape(-1, parts, width)
    far = _matrix(batch["far"], parts * len(pivots[0])).reshape(-1, parts, len(pivots[0]))
    for p in range(parts):
        yield p, v[:, p], *nearest_entries(v[:, p], far[:, p].T, books[p], pivot_distances(books[p], pivots[p]))


def _refined(rows: DataFrame, books: Books, pivots: list[np.ndarray]) -> Books:
    """Every entry moved to the mean, rounded down, of the parts nearest to it. Unused entries stay."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for p, points, nearest, _ in _assigned(batch, books, pivots):
                np.add.at(sums[p], nearest, points)
                counts[p] += np.bincount(nearest, minlength=entries)
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], *sums[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["part", "entry", "n", *[f"s{i}" for i in range(width)]]
    sums = rows.select("v", "far").mapInArrow(add_up, ", ".join(f"{n} long" for n in names))
    totals = sums.groupBy("part", "entry").agg(*[F.sum(F.col(n).cast("decimal(38,0)")) for n in names[2:]])
    books = books.copy()
    for part, entry, n, *whole in totals.collect():  # at most parts * entries rows
        books[part, entry] = [int(s) // int(n) for s in whole]
    return books


def quantized(df: DataFrame, key: str = "vec_id", vector: str = "embedding", keep: Sequence[str] = (),
              parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, Books]:
    """``(id, kept columns, code, error)`` of every vector, and the codebooks.

    ``code`` has two hex digits for every part, ``error`` is the squared
    distance between the vector and its code, on components scaled by 256 and
    rounded down. Codebooks start from the vectors with the smallest keys.

    Null vectors and those with a null, non-finite or enormous component (2^18
    or more) are left out, as are vectors whose length is not that of the
    first one or can't be cut into equal parts. A null key comes last in
    order and is kept; repeated rows are each coded. Without vectors the
    result and the codebooks are empty.
    """
    rows = whole_vectors(df, key, vector, keep).where(F.size("v") % parts == 0)
    first = rows.select("id", "v").orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).collect()
    kinds = {f.name: f.dataType.simpleString() for f in df.select(F.col(key).alias("id"), *keep).schema}
    schema = ", ".join(f"`{name}` {kind}" for name, kind in kinds.items()) + ", code string, error long"
    if not first:
        return df.sparkSession.createDataFrame([], schema), np.empty((parts, 0, 0), np.int64)
    size = len(first[0].v)
    start = np.array([r.v for r in first if len(r.v) == size], np.int64)
    books = start.reshape(len(start), parts, -1).swapaxes(0, 1).copy()
    pivots = [spread_pivots(book, PIVOTS) for book in books]
    table = staged(_with_pivot_distances(rows.where(F.size("v") == size), pivots), "vector-parts")
    for _ in range(rounds):
        books = _refined(table, books, pivots)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = np.empty((batch.num_rows, parts), np.uint8), np.zeros(batch.num_rows, np.int64)
            for p, _, nearest, squared in _assigned(batch, books, pivots):
                codes[:, p] = nearest
                error += squared
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["kept"], pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error)],
                ["id", "kept", "code", "error"])

    types = {f.name: f.dataType.simpleString() for f in table.schema}
    coded = table.mapInArrow(encode, f"id {types['id']}, kept {types['kept']}, code string, error long")
    return coded.select("id", *[F.col("kept")[name].alias(name) for name in keep], "code", "error"), books


def codebooks_sha256(books: Books) -> str:
    """Checksum of the entries as decimal text, by part, entry and position within the part."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_code_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's code and error, and the error summed over all vectors of its label."""
    coded, books = quantized(read_table(spark, base_dir, "embeddings"), keep=["label"])
    coded = staged(coded, "vector-codes")
    labels = coded.groupBy(F.col("label").alias("l")).agg(F.sum("error").alias("label_error"))
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("l")))
            .select(F.col("id").alias("vec_id"), "code", "error", "label_error",
                    F.lit(codebooks_sha256(books)).alias("codebooks_sha256")))
