"""Personal data in texts: identifiers of fixed form, and others learnt from their contexts.

Identifiers of fixed form are the seeds. The words around them are lexical
patterns, and a pattern is as reliable as the share of known identifiers
among all identifier-like tokens in its place. Tokens of unknown form that
only stand in reliable places become known themselves, which strengthens
further patterns, for a few rounds over the graph of patterns and instances.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.common import read_table
from roadlens.llm.identifiers import KINDS, find_identifiers
from roadlens.session import cut_lineage, staged

LEARNT = "other"
LEAST_DIGITS = 6  # of a token that may be an identifier
ROUNDS = 3
LEAST_SUPPORT = 5  # distinct instances in a pattern's place
LEAST_CONFIDENCE = 0.7

TOKEN = re.compile(r"\S+")
AROUND = "\"'`.,;:!?()[]{}<>|*#"
SPAN = "struct<start:int,kind:int,end:int>"
PLACE = "struct<start:int,end:int,instance:string,known:boolean,left:string,right:string>"


def _places(text: str, found: list[tuple[int, int, int]]) -> list[tuple]:
    """Identifiers and identifier-like tokens, each with the words to its left and right."""
    tokens = [(m.start(), m.end(), m[0]) for m in TOKEN.finditer(text)]
    if not tokens:
        return []

    def word(i: int) -> str | None:
        return tokens[i][2].strip(AROUND).lower() or tokens[i][2] if 0 <= i < len(tokens) else None

    places, known, i = [], iter([*found, (len(text) + 1, -1, len(text) + 1)]), 0
    start, kind, end = next(known)
    while i < len(tokens):
        a, b, token = tokens[i]
        if start < b:
            last = i
            while last + 1 < len(tokens) and tokens[last + 1][0] < end:
                last += 1
            if kind >= 0:
                places.append((start, end, text[start:end], True, word(i - 1), word(last + 1)))
            covered = end
            while start < covered or start < b:
                start, kind, end = next(known, (len(text) + 1, -1, len(text) + 1))
            i = last + 1
            continue
        core = token.strip(AROUND)
        if sum(map(core.count, "0123456789")) >= LEAST_DIGITS:
            at = a + token.index(core)
            places.append((at, at + len(core), core, False, word(i - 1), word(i + 1)))
        i += 1
    return places


def _scan(df: DataFrame, key: str, text: str) -> DataFrame:
    """Per row its ``key``, ``row`` hash, identifier ``spans`` and ``places``."""
    has_digit = re.compile("[0-9]")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, places = [], []
            for value in batch.column(2):
                value = value.as_py()
                found = find_identifiers(value) if "@" in value or has_digit.search(value) else []
                spans.append([{"start": s, "kind": k, "end": e} for s, k, e in found])
                places.append([dict(zip(("start", "end", "instance", "known", "left", "right"), p, strict=True))
                               for p in (_places(value, found) if found or has_digit.search(value) else [])])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1),
                pa.array(spans, pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "kind", "end")]))),
                pa.array(places, pa.list_(pa.struct([
                    ("start", pa.int32()), ("end", pa.int32()), ("instance", pa.string()), ("known", pa.bool_()),
                    ("left", pa.string()), ("right", pa.string())])))], ["key", "row", "spans", "places"])

    rows = df.select(F.col(key).alias("key"), _row(key, text), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, row long, spans array<{SPAN}>, places array<{PLACE}>")


def _row(key: str, text: str) -> Column:
    return F.xxhash64(key, text).alias("row")


def learn_instances(places: DataFrame) -> DataFrame:
    """The ``instance`` values found only by their contexts.

    Each round scores every pattern by the share of known instances in its
    place, then accepts instances whose supported patterns average at least
    0.7. Patterns with fewer than five distinct instances say nothing.
    """
    pattern = F.explode(F.array(F.concat(F.lit("< "), "left"), F.concat(F.lit("> "), "right")))
    edges = cut_lineage(places.select("instance", "known", pattern.alias("pattern")).where("pattern is not null")
                        .groupBy("instance", "pattern").agg(F.max("known").alias("known")))
    seeds = edges
    for _ in range(ROUNDS):
        patterns = cut_lineage(edges.groupBy("pattern").agg(
            F.count("*").alias("n"), F.avg(F.col("known").cast("int")).alias("confidence"))
            .where(F.col("n") >= LEAST_SUPPORT).select("pattern", "confidence"))
        accepted = (edges.where(~F.col("known")).join(patterns, "pattern").groupBy("instance")
                    .agg(F.avg("confidence").alias("score")).where(F.col("score") >= LEAST_CONFIDENCE))
        accepted = cut_lineage(accepted.select("instance", F.lit(True).alias("new")))
        if accepted.isEmpty():
            break
        edges = cut_lineage(edges.join(accepted, "instance", "left").select(
            "instance", "pattern", (F.col("known") | F.coalesce("new", F.lit(False))).alias("known")))
    return (edges.where("known").select("instance").distinct()
            .join(cut_lineage(seeds.where("known").select("instance").distinct()), "instance", "left_anti"))


def find_private_data(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: ``key``, ``row`` (hash of key and text), ``spans`` and ``learnt``.

    Both are arrays of ``(start, kind, end)`` in order; ``kind`` counts
    through e-mail, IP, card, phone and, for learnt ones, 4. A null text has
    none, a null key stays null, repeated rows have the same spans.
    """
    scanned = staged(_scan(df, key, text), "private-data")
    places = scanned.where(F.size("places") > 0).select("row", F.inline("places"))
    learnt = cut_lineage(learn_instances(places))
    extra = (places.where(~F.col("known")).join(learnt, "instance")
             .groupBy("row").agg(F.sort_array(F.collect_set(F.struct(
                 "start", F.lit(len(KINDS)).alias("kind"), "end"))).alias("learnt")))
    extra = staged(extra, "learnt-spans")
    return scanned.select("key", "row", "spans").join(extra, "row", "left").select(
        F.col("key").alias(key), "row", "spans",
        F.coalesce("learnt", F.array().cast(f"array<{SPAN}>")).alias("learnt"))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in (*KINDS, LEARNT)])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _count_of(kind: int) -> Column:
    # A second parameter of the lambda, even one with a default, would get the element's index.
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def private_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identifiers of every document: counts by kind, a digest of those of fixed form, and all spans."""
    found = find_private_data(read_table(spark, base_dir, "documents"))
    counts = [_count_of(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"),
                        _listed(F.sort_array(F.concat("spans", "learnt"))).alias("spans"))


def redacted(docs: DataFrame, key: str = "doc_id", text: str = "text", length: str = "n_chars") -> DataFrame:
    """``docs`` with every identifier replaced by its kind in angle brackets, and ``length`` counted anew.

    Overlapping identifiers are replaced as one. Texts without any are left as they are.
    """
    found = find_private_data(docs, key, text)
    every = found.select("row", F.sort_array(F.concat("spans", "learnt")).alias("_spans")).where(F.size("_spans") > 0)
    marked = docs.withColumn("_row", _row(key, text)).join(
        staged(every.dropDuplicates(["row"]).withColumnRenamed("row", "_row"), "identifiers"), "_row", "left")
    names = F.array(*[F.lit(f"<{k}>") for k in (*KINDS, LEARNT)])

    def cut(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        kept = F.substring(F.col(text), done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.when(fresh, F.concat(done["out"], kept, F.get(names, span["kind"]))).otherwise(done["out"]).alias("out"),
                        F.greatest(done["at"], span["end"]).alias("at"))

    clean = F.aggregate("_spans", F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), cut,
                        lambda done: F.concat(done["out"], F.substring(F.col(text), done["at"] + 1, F.length(text))))
    out = marked.withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(clean))
    if length in docs.columns:
        out = out.withColumn(length, F.when(F.col("_spans").isNull(), F.col(length))
                             .otherwise(F.length(text)).cast(docs.schema[length].dataType))
    return out.select(docs.columns)
