"""How far the sources of a language differ in their words, on whole-number shares.

Equal texts of a language are joined into one row that knows how often each
source has it, so a text is split into terms once, however often it was
copied. Sources are then compared only on the terms that they have: what the
other terms add depends on nothing but how many of them there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.common import read_table
from roadlens.llm.tokens import in_slices
from roadlens.session import staged

# Terms are runs of letters A to Z, in lower case, and of everything beyond ASCII; the rest of ASCII separates them.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
SHARES = 1_000_000_000  # shares are billionths
CHARS_AT_ONCE = 6_000_000


def _slice_counts(texts: list[str], langs: pa.Array, copies: pa.Array) -> pa.RecordBatch:
    """Term counts by language and source over some distinct texts, each with its sources and numbers of rows."""
    split = [text.encode().translate(LETTERS).split() for text in texts]
    terms = pa.array([term for words in split for term in words], pa.binary()).dictionary_encode()
    size = max(len(terms.dictionary), 1)
    text_of = np.repeat(np.arange(len(texts)), [len(words) for words in split])
    found, n = np.unique(text_of * size + terms.indices.to_numpy(), return_counts=True)
    text, term = np.divmod(found, size)

    each = copies.flatten()
    held = pc.list_value_length(copies).to_numpy()
    sources = each.field("source").dictionary_encode()
    lang_of = pc.take(langs, pa.array(np.repeat(np.arange(len(texts)), held))).dictionary_encode()
    group = lang_of.indices.to_numpy() * len(sources.dictionary) + sources.indices.to_numpy()
    # Every term of a text once for each of the text's sources.
    again = held[text]
    row = np.repeat(np.arange(len(text)), again)
    copy = np.repeat((np.cumsum(held) - held)[text] - (np.cumsum(again) - again), again) + np.arange(len(row))
    times = each.field("count").to_numpy()[copy]
    key = group[copy] * size + term[row]
    order = np.argsort(key, kind="stable")
    key, starts = np.unique(key[order], return_index=True)
    sums = [np.add.reduceat(x[order], starts) if len(x) else x for x in (n[row] * times, times)]
    group, term = np.divmod(key, size)
    lang, source = np.divmod(group, max(len(sources.dictionary), 1))
    return pa.RecordBatch.from_arrays(
        [lang_of.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)),
         terms.dictionary.take(pa.array(term)).cast(pa.string()), *[pa.array(x, pa.int64()) for x in sums]],
        ["lang", "source", "term", "n", "documents"])


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, documents)``: occurrences of a term and documents with it.

    A text that many rows share counts with its number of rows. Rows of one
    term can be several, as tasks hand on what some texts gave.
    """
    copies = docs.groupBy("lang", "text", "source").count()
    texts = copies.groupBy("lang", "text").agg(F.collect_list(F.struct("source", "count")).alias("copies"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, some in in_slices(batch["text"].to_pylist(), CHARS_AT_ONCE):
                part = batch.slice(start, len(some))
                yield _slice_counts(some, part["lang"], part["copies"])

    return texts.mapInArrow(count, "lang string, source string, term string, n long, documents long")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SHARES * (count + 1) / (total + terms)); exact, as decimals of 38 digits don't overflow here."""
    above = (F.lit(SHARES).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)")).cast("decimal(38,0)")
    return F.call_function("div", above, F.greatest(total + terms, F.lit(1)).cast("decimal(38,0)")) + 1


def _gap(p: str, q: str) -> Column:
    """floor((p - q)^2 / q)."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _pair_values(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)`` for all ordered pairs of a language's sources.

    Were no term known to either source, the sum over all terms would be
    their number times one gap. Terms of only one side correct it by their
    share alone, so they are counted per share; terms of both sides are
    met in the rows that list a term's sources, equal rows together.
    """
    one = groups.select("lang", F.col("source").alias("a"), F.col("rest").alias("a0"), "terms")
    other = groups.select("lang", F.col("source").alias("b"), F.col("rest").alias("b0"))
    pairs = one.join(other, "lang").where("a != b")
    whole = F.col("terms").cast("decimal(38,0)")
    base = pairs.select("lang", "a", "b", (whole * _gap("a0", "b0")).cast("decimal(38,0)").alias("value"))

    shares = shared.select("lang", F.inline("sources")).groupBy("lang", "source", "p").count()
    mine = pairs.join(shares.withColumnRenamed("source", "a"), ["lang", "a"]).select(
        "lang", "a", "b", ((_gap("p", "b0") - _gap("a0", "b0")).cast("decimal(20,0)") * F.col("count")).alias("value"))
    theirs = pairs.join(shares.withColumnRenamed("source", "b"), ["lang", "b"]).select(
        "lang", "a", "b", ((_gap("a0", "p") - _gap("a0", "b0")).cast("decimal(20,0)") * F.col("count")).alias("value"))

    rows = shared.where(F.size("sources") > 1).groupBy("lang", "sources").count()
    met = (rows.select("lang", "count", "sources", F.explode("sources").alias("x"))
           .select("lang", "count", "x", F.explode("sources").alias("y")).where("x.source != y.source")
           .select("lang", F.col("x.source").alias("a"), F.col("y.source").alias("b"), "count",
                   F.col("x.p").alias("p"), F.col("y.p").alias("q"), F.col("x.rest").alias("a0"), F.col("y.rest").alias("b0"))
           .select("lang", "a", "b", ((_gap("p", "q") - _gap("p", "b0") - _gap("a0", "q") + _gap("a0", "b0"))
                                      .cast("decimal(20,0)") * F.col("count")).alias("value")))
    parts = [p.withColumn("value", F.col("value").cast("decimal(38,0)")) for p in (base, mine, theirs, met)]
    every = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return every.groupBy("lang", F.col("a").alias("source"), F.col("b").alias("item")).agg(F.sum("value").alias("value"))


def source_divergence(df: DataFrame, text: str = "text", language: str = "lang", source: str = "source",
                      least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how a source differs from the others of its language.

    Terms that at least ``least_documents`` documents of a language have are
    kept. Each source, and the language as a whole, gives every kept term a
    share in billionths, smoothed by one occurrence. Part ``pair`` sums
    floor((p - q)^2 / q) over the terms for each other source; part ``term``
    lists the ``top_terms`` terms by which a source exceeds its language.

    Null texts, languages and sources count as empty ones; repeated rows all
    count. A source without kept terms still has its pairs, which are 0 where
    the language keeps no term. An empty table gives no rows.
    """
    def filled(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(""))

    docs = df.select(filled(language).alias("lang"), filled(source).alias("source"), filled(text).alias("text"))
    found = term_counts(docs).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("d"))
    by_term = (found.groupBy("lang", "term")
               .agg(F.sum("d").alias("d"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("s"))
               .where(F.col("d") >= least_documents))
    kept = staged(by_term.select("lang", "term", "total", "s"), "terms")

    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_total"))
    each = kept.select("lang", "term", "total", F.inline("s"))
    totals = each.groupBy("lang", "source").agg(F.sum("n").alias("source_total"))
    groups = staged(
        docs.select("lang", "source").distinct().join(languages, "lang", "left").join(totals, ["lang", "source"], "left")
        .fillna(0, ["terms", "lang_total", "source_total"])
        .withColumn("rest", _share(F.lit(0).cast("long"), F.col("source_total"), F.col("terms"))), "sources")

    known = groups.groupBy("lang").agg(
        F.map_from_entries(F.collect_list(F.struct("source", F.struct("source_total", "rest")))).alias("known"),
        F.max("terms").alias("terms"), F.max("lang_total").alias("lang_total"))
    shared = staged(kept.join(known, "lang").select(
        "lang", "term", _share(F.col("total"), F.col("lang_total"), F.col("terms")).alias("q"),
        F.sort_array(F.transform("s", lambda x: F.struct(
            x["source"].alias("source"), _share(x["n"], F.col("known")[x["source"]]["source_total"], F.col("terms")).alias("p"),
            F.col("known")[x["source"]]["rest"].alias("rest")))).alias("sources")), "shares")

    pairs = _pair_values(shared, groups).select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.col("value").cast("long").alias("value"))
    terms = shared.select("lang", "term", "q", F.inline("sources")).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap("p", "q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, terms)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))


def source_divergence_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sources of all documents compared within their language."""
    return source_divergence(read_table(spark, base_dir, "documents"))
