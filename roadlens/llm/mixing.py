"""Mixing sources to target weights over a domain / language / source tree.

A token budget flows down the tree by the weights of siblings. What a node
cannot use (its texts, repeated for the allowed epochs, are too few) goes to
its siblings first; only when all of them are full does the parent take less,
and its own siblings share the rest. Each source then gives the first tokens
of a seeded shuffle of its documents, epoch after epoch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.common import read_table, words_of
from roadlens.session import cut_lineage, staged

# A source's shuffled order is summed in 2 ** 12 parts; only the part in which a budget ends is sorted.
PART_BITS = 12
LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class Mixture:
    """Target weights by level, all above 0; values without an entry weigh 1, null is a value of its own.

    ``domains`` maps a source to its domain; other sources form the domain
    ``other``. ``share`` is the budget as a part of all tokens available, and
    a document appears at most ``max_epochs`` times.
    """

    domains: dict[str, str] = field(default_factory=dict)
    domain_weights: dict[str, float] = field(default_factory=dict)
    lang_weights: dict[str, float] = field(default_factory=dict)
    source_weights: dict[str, float] = field(default_factory=dict)
    share: float = 1.0
    max_epochs: int = 2
    seed: int = 17


# Sources 0 to 4 are crawled pages, 5 to 12 edited articles, 13 to 19 forum posts.
DEFAULT_MIXTURE = Mixture(
    domains={f"src{i}": "crawl" if i < 5 else "articles" if i < 13 else "forums" for i in range(20)},
    domain_weights={"crawl": 0.45, "articles": 0.35, "forums": 0.2},
    lang_weights={"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
)


def _weight(value: Column, weights: dict[str, float]) -> Column:
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    return F.coalesce(F.when(value.isNotNull(), F.try_element_at(table, value)), F.lit(1.0))


def _shared_out(nodes: DataFrame, name: str) -> DataFrame:
    """``nodes`` with ``budget``: the parent's budget by ``weight``, none over its ``capacity``.

    Sorted by capacity per weight, the nodes that fill up come first. The
    rest share what those leave, by weight. This is the fixed point of
    handing every surplus to the siblings that still have room.
    """
    group = Window.partitionBy("parent")
    order = group.orderBy(F.col("capacity") / F.col("weight"), name)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    rate = (F.col("parent_budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))) / F.sum("weight").over(onward)
    full = F.col("capacity") <= rate * F.col("weight")
    return (nodes.withColumns({"_rate": rate, "_full": full})
            .withColumn("_level", F.max(F.when(~F.col("_full"), F.col("_rate"))).over(group))
            .withColumn("budget", F.when(F.col("_full"), F.col("capacity").cast("double"))
                        .otherwise(F.col("_level") * F.col("weight")))
            .drop("_rate", "_full", "_level", "parent_budget"))


def leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """``leaves`` (``domain, lang, source, tokens``) with the whole-number token ``budget`` of each."""
    weights = (mixture.domain_weights, mixture.lang_weights, mixture.source_weights)
    usable = leaves.where("tokens > 0").withColumn("capacity", F.col("tokens") * mixture.max_epochs)
    above = usable.groupBy().agg((F.sum("tokens") * mixture.share).alias("parent_budget")).select(
        F.struct(F.lit(0).alias("root")).alias("parent"), "parent_budget")
    path: list[str] = []
    for level, given in zip(LEVELS, weights, strict=True):
        parent = F.struct(F.lit(0).alias("root"), *path)
        nodes = usable.groupBy(parent.alias("parent"), F.col(level)).agg(F.sum("capacity").alias("capacity"))
        shared = _shared_out(nodes.join(above, "parent").withColumn("weight", _weight(F.col(level), given)), level)
        path.append(level)
        above = cut_lineage(shared.select(F.struct("parent.*", level).alias("parent"),
                                          F.col("budget").alias("parent_budget")))
    budgets = above.select("parent.*", F.round("parent_budget").cast("long").alias("budget")).drop("root")
    return (usable.select(F.struct(*LEVELS).alias("leaf"), "tokens")
            .join(budgets.select(F.struct(*LEVELS).alias("leaf"), "budget"), "leaf")
            .select("leaf.*", "tokens", "budget"))


def _domain(source: Column, mixture: Mixture) -> Column:
    if not mixture.domains:
        return F.lit("other")
    table = F.create_map(*[F.lit(x) for pair in mixture.domains.items() for x in pair])
    return F.coalesce(F.when(source.isNotNull(), F.try_element_at(table, source)), F.lit("other"))


def _place(row: Column, whole: Column, seed: int) -> Column:
    """A row's place in its source's order for the epoch after ``whole`` full ones."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), whole, row), 1)


def _cuts(rows: DataFrame, mixture: Mixture) -> DataFrame:
    """Per leaf: ``whole`` epochs, and the ``last`` place used in the epoch that is cut short (-1: none)."""
    sums = cut_lineage(rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")))
    budgets = cut_lineage(leaf_budgets(sums, mixture).select(
        F.struct(*LEVELS).alias("leaf"), F.floor(F.col("budget") / F.col("tokens")).alias("whole"),
        (F.col("budget") % F.col("tokens")).alias("rest")))
    placed = rows.select(F.struct(*LEVELS).alias("leaf"), "row", "tokens").join(budgets, "leaf")
    placed = placed.withColumn("place", _place(F.col("row"), F.col("whole"), mixture.seed)).withColumn(
        "part", F.shiftright("place", 63 - PART_BITS))
    parts = placed.groupBy("leaf", "rest", "part").agg(F.sum("tokens").alias("sum"))
    upto = F.sum("sum").over(Window.partitionBy("leaf").orderBy("part"))
    last_part = cut_lineage(parts.withColumn("before", upto - F.col("sum"))
                            .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("sum") >= F.col("rest")))
                            .select("leaf", "part", "before"))
    running = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("place", "row"))
    last = (placed.join(last_part, ["leaf", "part"])
            .withColumn("start", F.col("before") + running - F.col("tokens"))
            .where(F.col("start") < F.col("rest")).groupBy("leaf").agg(F.max("place").alias("last")))
    return budgets.join(last, "leaf", "left").select(
        F.col("leaf.*"), "whole", F.coalesce("last", F.lit(-1)).alias("last"))


def with_uses(df: DataFrame, mixture: Mixture = DEFAULT_MIXTURE, key: str = "doc_id", text: str = "text",
              lang: str = "lang", source: str = "source") -> DataFrame:
    """``df`` with ``mix``: its ``domain`` and ``uses``, how often the mixture takes it.

    In the epoch that is cut short, a source's rows are taken in a seeded
    order until the budget is reached; the row that crosses it is the last.
    Tokens are counted as words. Rows without words are never used, rows equal
    in key and text are used alike, and null languages and sources are values
    of their own. An existing column named ``mix`` is replaced.
    """
    leaf = {"domain": _domain(F.col(source), mixture), "lang": F.col(lang), "source": F.col(source)}
    row = F.xxhash64(key, text)
    rows = cut_lineage(df.select(*[c.alias(n) for n, c in leaf.items()], row.alias("row"),
                                 F.size(words_of(F.col(text))).cast("long").alias("tokens")))
    cuts = staged(_cuts(rows, mixture).select(F.struct(*LEVELS).alias("_leaf"), "whole", "last"), "mixture")
    cuts = cuts.select("_leaf", F.struct("whole", "last").alias("_cut"))
    extra = _place(row, F.col("_cut.whole"), mixture.seed) <= F.col("_cut.last")
    has_words = F.length(F.trim(F.translate(F.coalesce(F.col(text), F.lit("")), "\t\n\x0b\f\r", "     "))) > 0
    uses = F.when(has_words, F.coalesce(F.col("_cut.whole") + extra.cast("long"), F.lit(0))).otherwise(F.lit(0))
    return (df.withColumn("_leaf", F.struct(*[c.alias(n) for n, c in leaf.items()])).join(cuts, "_leaf", "left")
            .withColumn("mix", F.struct(F.col("_leaf.domain").alias("domain"), uses.cast("int").alias("uses")))
            .drop("_leaf", "_cut"))


def mixture_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each document is used to reach the default mixture of all tokens."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang", "source")
    return with_uses(docs).select("doc_id", "mix.domain", "lang", "source",
                                  F.size(words_of(F.col("text"))).cast("long").alias("n_tokens"), "mix.uses")


def mixed(docs: DataFrame, mixture: Mixture = DEFAULT_MIXTURE) -> DataFrame:
    """``docs`` with every row as often as the mixture uses it."""
    return (with_uses(docs, mixture).withColumn("mix", F.explode(F.array_repeat(F.lit(0), F.col("mix.uses"))))
            .drop("mix"))
