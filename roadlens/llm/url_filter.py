"""URL verdicts: host and path rules first, a character language model for the rest.

URLs that the rules decide are the examples. Two variable-order Markov models
of characters, one of allowed and one of blocked URLs, score the others by
the difference of their log-likelihoods per character. The threshold is
calibrated on a fifth of the examples that the models have not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.common import read_table
from roadlens.session import cut_lineage, staged

ORDER = 5  # characters of context at most
SMOOTHING = 2.0  # weight of the shorter context's estimate, in counts
ALPHABET = 128  # size of the uniform distribution below the shortest context
HELD_OUT = 5  # one example in so many calibrates the threshold
START = "\x02"


@dataclass(frozen=True)
class Rule:
    """``target`` is a host and the beginning of a path, like ``example.org/en/``."""

    verdict: str
    target: str


DEFAULT_RULES = (
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path up to query or fragment; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), upper, lower)
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def scored_text(url: Column, host: Column) -> Column:
    """What the models read: all after ``://`` with its query and fragment, or the whole text if there is no ``://``."""
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(url), F.lit(""))
    return F.concat(host, F.substring(rest, F.length(host) + 1, F.length(rest)))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """``(verdict, target)`` of the longest rule that fits a host, its subdomains included, and a path."""
    fitting = F.lit(None).cast("struct<verdict:string,target:string>")
    for rule in sorted(rules, key=lambda r: len(r.target)):
        domain, slash, beginning = rule.target.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + beginning)
        fitting = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.target).alias("target"))
                         ).otherwise(fitting)
    return fitting


def _grams(urls: DataFrame, *keep: str) -> DataFrame:
    """One row per character of ``site``: ``gram``, the character after up to five before it."""
    padded = F.concat(F.lit(START * ORDER), "site")
    return (urls.select(*keep, padded.alias("p"), F.explode(F.sequence(F.lit(1), F.length("site"))).alias("i"))
            .select(*keep, F.substring("p", F.col("i"), F.lit(ORDER + 1)).alias("gram")))


def _log_ratios(examples: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(gram, ratio)``: log-probability of each wanted gram's last character, allowed minus blocked.

    The estimate of each context length is the observed share, drawn towards
    the estimate of the next shorter context.
    """
    seen = cut_lineage(_grams(examples, "verdict").groupBy("gram").agg(
        F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block")))
    estimates = wanted.select("gram", F.lit(1 / ALPHABET).alias("allow"), F.lit(1 / ALPHABET).alias("block"))
    for order in range(ORDER + 1):
        whole, context = F.substring("gram", ORDER + 1 - order, order + 1), F.substring("gram", ORDER + 1 - order, order)
        tail = seen.groupBy(whole.alias("tail")).agg(F.sum("allow").alias("a"), F.sum("block").alias("b"))
        base = seen.groupBy(context.alias("base")).agg(F.sum("allow").alias("of_a"), F.sum("block").alias("of_b"))
        met = (estimates.withColumns({"tail": whole, "base": context})
               .join(cut_lineage(tail), "tail", "left").join(cut_lineage(base), "base", "left"))

        def drawn(count: str, total: str, shorter: str) -> Column:
            return ((F.coalesce(F.col(count), F.lit(0)) + SMOOTHING * F.col(shorter))
                    / (F.coalesce(F.col(total), F.lit(0)) + SMOOTHING))

        estimates = met.select("gram", drawn("a", "of_a", "allow").alias("allow"), drawn("b", "of_b", "block").alias("block"))
    return estimates.select("gram", (F.log("allow") - F.log("block")).alias("ratio"))


def judge_urls(df: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, key: str = "page_id",
               url: str = "url") -> DataFrame:
    """One row per row of ``df``: ``key``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``score``.

    ``score`` is null where a rule decides. Null and empty URLs give the
    models nothing to read and are blocked. If the rules allow or block
    nothing, the models cannot differ and every other URL is allowed. Null
    keys stay null; repeated URLs get the same verdict.
    """
    host, path = host_and_path(F.col(url))
    split = df.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"),
                      scored_text(F.col(url), host).alias("site"))
    rows = staged(split.withColumn("r", matching_rule(F.col("host"), F.col("path"), rules)).select(
        "key", "host", "path", F.col("r.target").alias("rule"), F.col("r.verdict").alias("verdict"),
        "site"), "urls")
    held_out = F.pmod(F.xxhash64("site"), F.lit(HELD_OUT)) == 0
    examples = rows.where(F.col("verdict").isNotNull())
    judged = rows.where((F.col("verdict").isNull() | held_out) & (F.col("site") != "")).groupBy("site").agg(
        F.any_value("verdict").alias("verdict"))
    grams = cut_lineage(_grams(judged, "site", "verdict"))
    ratios = cut_lineage(_log_ratios(examples.where(~held_out), grams.select("gram").distinct()))
    scores = cut_lineage(grams.join(ratios, "gram").groupBy("site").agg(
        F.any_value("verdict").alias("verdict"), F.avg("ratio").alias("score")))
    # The threshold lies between the mean scores of both kinds, nearer to the one that varies less.
    means = scores.groupBy().agg(*[f(F.when(F.col("verdict") == v, F.col("score"))).alias(n + v)
                                   for v in ("allow", "block") for f, n in ((F.avg, "m_"), (F.stddev_pop, "s_"))])
    m = means.first()
    threshold = float("-inf")
    if m["m_allow"] is not None and m["m_block"] is not None:
        a, b = m["s_allow"] + 1e-9, m["s_block"] + 1e-9
        threshold = (m["m_allow"] * b + m["m_block"] * a) / (a + b)
    by_model = (F.when(F.col("site") == "", F.lit("block"))
                .when(F.col("score") >= threshold, F.lit("allow")).otherwise(F.lit("block")))
    open_scores = scores.where(F.col("verdict").isNull()).select("site", "score")
    return rows.join(open_scores, "site", "left").select(
        F.col("key").alias(key), "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), "score")


def url_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return judge_urls(read_table(spark, base_dir, "pages"))
