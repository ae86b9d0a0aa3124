"""Quality rules: a threshold table compiled into one projection of built-in functions.

Every rule bounds one metric of a text. The metrics are plain column
expressions, so the whole check is a single pass over the documents without
a shuffle and without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.common import SEPARATORS, let, read_table, words_of

WINDOW = 5
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "a and are as be by for from in is it of on that the this to was with "
    "das dem den der des die ein eine ist nicht und von zu auf mit "
    "dans de des du en est et la le les par pour que un une "
    "con del el es las los no por se su y"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes if ``low <= metric <= high``; a missing bound does not apply."""

    metric: str
    low: float | None = None
    high: float | None = None


# Metrics are defined in ``text_metrics``. Ratios are per word or per line; the
# stop-word ratio counts one word more, so that chance does not fail short texts.
DEFAULT_RULES = (
    Rule("n_words", low=10),
    Rule("mean_word_chars", low=2, high=16),
    Rule("symbol_ratio", high=0.2),
    Rule("stop_word_ratio", low=0.02),
    Rule("dup_line_ratio", high=0.5),
    Rule("repeat_word_ratio", high=0.2),
)


def _repeated_words(words: Column) -> Column:
    """Words inside a window of five words whose content occurs at least twice in the text."""

    def covered(places: Column) -> Column:
        # Windows start at the sorted ``places``; each adds the words up to the next start, five at most.
        gaps = F.transform(places, lambda p, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeated_places(windows: Column) -> Column:
        keyed = F.sort_array(F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        return let(keyed, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: (F.get(s, i - 1)["h"].eqNullSafe(x["h"])) | (F.get(s, i + 1)["h"].eqNullSafe(x["h"]))),
            lambda x: x["k"])))

    hashes = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)]))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
               .otherwise(let(repeated_places(h), covered)))


def text_metrics(text: Column) -> Column:
    """A struct of every metric that rules can bound.

    Null counts as the empty text. A text without words counts as
    one word in ratios.
    """
    text = F.coalesce(text, F.lit(""))

    def measure(t: Column) -> Column:
        chars = F.length(F.translate(t, SEPARATORS, ""))
        symbols = F.length(t) - F.length(F.translate(t, SYMBOLS, ""))
        lines = F.filter(F.split(t, "\n", -1), lambda line: F.length(F.translate(line, SEPARATORS, "")) > 0)
        dup_lines = let(lines, lambda x: F.struct(
            F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
        counted = let(words_of(t), lambda w: F.struct(
            F.size(w).alias("n"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).alias("stops"),
            _repeated_words(w).alias("repeats")))
        return let(F.struct(chars.alias("chars"), symbols.alias("symbols"),
                            dup_lines.alias("lines"), counted.alias("words")), ratios)

    def ratios(m: Column) -> Column:
        n = F.greatest(m["words"]["n"], F.lit(1))
        return F.struct(
            m["words"]["n"].cast("long").alias("n_words"),
            m["chars"].cast("long").alias("word_chars"),
            m["symbols"].cast("long").alias("n_symbols"),
            m["lines"]["dup"].cast("long").alias("n_dup_lines"),
            m["words"]["repeats"].cast("long").alias("n_repeat_words"),
            (m["chars"] / n).alias("mean_word_chars"),
            (m["symbols"] / n).alias("symbol_ratio"),
            ((m["words"]["stops"] + 1) / (n + 1)).alias("stop_word_ratio"),
            (m["lines"]["dup"] / F.greatest(m["lines"]["all"], F.lit(1))).alias("dup_line_ratio"),
            (m["words"]["repeats"] / n).alias("repeat_word_ratio"))

    return let(text, measure)


def has_stop_words(df: DataFrame, lang: str = "lang") -> Column:
    """Whether the stop words cover a row's language, given as a code such as ``en`` or ``en-GB``.

    They do not where the language is null; without a column ``lang`` they are taken to.
    """
    if lang not in df.columns:
        return F.lit(True)
    code = F.split(F.lower(F.col(lang)), "[-_]")[0]
    return F.coalesce(code.isin(*STOP_WORD_LANGUAGES), F.lit(False))


def passes(metrics: Column, stop_words: Column, rules: tuple[Rule, ...] = DEFAULT_RULES) -> Column:
    """The rule table as one boolean expression over ``text_metrics``.

    Where ``stop_words`` is false, every text passes the rules on stop words.
    """
    verdict = F.lit(True)
    for rule in rules:
        exempt = ~stop_words if rule.metric == "stop_word_ratio" else F.lit(False)
        if rule.low is not None:
            verdict = verdict & (exempt | (metrics[rule.metric] >= rule.low))
        if rule.high is not None:
            verdict = verdict & (exempt | (metrics[rule.metric] <= rule.high))
    return verdict


def with_quality(df: DataFrame, text: str = "text", into: str = "quality",
                 rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """``df`` with a struct column ``into``: every metric, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ten words or with more than a
    fifth of their words in repeated windows, whatever the rule table says.
    Null and empty texts fail. An existing column named ``into`` is replaced.
    """
    judged = let(text_metrics(F.col(text)), lambda m: F.struct(
        m.alias("metrics"),
        ((m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])).alias("base_failed"),
        passes(m, has_stop_words(df), rules).alias("passed")))
    return df.withColumn(into, judged)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics and verdict for every document, one row each."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    q = F.col("quality")
    return with_quality(docs).select(
        "doc_id",
        *[q["metrics"][m].alias(m) for m in
          ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        q["base_failed"].alias("base_failed"),
        (~q["base_failed"] & q["passed"]).alias("kept"),
        *[q["metrics"][m].alias(m) for m in
          ("mean_word_chars", "symbol_ratio", "stop_word_ratio", "dup_line_ratio", "repeat_word_ratio")])


def drop_low_quality(docs: DataFrame, text: str = "text",
                     rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """The documents that pass, with their own columns."""
    verdict = let(text_metrics(F.col(text)), lambda m:
                  (m["n_words"] >= 10) & (100 * m["n_repeat_words"] <= 20 * m["n_words"]) & passes(m, has_stop_words(docs), rules))
    return docs.where(verdict)
