"""Log-probabilities of texts by context mixing, next to those of single words.

Texts are spelt with 32 signs: common characters take one, any other byte
takes three. For every sign, several predictors each know how often the signs
that followed the same last 1, 2 or 4 signs took each turn at its five bits.
What they say is added up with weights: a gate sets how much each counts by
the number of predictors that know the context, and within a text the weights
of every bit are corrected after each sign. The counts come from all training
texts.

The counts never travel as a whole. Texts are handled in blocks; each block
asks only for the contexts and words that occur in it, so a task's share
stays small however much the corpus gathers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.common import read_table
from roadlens.llm.tokens import in_slices
from roadlens.session import staged

BLOCK_CHARS = 8_000_000
COMMON = b" abcdefghijklmnopqrstuvwxyz\n,."  # signs 0 to 29
SIGN_BITS = 5
ORDERS = (1, 2, 4)  # signs of context of each predictor
WIDTH = max(ORDERS)
END = b"\xff"  # closes every text; no UTF-8 text holds this byte
END_TOKEN = b""  # closes every text in words; no word is empty
SEGMENT_SIGNS = 4096  # of a text, before the weights start anew
STEPS = 16  # of the stored log-odds, to one
LEAST_ODDS = -9.0  # of what happened, after mixing
UNSEEN = 0.3  # added to both turns at a bit
RATE = 0.02
# The gate: what each predictor counts when only so many of them, none to all, know the context.
GATE = ((0, 0, 0), (1, 0, 0), (0.3, 0.7, 0), (0.1, 0.3, 0.7))


def words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A to Z in lower case."""
    return text.lower().split()


def spelt(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The signs of all texts, each after ``WIDTH`` spaces and with its end, and the number of signs of each text.

    A byte that is not common becomes sign 30, or 31 beyond ASCII, and one
    sign for each half of the byte.
    """
    raw = np.frombuffer(b"".join(chain.from_iterable((b" " * WIDTH, t.lower(), END) for t in texts)), np.uint8)
    first = 30 + (np.arange(256) > 127).astype(np.uint8)
    first[list(COMMON)] = np.arange(len(COMMON))
    signs, takes = first[raw], np.where(first >= 30, 3, 1)[raw]
    at = np.cumsum(takes) - takes
    out = np.empty(int(takes.sum()), np.uint8)
    out[at] = signs
    rare = np.flatnonzero(takes == 3)
    out[at[rare] + 1], out[at[rare] + 2] = raw[rare] >> 4, raw[rare] & 15
    starts = np.cumsum([0, *(len(t) + len(END) + WIDTH for t in texts)])[:-1]
    return out, np.diff(at[starts], append=len(out)) - WIDTH if len(texts) else np.empty(0, np.int64)


class Contexts:
    """The distinct last signs, each with the sign that follows, of some texts.

    ``WIDTH`` + 1 signs make a number below 2^25, so a table with a place for
    each stands in for sorting.
    """

    def __init__(self, texts: list[bytes]) -> None:
        signs, self.sizes = spelt(texts)
        last = signs.astype(np.uint32)
        for back in range(1, WIDTH + 1):
            last[back:] |= signs[:-back].astype(np.uint32) << np.uint32(SIGN_BITS * back)
        starts = np.cumsum(self.sizes + WIDTH) - self.sizes - WIDTH
        inside = np.ones(len(signs), bool)
        inside[(starts[:, None] + np.arange(WIDTH)).ravel()] = False
        last = last[inside]
        there = np.zeros(1 << (SIGN_BITS * (WIDTH + 1)), bool)
        there[last] = True
        self.distinct = np.flatnonzero(there)
        places = np.empty(len(there), np.int32)
        places[self.distinct] = np.arange(len(self.distinct), dtype=np.int32)
        self.at = places[last]

    def grams(self, order: int) -> np.ndarray:
        """For each distinct one the number of its last ``order`` signs with the sign itself in the low bits."""
        size = SIGN_BITS * (order + 1)
        return (order << 32) + (self.distinct & ((1 << size) - 1))

    def counts(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All grams of all orders, and how often each occurs in the chosen texts."""
        seen = np.bincount(self.at[np.repeat(chosen, self.sizes)], minlength=len(self.distinct))
        found = []
        for order in ORDERS:
            grams, where = np.unique(self.grams(order), return_inverse=True)
            found.append((grams, np.bincount(where, seen, len(grams)).astype(np.int64)))
        return tuple(np.concatenate(x) for x in zip(*found))


def bit_odds(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each gram the log-odds of the turns that its sign takes at the bits, packed into a number with a byte each.

    ``grams`` are sorted and whole: a context has all of its signs here. A
    context without counts gives 0 at every bit.
    """
    def below(bits: int) -> np.ndarray:
        node = grams >> (SIGN_BITS - bits)
        starts = np.flatnonzero(np.diff(node, prepend=-1))
        return np.repeat(np.add.reduceat(counts, starts), np.diff(starts, append=len(grams)))

    packed = np.zeros((len(grams), 8), np.int8)
    if len(grams):
        totals = [below(bits) for bits in range(SIGN_BITS + 1)]
        for bit, (total, taken) in enumerate(zip(totals, totals[1:])):
            odds = np.log((taken + UNSEEN) / (total - taken + UNSEEN))
            packed[:, bit] = np.clip(np.rint(odds * STEPS), -127, 127)
    return packed.view(np.int64).ravel()


def gated(odds: np.ndarray) -> np.ndarray:
    """(context, predictor, bit) log-odds weighted by how many predictors know the context."""
    known = odds.any(axis=2).sum(axis=1)
    return odds * (np.array(GATE, np.float32) / STEPS)[known][:, :, None]


def mixed_bits(contexts: Contexts, odds: np.ndarray) -> np.ndarray:
    """Bits that each text takes, by the ``gated`` log-odds of its contexts.

    A segment's weights start at one. After each sign every bit's weights
    move along the gradient of what the bit took.
    """
    ends = np.cumsum(contexts.sizes)
    segments = -(-contexts.sizes // SEGMENT_SIGNS)
    text = np.repeat(np.arange(len(ends)), segments)
    piece = np.arange(len(text)) - np.repeat(np.cumsum(segments) - segments, segments)
    start = (ends - contexts.sizes)[text] + piece * SEGMENT_SIGNS
    size = np.minimum(ends[text] - start, SEGMENT_SIGNS)
    order = np.argsort(-size, kind="stable")  # segments advance side by side, the longest first
    start, size = start[order], size[order]
    turns = odds.reshape(len(odds), -1)  # the bits of one predictor after those of another
    weights = np.ones((len(start), turns.shape[1]), np.float32)
    cost = np.zeros(len(start))
    for step in range(int(size[0]) if len(size) else 0):
        live = int(np.searchsorted(-size, -step, "left"))
        x, w = turns.take(contexts.at[start[:live] + step], axis=0), weights[:live]
        said = w * x
        mixed = reduce(np.add, (said[:, k:k + SIGN_BITS] for k in range(0, turns.shape[1], SIGN_BITS)))
        against = np.exp(-np.maximum(mixed, LEAST_ODDS))
        cost[:live] += np.log(reduce(np.multiply, (1 + against).T))
        miss = RATE * against / (1 + against)
        w += np.concatenate([miss] * len(ORDERS), axis=1) * x
    return np.bincount(text[order], cost, len(ends)) / math.log(2)


def _gathered(rows: DataFrame) -> DataFrame:
    """The texts dealt into blocks, and the words and contexts of every block with their counts in training texts."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, some in in_slices(batch["text"].to_pylist(), BLOCK_CHARS):
                part, texts = batch.slice(start, len(some)), [t.encode() for t in some]
                learnt = ~part["held_out"].to_numpy(zero_copy_only=False)
                tokens = Counter({END_TOKEN: int(learnt.sum())})
                for text, use in zip(texts, learnt):
                    found = words(text)
                    tokens.update(found if use else dict.fromkeys(found, 0))
                grams, seen = Contexts(texts).counts(learnt)
                yield _rows("text", block, id=part["id"], held_out=part["held_out"], text=part["text"])
                yield _rows("word", block, word=pa.array(tokens.keys(), pa.binary()).cast(pa.string()),
                            n=pa.array(tokens.values(), pa.int64()))
                yield _rows("gram", block, gram=pa.array(grams), n=pa.array(seen))
                block += 1

    schema = pa.schema({"block": pa.int64(), "id": pa.int64(), "held_out": pa.bool_(), "text": pa.string(), "word": pa.string(),
                        "gram": pa.int64(), "n": pa.int64(), "kind": pa.string()})

    def _rows(kind: str, block: int, **columns: pa.Array) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        given = columns | {"block": pa.repeat(pa.scalar(block), size), "kind": pa.repeat(pa.scalar(kind), size)}
        return pa.RecordBatch.from_arrays([given[f.name].cast(f.type) if f.name in given else pa.nulls(size, f.type)
                                           for f in schema], schema=schema)

    return rows.mapInArrow(gather, "block long, id long, held_out boolean, text string, word string, gram long, n long, kind string")


def _odds_of(grams: DataFrame) -> DataFrame:
    """``(gram, odds)`` from the corpus counts, context by context."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), np.int64)
        for batch in chain(batches, [None]):
            if batch is None:
                ready = held
            else:
                held = np.concatenate([held, np.stack([batch[0].to_numpy(), batch[1].to_numpy()])], axis=1)
                # The last context can go on in the next batch.
                cut = np.searchsorted(held[0] >> SIGN_BITS, held[0, -1] >> SIGN_BITS) if held.size else 0
                ready, held = held[:, :cut], held[:, cut:]
            yield pa.RecordBatch.from_arrays([pa.array(ready[0]), pa.array(bit_odds(*ready))], ["gram", "odds"])

    totals = grams.groupBy("gram").agg(F.sum("n").alias("n"))
    by_context = totals.repartition(F.shiftright("gram", SIGN_BITS)).sortWithinPartitions("gram")
    return by_context.mapInArrow(run, "gram long, odds long")


def text_scores(df: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: how likely its text is, by single words and by context mixing.

    ``(key, held_out, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte)``. Both models learn from the rows where ``held_out`` is
    false (or null) and read A to Z in lower case. ``base_score`` sums
    log10((c + 1) / (N + V + 1)) over the words and one end; ``score`` is the
    log10 probability that the mixing model gives to the text and its end.

    A null text counts as empty: only its end is scored. Null keys are kept,
    repeated rows are each learnt from and each scored, long texts count
    whole. Keys must be whole numbers. An empty table gives no rows.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                     F.coalesce(F.col(text), F.lit("")).alias("text"))
    gathered = staged(_gathered(rows), "text-blocks")
    part = {kind: gathered.where(F.col("kind") == kind) for kind in ("text", "word", "gram")}
    totals = staged(part["word"].groupBy("word").agg(F.sum("n").alias("count")), "word-counts")
    trained, vocabulary = totals.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.when(F.col("count") > 0, 1))).first()

    counts = part["word"].select("block", "word").join(totals, "word").select(
        "block", "word", "count", F.lit(None).cast("long").alias("gram"), F.lit(None).cast("long").alias("odds"))
    odds = part["gram"].select("block", "gram").join(_odds_of(part["gram"]), "gram").select(
        "block", F.lit(None).cast("string").alias("word"), F.lit(None).cast("long").alias("count"), "gram", "odds")

    def score(texts: pa.Table, asked: pa.Table) -> pa.Table:
        whole = [t.encode() for t in texts["text"].to_pylist()]
        named = asked.filter(pc.is_valid(asked["word"]))
        count = dict(zip((w.encode() for w in named["word"].to_pylist()), named["count"].to_pylist(), strict=True))
        price = {w: math.log10((c + 1) / (trained + vocabulary + 1)) for w, c in count.items()}
        learnt = {w for w, c in count.items() if c > 0}
        tokens = [[*words(t), END_TOKEN] for t in whole]

        grams = asked.filter(pc.is_valid(asked["gram"]))
        known_grams, turns = grams["gram"].to_numpy(), grams["odds"].to_numpy()
        order = np.argsort(known_grams)
        known_grams, turns = known_grams[order], turns[order]
        contexts = Contexts(whole)
        table = np.stack([turns[np.searchsorted(known_grams, contexts.grams(o))].view(np.int8).reshape(-1, 8)
                          [:, :SIGN_BITS] for o in ORDERS], axis=1)
        bits = mixed_bits(contexts, gated(table))
        return pa.table({
            "id": texts["id"], "held_out": texts["held_out"],
            "n_tokens": pa.array(map(len, tokens), pa.int64()),
            "n_known": pa.array((sum(map(learnt.__contains__, t)) for t in tokens), pa.int64()),
            "train_tokens": pa.array([trained] * len(whole), pa.int64()),
            "base_score": pa.array(math.fsum(map(price.__getitem__, t)) for t in tokens),
            "score": pa.array(-bits * math.log10(2)), "bits_per_byte": pa.array(bits / [len(t) + len(END) for t in whole])})

    schema = ("id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
              "score double, bits_per_byte double")
    scored = (part["text"].select(F.col("block").alias("own_block"), "id", "held_out", "text").groupBy("own_block")
              .cogroup(counts.unionByName(odds).groupBy("block")).applyInArrow(score, schema))
    return scored.withColumnRenamed("id", key)


def text_score_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents scored by what six sevenths of them, chosen by checksum of their id, teach."""
    bucket = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7
    return text_scores(read_table(spark, base_dir, "documents"), bucket == 2)
