"""Fixed-length token sequences packed by bounded-space online best-fit.

A fixed number of sequences stays open. They are indexed by free space: a
bitset marks which amounts of free space occur, so the tightest sequence that
still takes a piece is found with a shift and a lowest-set-bit test. When a
new sequence is needed and none may open, the fullest one closes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.common import read_table
from roadlens.llm.tokens import WordEncoder, in_slices, kept_in_worker, load_tokenizer_text

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 4096
END_OF_DOCUMENT = b"\x00\x00\x00\x00"


class BestFit:
    """Open sequences by free space; ``place`` returns the sequence and offset of a piece."""

    def __init__(self, capacity: int, open_limit: int, first_id: int = 0):
        self.capacity, self.open_limit, self.next_id = capacity, open_limit, first_id
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.free_sizes = 0  # bit f is set when a sequence with f free tokens is open
        self.n_open = 0

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_sizes &= ~(1 << free)
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        fitting = self.free_sizes >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            sequence, free = self.next_id, self.capacity
            self.next_id += 1
        left = free - length
        if left:
            if self.n_open == self.open_limit:
                self._take((self.free_sizes & -self.free_sizes).bit_length() - 1)
            self.by_free[left].append(sequence)
            self.free_sizes |= 1 << left
            self.n_open += 1
        return sequence, self.capacity - free


def pack_documents(df: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                   capacity: int = SEQUENCE_TOKENS, open_limit: int = OPEN_SEQUENCES) -> DataFrame:
    """The token sequences of all rows of ``df``, one row per piece.

    A document is its token ids and a closing id 0. Documents longer than
    ``capacity`` are cut into full pieces and a rest; others stay whole.
    Returns the ``key``, ``piece`` (from 0), ``start`` (ids of the document
    before the piece), ``length``, ``tokens`` (little-endian unsigned 32-bit
    ids), ``sequence_id`` and ``offset`` of the piece in its sequence, without
    gaps from 0.

    Every task packs its own rows, a batch at a time and the longest pieces
    first, so nothing is shuffled and memory is one batch plus the open
    sequences. A null or empty text is the closing id alone; a null key stays
    null; repeated rows are each packed.
    """
    definition = load_tokenizer_text(tokenizer_file)
    width = 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(WordEncoder, definition)
        fit = BestFit(capacity, open_limit, TaskContext.get().partitionId() << 40)
        for batch in batches:
            keys = batch.column(0)
            for first, texts in in_slices(batch.column(1).to_pylist()):
                rows, pieces, starts, tokens = [], [], [], []
                for i, ids in enumerate(encoder.ids(texts), first):
                    ids += END_OF_DOCUMENT
                    for piece, at in enumerate(range(0, len(ids), width)):
                        rows.append(i)
                        pieces.append(piece)
                        starts.append(at // 4)
                        tokens.append(ids[at:at + width])
                lengths = [len(t) // 4 for t in tokens]
                placed: list = [None] * len(tokens)
                for i in sorted(range(len(tokens)), key=lengths.__getitem__, reverse=True):
                    placed[i] = fit.place(lengths[i])
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(tokens, pa.binary()),
                     pa.array([s for s, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64())],
                    ["key", "piece", "start", "length", "tokens", "sequence_id", "offset"])

    rows = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, piece int, start long, length long, tokens binary, "
                                "sequence_id long, offset long").withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the 2048-token sequences, with a checksum of its ids.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; it defaults to the
    environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = pack_documents(read_table(spark, base_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "sequence_id", "offset")
