"""Tokens per document, without ever holding a document's token ids.

Within each task the pieces of a distinct pre-token are counted once; a
document's pre-token frequencies are joined to those counts and summed.
The join stays inside the task because frequency rows outnumber documents
several hundred times: shuffling them would move more bytes than the texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.common import read_table
from roadlens.llm.tokens import PreTokenCounter, in_slices, kept_in_worker, load_tokenizer_text

TOKEN_LIMIT = 512


def count_tokens(df: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: its ``key``, ``n_bytes`` of UTF-8 and ``n_tokens``.

    ``tokenizer_file`` defines a byte-level BPE tokenizer. Its special strings
    inside a text count as it treats them by default; nothing is added at the
    ends. A null text counts as empty, a null key stays null, repeated rows
    are each counted.
    """
    definition = load_tokenizer_text(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = kept_in_worker(PreTokenCounter, definition)
        for batch in batches:
            counts: list[int] = []
            for _, texts in in_slices(batch.column(2).to_pylist()):
                counts += counter.counts(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["key", "n_bytes", "n_tokens"])

    whole = F.coalesce(F.col(text), F.lit(""))
    rows = df.select(F.col(key).alias("key"), F.octet_length(whole).cast("long").alias("n_bytes"), whole.alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)


def token_count_report(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; it defaults to the
    environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counted = count_tokens(read_table(spark, base_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
