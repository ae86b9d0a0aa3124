"""Prepares a corpus for language-model training, from raw documents to packed token sequences.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame; all but
the last return the columns of ``docs``. Stages are written as Parquet and
read back, so each starts from a table and a failed run can go on from the
last one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadlens.llm.common import read_table
from roadlens.llm.mixing import mixed
from roadlens.llm.near_dedup import drop_near_duplicates
from roadlens.llm.packing import pack_documents
from roadlens.llm.private_data import redacted
from roadlens.llm.quality_rules import drop_low_quality
from roadlens.session import staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return drop_low_quality(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def redact_private_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redacted(docs)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources asks for."""
    return mixed(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token sequences of fixed length, a row per piece, with the piece's ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("private data", redact_private_data),
    ("source mixing", mix_to_target_weights),
    ("sequence packing", pack_into_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents`` below ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
