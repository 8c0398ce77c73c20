"""Clean a corpus of documents and pack it into training sequences.

Toxic documents go, then all but one of each group of near-duplicates; passages
that still repeat are cut out, secrets are masked, and what is left is packed.
Each stage takes (spark, docs, data_dir) and gets what the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import near_copies, packing, repeats, secret_scan, toxicity
from eventide.session import materialize


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents with their places in sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE))


STAGES = [
    ("toxicity", toxicity.without_toxic),
    ("near_duplicates", near_copies.without_near_duplicates),
    ("repeated_passages", repeats.without_repeats),
    ("secrets", secret_scan.redacted),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
