"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, sanitise and tokenise.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
`documents`, `labels` and `benchmark` tables. All stages but the last preserve the input columns.
See each stage's underlying operator for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.containment import decontaminate
from marquee.llm.expressions import text_or_empty
from marquee.llm.jaccard import drop_near_duplicates
from marquee.llm.pieces import encode_pieces
from marquee.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    read_table,
    resolve_tokenizer_path,
    train_toxicity_model,
)
from marquee.llm.sanitise import sanitise
from marquee.llm.toxicity import drop_toxic
from marquee.sources.scratch import checkpointed


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop documents it predicts as toxic."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def sanitise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact identifiers and words that reveal them, adjusting `n_chars` by the length change."""
    if "n_chars" not in docs.columns:
        return sanitise(docs)
    n_chars = F.col("n_chars")
    text_length = F.length(text_or_empty())
    sanitised_df = sanitise(docs.withColumn("n_chars", n_chars - text_length))
    return sanitised_df.withColumn("n_chars", n_chars + text_length)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids, with the byte span of each token."""
    return encode_pieces(docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", sanitise_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir))
    return docs
