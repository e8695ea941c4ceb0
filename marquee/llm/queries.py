"""Queries that run the corpus operators on a directory of tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.block_search import build_index, quantise_embeddings, search_index
from marquee.llm.containment import find_contamination
from marquee.llm.identifiers import IDENTIFIER_TYPES
from marquee.llm.jaccard import jaccard_join
from marquee.llm.licences import scan_licences
from marquee.llm.pieces import encode_pieces
from marquee.llm.repeats import MIN_WORDS, remove_repeats
from marquee.llm.sanitise import TERM_KIND, find_personal_data
from marquee.llm.token_store import read_token_store, write_token_store
from marquee.llm.toxicity import (
    TOXICITY_THRESHOLD,
    Classifier,
    fit_toxicity,
    score_toxicity,
)
from marquee.sources.scratch import create_scratch_dir

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

# Brute-force DuckDB equivalent of `nearest_embeddings` that compares all pairs.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER by_score)::INT AS rank, vec_id, score
FROM scored
WINDOW by_score AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of `filename` in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def stored_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store and read back each one's location and checksum."""
    store_dir = create_scratch_dir(spark)
    documents = read_table(spark, data_dir, "documents")
    write_token_store(
        documents, store_dir, resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    )
    return read_token_store(spark, store_dir, with_ids=False)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark contamination, returning one row per document and benchmark item found."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(documents, read_table(spark, data_dir, "benchmark"))


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of their decoded text."""
    documents = read_table(spark, data_dir, "documents")
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    return encode_pieces(documents, model_path, packed=True, decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.element_at("ends", -2).cast("long").alias("last_piece_end"),
    )


def _is_held_out() -> Column:
    """Flag the 25% of documents whose labels are used only for evaluation, never for training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train_toxicity_model(documents: DataFrame, data_dir: str) -> Classifier:
    """Train a toxicity classifier on the labels in `data_dir`, excluding the holdout set."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return fit_toxicity(documents, labels.filter(~_is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(documents, train_toxicity_model(documents, data_dir))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def repeat_removal_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on long repeats and a digest of the remaining text.

    Repeated passages are also counted in words, since many have too few bytes to be removed.
    """
    zero = F.lit(0).cast("long")
    n_words = F.aggregate(
        "passages", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_words=MIN_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        n_words.alias("n_repeated_words"),
        F.size("passages").cast("long").alias("n_passages"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the personal data in each document.

    Returns identifier counts by kind, a digest of the identifier spans, and all spans to redact.
    """

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    identifier_spans = F.filter("spans", lambda span: span["kind"] != TERM_KIND)
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(entity_type.name) for entity_type in IDENTIFIER_TYPES),
        F.sha2(format_spans(identifier_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Return the 10 nearest neighbours of each vector whose id is a multiple of `query_every`."""
    vectors = quantise_embeddings(read_table(spark, data_dir, "embeddings"))
    return search_index(
        build_index(vectors), vectors.filter(F.col("vec_id") % query_every == 0)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similarity links."""
    return jaccard_join(read_table(spark, data_dir, "documents")).drop("class_size")


def stated_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence and the names of all licences detected."""
    licences = scan_licences(read_table(spark, data_dir, "documents"))
    return licences.withColumn("licenses", F.array_join("licenses.license", ","))
