"""Queries that run each operator over a full table with its default settings.

Each takes a SparkSession and the folder with ``documents.parquet`` and the other corpus tables.
"""

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from marklake.llm import bpe
from marklake.llm.batches import configure_arrow_batch_size, apply_arrow_kernel
from marklake.llm.decontamination import find_contamination
from marklake.llm.language import identify_language, train_language_model
from marklake.llm.main_text import extract_main_text
from marklake.llm.near_duplicates import group_near_duplicates
from marklake.llm.pii import find_personal_data, train_span_model
from marklake.llm.quality import apply_quality_rules
from marklake.llm.toxicity import score_toxicity, train_toxicity_model
from marklake.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from marklake.sources.inputs import repartition_small_scan

RANK_FILE = "byte_bpe_50k.tiktoken"

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, repartitioning if there are too few files to use all cores."""
    return repartition_small_scan(read_table(spark, folder, "documents"), "doc_id")


def load_standard_vocabulary(tokenizer_folder: str | None = None) -> bpe.Vocabulary:
    """Load the 50k byte-level vocabulary from ``tokenizer_folder`` (default ``$TOKENIZER_DIR``)."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return bpe.read_vocabulary(os.path.join(folder, RANK_FILE))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; return its token count and digests of ids and bytes."""

    def hash_token_ids(token_id_lists: pa.Array) -> pa.Array:
        packed = (np.asarray(ids.values, "<u4") for ids in token_id_lists)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()
        )

    configure_arrow_batch_size(spark)
    return bpe.round_trip(
        read_documents(spark, folder), load_standard_vocabulary()
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        apply_arrow_kernel(hash_token_ids, col("token_ids"), "string").alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report benchmark contamination per document, with matched items and minimum edit distance."""
    benchmark = read_table(spark, folder, "benchmark")
    return find_contamination(read_documents(spark, folder), benchmark).select(
        "doc_id",
        "contaminated",
        size("matches").cast("bigint").alias("n_items"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
        array_min("matches.distance").alias("least_distance"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group and mark the first in each group as kept."""
    configure_arrow_batch_size(spark)
    return group_near_duplicates(read_documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(repartition_small_scan(pages, "page_id"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's trust score."""
    verdicts = filter_urls(read_table(spark, folder, "pages"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity: 0 is harmless, 1 is toxic, 2 is toxic and low quality."""
    documents = read_documents(spark, folder)
    is_low_quality = col("quality").eqNullSafe(0).cast("int")
    grade = col("toxic").cast("int") * (1 + is_low_quality)
    grades = read_table(spark, folder, "labels").select("doc_id", grade.alias("grade"))
    scored = score_toxicity(documents, train_toxicity_model(documents, grades))
    return scored.select("doc_id", "expected_severity", "p_toxic", "toxic")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count and hash each document's base PII spans, and list all its spans as kind:start:end."""
    documents = read_table(spark, folder, "documents")
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_spans(kind: str) -> Column:
        matching = F.filter(base_spans, lambda span: span["kind"] == kind)
        return size(matching).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return format_string("%s:%d:%d", span["kind"], span["start"], span["end"])

        return array_join(transform(spans, format_span), ",")

    return find_personal_data(documents, train_span_model(documents)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and rule results, using ``source`` as the host."""
    signal_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_quality_rules(read_table(spark, folder, "documents")).select(
        "doc_id",
        *signal_columns,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    documents = read_documents(spark, folder).withColumn("held_out", fold.eqNullSafe(2))
    model = train_language_model(documents.filter(~col("held_out")))
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
