"""Corpus pipeline: language filtering, deduplication, decontamination, redaction and tokenization.

Each stage takes a session, the previous stage's output and the corpus table directory. All but the
last preserve the input columns, including extra columns of any name. Every stage processes the full
text, returns an empty result for empty input, and accepts a null ``doc_id``, ``source`` or
``n_chars``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, struct

from marklake.llm import bpe
from marklake.llm.batches import configure_arrow_batch_size
from marklake.llm.columns import null_to_empty
from marklake.llm.decontamination import find_contamination
from marklake.llm.language import identify_language, train_language_model
from marklake.llm.near_duplicates import drop_near_duplicates
from marklake.llm.pii import redact_personal_data, train_span_model
from marklake.llm.queries import read_documents, read_table, load_standard_vocabulary
from marklake.sources.scratch import new_workspace_path

# Set below 0.5 so that bilingual documents are kept.
MIN_LANGUAGE_SCORE = 0.45


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low language score, and fill in null ``lang`` values.

    The model is trained on documents that have a ``lang``; without any, no language is identified.
    Null and empty texts are dropped, duplicate rows are kept or dropped together, and ties resolve
    to the first language.
    """
    configure_arrow_batch_size(spark)
    nested_df = docs.select("text", struct("*").alias("document"))
    scored_df = identify_language(nested_df, train_language_model(docs))
    labelled_doc = col("document").withField(
        "lang", coalesce("document.lang", "lang_pred")
    )
    filtered_df = scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE)
    return filtered_df.select(labelled_doc.alias("document")).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Rows with null or empty text, or a null id, never match and are kept. Rows with the same id and
    text are reduced to one.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept, and nothing is dropped if the table is empty. Duplicate rows are
    kept or dropped together.
    """
    configure_arrow_batch_size(spark)
    nested_df = docs.select("text", struct("*").alias("document"))
    flagged_df = find_contamination(nested_df, read_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter(~col("contaminated")).select("document.*")


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``.

    All rows are kept, including duplicates. A null text stays null and keeps its ``n_chars``.
    """
    redacted_df = redact_personal_data(docs, train_span_model(docs))
    return redacted_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with ``token_ids``; ``round_trips`` flags whether they decode back to it.

    All rows are kept, including duplicates, but extra columns are dropped. Null and empty texts
    produce no ids.
    """
    configure_arrow_batch_size(spark)
    return bpe.round_trip(docs, load_standard_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == null_to_empty("text").cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared scratch directory."""
    workspace = new_workspace_path(spark)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{workspace}/{name}")
        docs = spark.read.parquet(f"{workspace}/{name}")
    return docs
