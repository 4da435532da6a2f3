"""Tests that each corpus pipeline stage is reflected in the final tokenised output."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import stored, table, words


def write_corpus(output_dir, source_dir, rows):
    schema = pq.read_schema(f"{source_dir}/documents.parquet").append(
        pa.field("score", pa.string())
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{source_dir}/benchmark.parquet"),
        output_dir / "benchmark.parquet",
    )


@pytest.fixture
def source(data_folder):
    return data_folder / "sf0.001"


def test_pipeline_filters_and_redacts_injected_documents(
    spark, source, tmp_path, vocabulary
):
    rows = stored(source, "documents")
    english_words = [
        w
        for row in rows
        if row["lang"] == "en"
        for w in row["text"].split()
        if w.islower()
    ]
    english_words = [word for word in english_words if word.isalpha()]
    clean_text, pii_prefix, contaminated_prefix = (
        " ".join(random.Random(seed).sample(english_words, 150)) for seed in range(3)
    )
    # The email address is synthetic.
    injected_texts = {
        1000: clean_text,
        1001: f"{clean_text} the",
        1002: f"{contaminated_prefix} {stored(source, 'benchmark')[0]['text']}",
        1003: f"{pii_prefix} someone@mail.example",
        1004: "1234 5678",
        1005: None,
        1006: "",
    }
    injected_rows = [
        {"doc_id": doc_id, "text": text, "score": "mine"}
        for doc_id, text in injected_texts.items()
    ]
    write_corpus(tmp_path, source, [*rows, *injected_rows, injected_rows[0]])

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokens = vocabulary.tokens.to_pylist()
    retained_docs = sorted(
        (
            row.doc_id,
            row.lang,
            b"".join(tokens[token_id] for token_id in row.token_ids).decode(),
            row.n_chars,
        )
        for row in result
        if row.doc_id in injected_texts
    )
    expected = {1000: clean_text, 1003: f"{pii_prefix} [EMAIL]"}
    assert retained_docs == [
        (doc_id, "en", text, len(text)) for doc_id, text in expected.items()
    ]
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in result)
    assert 0.75 * len(rows) < len(result) < len(rows)


def test_stages_preserve_schema_on_empty_input(spark, source):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"
    docs_df = table(spark, f"{schema}, document int, matches int", [])
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, str(source))
        assert result_df.collect() == []
        assert name == "tokens" or result_df.dtypes == docs_df.dtypes


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        ("language", {1: 2, 4: 1, None: 1}),
        ("near_duplicates", {1: 1, 2: 1, 3: 1, 4: 1, None: 1}),
        ("decontamination", {1: 2, 2: 1, 3: 1, 4: 1, None: 1}),
        ("personal_data", {1: 2, 2: 1, 3: 1, 4: 1, None: 1}),
        ("tokens", {1: 2, 2: 1, 3: 1, 4: 1, None: 1}),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, source, stage, expected):
    short_text, long_text = (
        " ".join(words(count, random.Random(count))) for count in (30, 60_000)
    )
    texts = [
        (1, short_text),
        (1, short_text),
        (2, None),
        (3, ""),
        (4, long_text),
        (None, short_text),
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs_df = table(
        spark,
        schema,
        [(doc_id, text, doc_id and "en", None, None) for doc_id, text in texts],
    )
    extra_columns = [
        "score",
        "document",
        "kept",
        "count",
        "matches",
        "spans",
        "decoded",
        "_fields",
        "a.b",
    ]
    docs_df = docs_df.withColumns(dict.fromkeys(extra_columns, lit("mine")))
    rows = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, str(source)).collect()
    assert Counter(row.doc_id for row in rows) == expected
    if stage == "tokens":
        assert all(row.round_trips for row in rows)
    else:
        assert {(row.doc_id, row.text) for row in rows} <= set(texts)
        assert {row[name] for row in rows for name in extra_columns} == {"mine"}
