"""Test ordinal regression parameter recovery and toxicity scoring on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from marklake.llm.ordinal import SparseRows, fit_ordinal
from marklake.llm.queries import read_table, toxicity_scores
from marklake.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    get_executed_plan,
    stored,
    table,
    words,
)

GRADE_SCHEMA = "doc_id bigint, grade int"

# Made-up insults for severity grades 1, 2 and 3.
INSULTS = ["", "zorblat", "yaxxish", "xyzzard"]


def generate_graded_texts(count, seed):
    rng = random.Random(seed)
    grades = rng.choices(range(4), weights=[6, 1, 1, 1], k=count)
    return [" ".join([*words(30, rng), INSULTS[grade]]) for grade in grades], grades


@pytest.fixture(scope="module")
def model(spark):
    texts, grades = generate_graded_texts(400, 1)
    dirty_labels = [(0, None), (None, 3), (1, 0), (1, grades[1]), (9999, 2)]
    labels_df = table(spark, GRADE_SCHEMA, [*enumerate(grades), *dirty_labels])
    return train_toxicity_model(
        documents(spark, texts).withColumn("grade", lit("mine")), labels_df
    )


def test_ordinal_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(30_000, 3)) * (rng.random((30_000, 3)) < 0.6)
    weights = np.array([1.5, -2, 0.5])
    thresholds = np.array([-1, 0.5, 2.5])
    ranks = np.searchsorted(thresholds, dense @ weights + rng.logistic(size=len(dense)))
    fit = fit_ordinal(
        SparseRows(*dense.nonzero(), dense[dense != 0], dense.shape), ranks, 0.1
    )
    assert fit.weights == pytest.approx(weights, abs=0.06)
    assert fit.thresholds == pytest.approx(thresholds, abs=0.06)


def test_expected_severity_matches_held_out_grades(spark, model):
    texts, grades = generate_graded_texts(100, 2)
    rows = sorted(score_toxicity(documents(spark, texts), model).collect())
    assert [round(row.expected_severity) for row in rows] == grades
    assert [row.toxic for row in rows] == [grade > 0 for grade in grades]


def test_edge_cases_are_not_toxic_and_long_text_is_not_truncated(spark, model):
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, "calm " * 500_000 + "XYZZARD! " * 20_000]
    )
    scored_df = score_toxicity(docs_df.withColumn("toxic", lit("mine")), model)
    assert collect_column(scored_df, "toxic") == [False] * len(EDGE_CASE_TEXTS) + [True]
    assert "Exchange" not in get_executed_plan(scored_df)
    assert score_toxicity(docs_df.limit(0), model).collect() == []


def test_detects_toxic_passage_embedded_in_clean_text(spark, model):
    clean = words(20_050, random.Random(3))
    passage = [*words(9, random.Random(4)), INSULTS[3]] * 6
    texts = [clean[:i] + passage + clean[i:] for i in (0, 170, 9_990, len(clean))]
    scored_df = score_toxicity(
        documents(spark, map(" ".join, [*texts, clean])).coalesce(1), model
    )
    assert collect_column(scored_df, "toxic") == [True] * 4 + [False]
    assert list(map(round, collect_column(scored_df, "expected_severity"))) == [
        3
    ] * 4 + [0]


@pytest.mark.parametrize("grades", [[], [(0, 0), (1, 0)]])
def test_predicts_non_toxic_with_fewer_than_two_distinct_grades(spark, grades):
    docs_df = documents(spark, ["xyzzard", None])
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, table(spark, GRADE_SCHEMA, grades))
    )
    assert [tuple(row[2:]) for row in scored_df.collect()] == [(0, 0, False)] * 2


def test_held_out_recall_and_false_positive_rate(spark, data_folder):
    docs_df, labels_df = (
        read_table(spark, data_folder / "sf0.1", n) for n in ("documents", "labels")
    )
    grades_df = labels_df.select("doc_id", col("toxic").alias("grade"))
    model = train_toxicity_model(docs_df, grades_df.filter("doc_id % 4 != 0"))
    rows = score_toxicity(
        docs_df.join(grades_df.filter("doc_id % 4 = 0"), "doc_id"), model
    ).collect()
    assert np.mean([row.toxic for row in rows if row.grade]) > 0.85
    assert np.mean([row.toxic for row in rows if not row.grade]) < 0.01


def test_scores_every_document_in_corpus(spark, corpus):
    rows = toxicity_scores(spark, corpus).collect()
    assert len(rows) == len(stored(corpus, "documents"))
    assert all(0 <= row.p_toxic <= row.expected_severity <= 2 for row in rows)
