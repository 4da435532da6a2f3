"""Tests for GRU gradients (against finite differences) and held-out language identification."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from marklake.llm import gru
from marklake.llm.language import identify_language, train_language_model
from marklake.llm.queries import language_predictions
from tests.llm.corpora import (
    collect_column,
    documents,
    get_executed_plan,
    stored,
    table,
)

LABELLED_SCHEMA = "text string, lang string"

# Synthetic languages. The first two share the same letters and differ only in letter order.
SYLLABLES = {"up": ["abc", "de"], "down": ["cba", "ed"], "ru": ["да", "нет"]}


def generate_text(language, num_syllables, seed=0):
    return " ".join(random.Random(seed).choices(SYLLABLES[language], k=num_syllables))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(language, 60, seed), language)
        for language in SYLLABLES
        for seed in range(10)
    ]
    return table(
        spark,
        LABELLED_SCHEMA,
        [*rows, rows[0], (None, "xx"), ("123", "yy"), ("abc", None)],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, steps=80)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(param.astype(float) for param in gru.init_network(3, 4, rng))
    )
    symbols = rng.integers(4, size=(6, 5))
    labels = rng.integers(3, size=5)
    symbols[4:, :2] = gru.PADDING
    _, gradient = gru.loss_and_gradient(network, symbols, labels)
    for name, param_grad in gradient._asdict().items():
        perturbation = rng.normal(size=param_grad.shape) * 1e-6
        perturbed_networks = (
            network._replace(**{name: getattr(network, name) + sign * perturbation})
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            gru.loss_and_gradient(net, symbols, labels)[0] for net in perturbed_networks
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (param_grad * perturbation).sum(), rel=1e-4
        )


def test_predictions_ignore_padding_but_depend_on_later_bytes():
    network = gru.init_network(3, 4, np.random.default_rng(0))
    base_probs, padded_probs, extended_probs = (
        gru.predict_position_probabilities(
            network, np.array([1, 2, 3, *suffix])[:, None]
        )[:3]
        for suffix in ([], [gru.PADDING] * 4, [9])
    )
    assert np.allclose(base_probs, padded_probs) and not np.allclose(
        base_probs, extended_probs
    )


def test_predictions_are_pooled_over_full_text(spark, model):
    mixed_language_text = (
        generate_text("up", 40_000) + " " + generate_text("down", 120_000)
    )
    texts = [
        generate_text("up", 9, 77).upper(),
        generate_text("down", 9, 78),
        generate_text("ru", 4, 79),
        mixed_language_text,
    ]
    rows = sorted(identify_language(documents(spark, texts), model).collect())
    assert model.languages == ["down", "ru", "up"]
    assert [row.lang_pred for row in rows] == ["up", "down", "ru", "down"]
    assert rows[3].score == pytest.approx(0.75, abs=0.03)


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = documents(spark, [None, "", " \n", "12 34", "😀!", "x"]).withColumn(
        "score", lit("?")
    )
    predictions_df = identify_language(docs_df, model)
    rows = sorted(predictions_df.collect())
    assert [(row.lang_pred, row.score) for row in rows[:-1]] == [("und", 0)] * 5
    assert rows[-1].lang_pred in model.languages and 0 < rows[-1].score <= 1
    assert "Exchange" not in get_executed_plan(predictions_df)
    assert identify_language(docs_df.limit(0), model).collect() == []


def test_model_without_training_data_predicts_undetermined(spark):
    model = train_language_model(table(spark, LABELLED_SCHEMA, []))
    assert collect_column(
        identify_language(documents(spark, ["abc"]), model), "lang_pred"
    ) == ["und"]


def test_training_sample_is_independent_of_partitioning(labelled):
    single_partition_model, multi_partition_model = (
        train_language_model(
            labelled.repartition(num_partitions), documents_per_language=3, steps=2
        )
        for num_partitions in (1, 5)
    )
    assert all(
        map(
            np.array_equal,
            single_partition_model.network,
            multi_partition_model.network,
        )
    )


def test_held_out_accuracy_on_corpus(spark, corpus):
    true_labels = {row["doc_id"]: row["lang"] for row in stored(corpus, "documents")}
    rows = language_predictions(spark, corpus).collect()
    assert len(rows) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
