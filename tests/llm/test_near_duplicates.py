"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random
import string

import numpy as np
import pytest
from pyspark.sql.functions import lit

from marklake.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from marklake.llm.set_sketch import compare_sketches, sketch_sets
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, split_words, table, words

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sketch(elements, n_registers=240):
    return sketch_sets(elements, np.array([len(elements)]), n_registers)[0]


def groups_by_brute_force(texts):
    shingles = []
    for text in texts:
        tokens = split_words((text or "").translate(ASCII_LOWER))
        shingles.append(
            {
                tuple(tokens[i : i + 5])
                for i in range(max(len(tokens) - 4, bool(tokens)))
            }
        )
    component_ids = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (i, len(shingles[i]), label, i == label)
        for i, label in enumerate(component_ids)
    ]


def test_union_sketch_equals_elementwise_maximum():
    elements = np.random.default_rng(0).integers(2**64, size=3000, dtype=np.uint64)
    for split_index in (1, 40, 1500):
        merged = np.maximum(
            sketch(elements[:split_index]), sketch(elements[split_index:])
        )
        assert (sketch(elements) == merged).all()
    batched = sketch_sets(elements, np.array([3, 0, 2997]), 240)
    assert (batched == [sketch(elements[:3]), [0] * 240, sketch(elements[3:])]).all()


@pytest.mark.parametrize("only_first, only_second", [(50, 50), (100, 0), (450, 450)])
def test_jaccard_estimate_is_unbiased_and_prunes_no_true_matches(
    only_first, only_second
):
    rng = np.random.default_rng(1)
    union_size = 300 + only_first + only_second
    elements = rng.integers(2**64, size=(200, union_size), dtype=np.uint64)
    sides = elements[:, : 300 + only_first], elements[:, only_first:]
    sizes = [np.full(200, side.shape[1]) for side in sides]
    sketches = [
        sketch_sets(side.ravel(), size, 240) for side, size in zip(sides, sizes)
    ]
    comparison = compare_sketches(*sketches, *sizes)
    assert comparison.estimate().mean() == pytest.approx(300 / union_size, abs=0.01)
    assert comparison.estimate().std() < 0.035
    assert set(comparison.may_reach(0.75)) == {300 / union_size >= 0.75}


def make_adversarial_corpus() -> list[str | None]:
    rng = random.Random(5)

    def mutate(tokens, n_edits):
        mutated = list(tokens)
        for i in rng.sample(range(len(mutated)), n_edits):
            mutated[i] = rng.choice(["x", "y"])
        return mutated

    original = words(120, rng)
    shared_prefix = words(70, rng)
    window_source = words(400, rng)
    at_threshold = words(44, rng)
    below_threshold = words(44, rng)
    token_lists = [
        *(mutate(original, rng.randrange(1, 6)) for _ in range(90)),
        *(shared_prefix + words(rng.randrange(8, 25), rng) for _ in range(50)),
        *(window_source[start : start + 80] for start in range(0, 300, 9)),
        *(at_threshold, at_threshold[:34], below_threshold, below_threshold[:33]),
    ]
    short_texts = [
        "a b",
        "A\tb",
        "a b c",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
        "a\xa0b",
    ]
    texts = [
        *map(" ".join, token_lists),
        *["one text in very many copies"] * 100,
        *short_texts,
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_shingles", [100_000, 3000])
def test_groups_match_brute_force_on_adversarial_corpus(spark, block_shingles):
    texts = make_adversarial_corpus()
    groups_df = group_near_duplicates(
        documents(spark, texts), block_shingles=block_shingles
    )
    assert sorted(map(tuple, groups_df.collect())) == groups_by_brute_force(texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = " ".join(words(60_000, random.Random(2)))
    rows = [
        (5, long_text),
        (9, long_text + " end"),
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (None, "a b"),
    ]
    docs_df = table(spark, "doc_id bigint, text string", [*rows, (3, None), (4, None)])
    colliding_df = docs_df.withColumns(
        {name: lit("mine") for name in ("kept", "_doc_id", "count")}
    )
    deduped_df = drop_near_duplicates(colliding_df)
    assert deduped_df.columns == colliding_df.columns
    assert sorted((row.doc_id or 0, row.kept) for row in deduped_df.collect()) == [
        (doc_id, "mine") for doc_id in (0, 1, 3, 4, 5)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
