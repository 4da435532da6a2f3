"""Tests that benchmark contamination detection matches a brute-force edit distance reference."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from marklake.llm import decontamination
from marklake.llm.decontamination import find_contamination, infix_distance
from marklake.llm.queries import benchmark_leaks
from marklake.sources.scratch import checkpoint
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    get_executed_plan,
    stored,
    table,
    words,
)

BENCHMARK_ITEM = "What is the capital of the country that lies north of Spain?"


def benchmark(spark, items):
    return table(spark, "item_id bigint, text string", items)


def reference_edit_distance(pattern, text) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90), st.lists(st.integers(0, 3))
)
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert infix_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_fuzzy_matches_agree_with_brute_force(spark, block_bytes):
    rng = random.Random(3)
    vocabulary = [f"w{index}" for index in range(9)]
    items = [rng.choices(vocabulary, k=size) for size in (8, 9, 10, 14, 15, 21, 40, 70)]
    texts = []
    for _ in range(120):
        edited = list(rng.choice(items))
        for _ in range(rng.randrange(len(edited) // 2)):
            position = rng.randrange(len(edited))
            num_deleted = rng.randrange(2)
            num_inserted = rng.randrange(2)
            edited[position : position + num_deleted] = rng.choices(
                vocabulary, k=num_inserted
            )
        prefix, suffix = (
            rng.choices(vocabulary, k=rng.choice([0, 12])) for _ in range(2)
        )
        texts.append(prefix + edited + suffix)
    expected = [
        [
            (item_id, distance)
            for item_id, item in enumerate(items)
            if (distance := reference_edit_distance(item, text)) <= len(item) // 5
        ]
        for text in texts
    ]
    assert 30 < sum(map(bool, expected)) < 110
    result_df = find_contamination(
        documents(spark, map(" ".join, texts)),
        benchmark(spark, enumerate(map(" ".join, items))),
        block_bytes=block_bytes,
    )
    assert [
        list(map(tuple, matches)) for matches in collect_column(result_df, "matches")
    ] == expected


def test_handles_edge_case_texts_and_items(spark):
    chinese_text = "法国的首都是哪一座城市"
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, None),
        (3, ""),
        (4, "x"),
        (None, chinese_text),
    ]
    contaminated_texts = [
        BENCHMARK_ITEM.upper().replace(" ", " ,\n"),
        "filler " * 400_000 + BENCHMARK_ITEM,
        f"问：{chinese_text}呢",
    ]
    item_halves = [BENCHMARK_ITEM[:27], BENCHMARK_ITEM[27:]]
    docs_df = documents(
        spark, [*contaminated_texts, *item_halves, *EDGE_CASE_TEXTS]
    ).withColumn("matches", lit("mine"))
    result_df = find_contamination(docs_df.coalesce(1), benchmark(spark, items))
    matches = [
        list(map(tuple, matches)) for matches in collect_column(result_df, "matches")
    ]
    edge_case_matches = [[(4, 0)] if text == "x" else [] for text in EDGE_CASE_TEXTS]
    assert matches == [[(1, 0)], [(1, 0)], [(None, 0)], [], [], *edge_case_matches]
    assert "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_short_items_require_exact_match(spark, block_bytes):
    items = [
        (1, "Which river runs through the old town?"),
        (2, "Define entropy."),
        (3, "?!"),
    ]
    cases = [
        ("Quiz: WHICH river runs through the old town, then?", [(1, 0)]),
        ("Which river runs through the new town?", []),
        ("Please define", []),
        ("entropy", []),
        ("define entropy, define entropy", [(2, 0)]),
    ]
    docs_df = documents(spark, [text for text, _ in cases]).coalesce(1)
    result_df = find_contamination(
        docs_df, benchmark(spark, items), block_bytes=block_bytes
    )
    matches = [
        list(map(tuple, matches)) for matches in collect_column(result_df, "matches")
    ]
    assert matches == [expected for _, expected in cases]


def test_templated_candidates_are_pruned_before_verification(spark, monkeypatch):
    rng = random.Random(5)
    shared_prefix = "which of the following statements is true of"
    items = [" ".join([shared_prefix, *words(22, rng)]) for _ in range(300)]
    quiz = " ".join(" ".join([shared_prefix, *words(22, rng)]) for _ in range(40))
    verification_count = spark.sparkContext.accumulator(0)

    def infix_distance_spy(pattern, text):
        verification_count.add(1)
        return infix_distance(pattern, text)

    monkeypatch.setattr(decontamination, "infix_distance", infix_distance_spy)
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 1000)
    docs_df = documents(spark, [quiz, f"{quiz} {items[7]} {quiz}"])
    result_df = find_contamination(docs_df, benchmark(spark, enumerate(items)))
    assert [
        list(map(tuple, matches)) for matches in collect_column(result_df, "matches")
    ] == [[], [(7, 0)]]
    assert verification_count.value == 1


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_blocks_checkpoint_without_text_and_deduplicate_item_ids(
    spark, monkeypatch, block_bytes
):
    def checkpoint_spy(df):
        assert "text" not in df.columns
        return checkpoint(df)

    monkeypatch.setattr(decontamination, "checkpoint", checkpoint_spy)
    items = [
        (1, BENCHMARK_ITEM),
        (1, f"So {BENCHMARK_ITEM}"),
        (1, f"Now then {BENCHMARK_ITEM}"),
        (None, BENCHMARK_ITEM),
    ]
    docs_df = documents(spark, [BENCHMARK_ITEM, BENCHMARK_ITEM, None, ""]).withColumn(
        "digest", lit("mine")
    )
    result_df = find_contamination(
        docs_df, benchmark(spark, items), block_bytes=block_bytes
    )
    rows = sorted(result_df.collect(), key=lambda row: row.doc_id)
    assert [list(map(tuple, row.matches)) for row in rows] == [
        [(None, 0), (1, 0)]
    ] * 2 + [[], []]
    assert {row.digest for row in rows} == {"mine"}


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
        ).collect()
        == []
    )
    for items, is_contaminated in (
        ([], False),
        ([(1, "?!")], False),
        ([(1, "too short")], True),
    ):
        result_df = find_contamination(
            documents(spark, [BENCHMARK_ITEM, "too short"]), benchmark(spark, items)
        )
        assert collect_column(result_df, "contaminated") == [False, is_contaminated]


def test_flags_verbatim_corpus_leaks_with_few_false_positives(spark, corpus):
    items = [item["text"] for item in stored(corpus, "benchmark")]
    rows = stored(corpus, "documents")
    verbatim_ids = {
        row["doc_id"] for row in rows if any(item in row["text"] for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_leaks(spark, corpus).collect()
        if row.contaminated
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(verbatim_ids)
    )
