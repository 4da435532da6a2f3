"""Test quality signals against a pure-Python reference, and per-host frequent line removal."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col, lit

from marklake.llm.quality import apply_quality_rules
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column,
    get_executed_plan,
    uses_python_udf,
    split_words,
    table,
    words,
)

DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"
SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def signals(text):
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)}
    )
    return (
        len(tokens),
        len("".join(tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated,
        len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens),
    )


def generate_text(n_words, seed):
    return " ".join(words(n_words, random.Random(seed)))


def test_signals_match_reference_on_random_edge_case_and_long_texts(spark):
    rng = random.Random(7)
    fragments = ["a ", "a ", "a ", "b\n", "b\n", "😀#\t", "\n", "\x0b", "\xa0 "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        "same line\n" * 40_000,
        generate_text(80_000, 1),
    ]
    docs_df = table(
        spark, DOCUMENT_SCHEMA, [(i, str(i), text) for i, text in enumerate(texts)]
    )
    result_df = apply_quality_rules(docs_df)
    assert [
        tuple(row[1:])
        for row in sorted(result_df.select("doc_id", *SIGNAL_COLUMNS).collect())
    ] == list(map(signals, texts))
    assert not uses_python_udf(result_df)
    assert (
        "text#"
        not in get_executed_plan(result_df.select("doc_id", "kept")).partition("Join")[
            0
        ]
    )
    assert apply_quality_rules(docs_df.limit(0)).collect() == []


def test_removes_frequent_lines_per_host_and_rejects_mostly_boilerplate_documents(
    spark,
):
    footer = generate_text(30, 0)
    variants = [
        f"{footer} 2023",
        f"{footer.upper()} 7!",
        f"{footer}  1999",
        f"({footer}) 0",
    ]
    bodies = [
        generate_text(40, 1),
        generate_text(31, 2),
        generate_text(30, 3),
        generate_text(5, 4),
    ]
    texts = [f"{body}\n--\n{line}" for body, line in zip(bodies, variants)]
    rows = [(i, None, text) for i, text in enumerate(texts)]
    # Three distinct documents are within the frequency limit; duplicate rows or lines don't count.
    rows += [(4, "other", texts[0])] * 3 + [
        (5, "other", texts[1]),
        (6, "other", texts[2]),
    ]
    columns = ["host", "_document", "count", "kept"]
    colliding_df = table(spark, DOCUMENT_SCHEMA, rows).withColumns(
        dict.fromkeys(columns, lit("mine"))
    )
    result = sorted(
        apply_quality_rules(colliding_df).collect(), key=lambda row: row.doc_id
    )
    assert [row.clean_text for row in result[:4]] == [f"{body}\n--" for body in bodies]
    assert [(row.n_removed_lines, row.n_removed_words) for row in result[:4]] == [
        (1, 31)
    ] * 4
    assert [row.kept for row in result] == [True, True, True, False, *[True] * 5]
    assert all(row.clean_text == row.text for row in result[4:])
    assert {row[name] for row in result for name in columns[:3]} == {"mine"}


def test_removes_repeated_passage_from_small_and_large_hosts(spark):
    passage = generate_text(60, 0)
    host_sizes = {"small": 10, "large": 2000}
    rows = [
        (
            i,
            host,
            passage if i < 4 else generate_text(25, i) + "\nrare" * (i < 7) + "\nall",
        )
        for host, size in host_sizes.items()
        for i in range(size)
    ]
    result_df = apply_quality_rules(table(spark, DOCUMENT_SCHEMA, rows))
    for host, size in host_sizes.items():
        host_df = result_df.filter(col("source") == host)
        assert collect_column(host_df, "n_removed_words") == [60] * 4 + [1] * (size - 4)
        assert collect_column(host_df, "kept") == [False] * 4 + [True] * (size - 4)
