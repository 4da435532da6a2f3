"""Test base PII spans against reference regexes, and the extra spans from weak supervision.

All names, numbers and credentials here are synthetic test data.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from marklake.llm.label_model import estimate_accuracies
from marklake.llm.pii import find_personal_data, redact_personal_data, train_span_model
from marklake.llm.queries import personal_data, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    get_executed_plan,
    uses_python_udf,
    stored,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(text)[::-1])
    )
    return 14 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def base_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in BASE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, corpus):
    return train_span_model(read_table(spark, corpus, "documents"))


def test_expectation_maximisation_recovers_labelling_function_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.92, 0.85, 0.75, 0.65])
    true_labels = rng.choice([-1, 1], size=(50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    estimated = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(accuracies, abs=0.015)


def test_base_spans_match_reference_on_random_fragments(spark, model):
    fragments = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "-",
        " ",
        "+",
        "+1 (202) 555-0100",
        "10.0.0.255",
        "256",
    ]
    fragments += ["4111 1111 1111 1111", "00000000000000", "7", "😀", "é", "\n", "٣"]
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=12)) for _ in range(600)),
    ]
    pii_df = find_personal_data(
        documents(spark, texts).withColumn("spans", lit(1)), model
    )
    spans = [
        [tuple(span[:3]) for span in row if span.is_base]
        for row in collect_column(pii_df, "spans")
    ]
    assert spans == list(map(base_spans, texts))
    assert not uses_python_udf(pii_df) and "Exchange" not in get_executed_plan(pii_df)


REDACTIONS = {
    "😀 a@b.example﻿, +1 202 555 0100.": "😀 [EMAIL]﻿, [PHONE].",
    "10.0.0.1@b.example and 10.0.0.1": "[EMAIL] and [IP]",
    "Call (202) 555-0100 now": "Call [TELEPHONE] now",
    "write to jo [at] mail [dot] org": "write to [MAILBOX]",
    "SSN: 078-05-1120": "SSN: [SSN]",
    "pay DE89 3704 0044 0532 0130 00 today": "pay [IBAN] today",
    "born on 1990-01-31": "born on [BIRTHDATE]",
    "lives at 12 Acacia Avenue.": "lives at [ADDRESS].",
    "Ask Maria Quellbach or Dr. Vontrell": "Ask [NAME] or [NAME]",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
    "password=tr0ub4dor and": "password=[PASSWORD] and",
}
NON_PII_TEXTS = [
    "order 4111111111111112 and 4111111111111112",
    "999.1.2.3 was released on 2020-01-31",
    "commit 0123456789abcdef0123456789abcdef",
    "the General Public License, John Street, 1 000 000 000 stars",
    "password: required",
]


@pytest.mark.parametrize("training", ["corpus", "these texts", "nothing"])
def test_redacts_pii_and_preserves_other_text(spark, model, training):
    docs_df = documents(spark, [*REDACTIONS, *NON_PII_TEXTS, *EDGE_CASE_TEXTS])
    if training != "corpus":
        model = train_span_model(
            docs_df if training == "these texts" else docs_df.limit(0)
        )
    redacted = collect_column(redact_personal_data(docs_df, model), "text")
    assert redacted == [*REDACTIONS.values(), *NON_PII_TEXTS, *EDGE_CASE_TEXTS]


def test_handles_long_character_runs_and_many_spans(spark, model):
    runs = [
        "1" * 200_000,
        "a" * 200_000 + "@",
        "1." * 2 + "1 " * 50_000,
        "+1" + "(" * 100_000,
    ]
    docs_df = documents(spark, [*runs, "a@" + "b." * 50_000 + "c", "é a@b.c " * 10_000])
    redacted = collect_column(redact_personal_data(docs_df, model), "text")
    assert redacted == [*runs, "[EMAIL]", "é [EMAIL] " * 10_000]
    assert find_personal_data(docs_df.limit(0), model).collect() == []


def test_corpus_span_counts_and_digests_match_reference(spark, corpus):
    texts = {row["doc_id"]: row["text"] for row in stored(corpus, "documents")}
    rows = personal_data(spark, corpus).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = ["%s:%d:%d" % span for span in base_spans(texts[row.doc_id])]
        assert row[1:5] == tuple(
            sum(span.startswith(pii_type) for span in spans)
            for pii_type in BASE_PII_RULES
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))
        assert spans or not row.spans or "token" in texts[row.doc_id].lower()
