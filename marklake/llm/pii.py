"""PII detection and redaction with weak supervision.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. Spark
counts the vote patterns over the whole corpus. From that small table, expectation-maximisation
estimates each labeler's accuracy, and the inferred labels train a logistic span classifier. Both
passes over the texts are column expressions, and only the counts are shuffled.
"""

import operator
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    flatten,
    format_string,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from marklake.functions.conditions import is_true
from marklake.llm.columns import (
    let,
    null_to_empty,
    build_struct,
    prefix_scan,
    with_struct_fields,
)
from marklake.llm.label_model import (
    estimate_accuracies,
    fit_logistic,
    log_odds,
    posterior,
)
from marklake.llm.pii_kinds import IMPERSONAL_CUES, KINDS, PiiKind

LABELERS = ("check", "form", "gazetteer", "cue", "impersonal_cue", "boundary")
# Classifier features in addition to the span's kind and the labeler votes.
_EXTRA_FEATURES = ("is_long", "has_space", "is_assigned")
_CONTEXT_CHARS = 40

# The classifier's prior log-odds for a span on which every labeler abstains.
_PRIOR_BIAS = -0.3


class SpanModel(NamedTuple):
    """The labelers' estimated accuracies and the classifier's weights."""

    accuracies: dict[str, float]
    feature_weights: list[float]
    kind_biases: list[float]


def train_span_model(documents: DataFrame) -> SpanModel:
    """Train on all candidate spans in ``text``, returning the prior model if there are none.

    The collected counts have at most one row per kind and feature vector, under 10,000 in total.
    """
    candidates = documents.select(inline(_find_candidates(null_to_empty("text"))))
    pattern_counts = sorted(candidates.groupBy("kind", "features").count().collect())
    features = np.array([row.features for row in pattern_counts]).reshape(
        -1, len(LABELERS + _EXTRA_FEATURES)
    )
    one_hot_kinds = np.eye(len(KINDS))[[row.kind for row in pattern_counts]]
    counts = np.array([row["count"] for row in pattern_counts])

    votes = features[:, : len(LABELERS)]
    accuracies = estimate_accuracies(votes, counts)
    posteriors = posterior(votes, accuracies)
    # Weight patterns by confidence. Log-scaled counts keep a common kind from dominating rare ones.
    weights = np.abs(2 * posteriors - 1) * np.log1p(counts)
    prior = np.array(
        [
            *log_odds(accuracies),
            *[0] * len(_EXTRA_FEATURES),
            *[_PRIOR_BIAS] * len(KINDS),
        ]
    )
    # Spans on which every labeler abstains serve as negative examples.
    weights = np.where(votes.any(axis=1), weights, np.log1p(counts))
    coefficients = fit_logistic(
        np.hstack([features, one_hot_kinds]), posteriors > 0.5, weights, prior
    ).tolist()
    accuracy_by_labeler = dict(zip(LABELERS, accuracies.tolist()))
    return SpanModel(
        accuracy_by_labeler, coefficients[: -len(KINDS)], coefficients[-len(KINDS) :]
    )


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add the PII ``spans`` (kind, start, end, is_base) found anywhere in each ``text``.

    Offsets are zero-based code points, with an exclusive end. Spans are sorted by start and then in
    ``KINDS`` order; spans of different kinds may overlap. Base spans (emails, IP addresses, cards
    and phone numbers that pass validation) are always included, and the classifier adds others.
    A null or empty text has no spans. All rows are preserved; an existing ``spans`` column is
    replaced.
    """
    return with_struct_fields(
        documents, build_struct(spans=_detect_spans(null_to_empty("text"), model))
    )


def redact_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace the PII spans in ``text`` with markers such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's marker. Texts without spans, including
    null texts, and all other columns are unchanged.
    """
    text = col("text")

    def redact(spans: Column) -> Column:
        return when(size(spans) > 0, _redact_spans(text, spans)).otherwise(text)

    return with_struct_fields(
        documents,
        build_struct(text=let(_detect_spans(null_to_empty(text), model), redact)),
    )


def _detect_spans(text: Column, model: SpanModel) -> Column:
    def is_pii(span: Column) -> Column:
        terms = zip_with(
            span["features"], lit(model.feature_weights), lambda x, w: x * w
        )
        bias = get(lit(model.kind_biases), span["kind"])
        return span["is_base"] | (
            aggregate(terms, bias, lambda total, term: total + term) > 0
        )

    def with_kind_name(span: Column) -> Column:
        kind = get(lit([kind.name for kind in KINDS]), span["kind"])
        return build_struct(
            kind=kind, start=span["start"], end=span["end"], is_base=span["is_base"]
        )

    return transform(
        sort_array(F.filter(_find_candidates(text), is_pii)), with_kind_name
    )


def _find_candidates(text: Column) -> Column:
    """Return all candidates (start, kind, end, is_base, features); ``kind`` indexes ``KINDS``."""
    by_trigger: dict[str, list[Column]] = {}
    for kind in KINDS:
        by_trigger.setdefault(kind.trigger, []).append(
            _find_candidates_of_kind(text, kind)
        )
    return _concat_non_null_arrays(
        [
            when(text.rlike(trigger), _concat_non_null_arrays(candidates))
            for trigger, candidates in by_trigger.items()
        ]
    )


def _concat_non_null_arrays(arrays: Sequence[Column]) -> Column:
    return flatten(array_compact(array(*arrays)))


def _find_candidates_of_kind(text: Column, kind: PiiKind) -> Column:
    """Return one kind's candidates, or null. Offsets are prefix sums of match and gap lengths."""

    def build_candidates(matches: Column, gaps: Column) -> Column:
        def evaluate_match(end: Column, i: Column) -> Column:
            span = matches[i]
            before = right(gaps[i], lit(_CONTEXT_CHARS))
            after = left(gaps[i + 1], lit(1))

            def build_candidate(is_valid: Column) -> Column:
                return build_struct(
                    start=end - length(span),
                    kind=lit(KINDS.index(kind)),
                    end=end,
                    is_base=is_true(is_valid) & kind.is_base,
                    features=_build_features(kind, is_valid, span, before, after),
                )

            return when(
                length(span) >= kind.min_chars, let(kind.check(span), build_candidate)
            )

        offset_deltas = transform(
            matches, lambda span, i: length(gaps[i]) + length(span)
        )
        return array_compact(
            transform(prefix_scan(offset_deltas, operator.add), evaluate_match)
        )

    def build_if_matched(matches: Column) -> Column:
        gaps = split(text, kind.pattern)
        return when(
            size(matches) > 0, let(gaps, lambda gaps: build_candidates(matches, gaps))
        )

    return let(regexp_extract_all(text, lit(kind.pattern), 0), build_if_matched)


def _build_features(
    kind: PiiKind, is_valid: Column, span: Column, before: Column, after: Column
) -> Column:
    """Return the ``LABELERS`` votes (1 for, -1 against, 0 abstain), then the ``_EXTRA_FEATURES``."""

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+\z"
        )

    may_be_valid = ~is_true(~is_valid)
    lacks_word_boundary = before.rlike(r"[\p{L}_]\z") | after.rlike(r"[\p{L}_]")
    return array(
        when(is_valid, 1).when(~is_valid, -1).otherwise(0),
        (may_be_valid & span.rlike(kind.usual_form)).cast("int"),
        (may_be_valid & span.rlike(kind.gazetteer)).cast("int"),
        is_preceded_by(kind.cues).cast("int"),
        -is_preceded_by(IMPERSONAL_CUES).cast("int"),
        -lacks_word_boundary.cast("int"),
        (length(span) >= 20).cast("int"),
        span.contains(" ").cast("int"),
        before.rlike(r"""[=:] ?["']?\z""").cast("int"),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with markers in linear time, slicing in UTF-32 for constant-time indexing."""

    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        def build_marker_and_gap(span: Column, i: Column) -> Column:
            overlaps_previous = span["start"] < get(max_ends, i - 1)
            marker = when(overlaps_previous, "").otherwise(
                format_string("[%S]", span["kind"])
            )
            gap_end = coalesce(4 * get(spans, i + 1)["start"], octet_length(utf32))
            # Include the span's last character, or decoding would drop a leading byte order mark.
            gap = substring(utf32, 4 * max_ends[i] - 3, gap_end - 4 * max_ends[i] + 4)
            return concat(marker, substr(decode(gap, "UTF-32"), lit(2)))

        return concat_ws(
            "", left(text, spans[0]["start"]), transform(spans, build_marker_and_gap)
        )

    max_ends = prefix_scan(spans["end"], greatest)
    return let(
        encode(text, "UTF-32"),
        lambda utf32: let(max_ends, lambda ends: build_redacted_text(utf32, ends)),
    )
