"""Toxicity scoring using ordinal regression on sparse word and word-stem features.

Spark counts every feature over a bounded sample of labelled documents and selects those associated
with higher grades. The regression is fitted on that sample using only the selected features.
Scoring is a single pass with no shuffle, over each full text and its overlapping windows.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, log, xxhash64

from marklake.llm.batches import (
    Words,
    bounded_slices,
    expand_runs,
    hash_strings,
    list_array,
    sizes_to_offsets,
    split_normalised_words,
    struct_array,
    apply_arrow_kernel,
)
from marklake.llm.columns import null_to_empty, with_struct_fields
from marklake.llm.ordinal import OrdinalFit, SparseRows, fit_ordinal
from marklake.operators.keyed import broadcast_if_small, join_unique
from marklake.sources.scratch import cached, checkpoint

# Word prefixes are also features, so rare variants of an insult share their counts.
STEM_LENGTHS = (4, 5, 6)

# Feature selection thresholds: the minimum toxicity odds ratio, and a G-statistic corresponding
# to a p-value of 1e-5.
_MIN_ODDS_RATIO = 4
_MIN_G_STATISTIC = 19.5

# Sentinel feature shared by every word, so its counts are the totals.
_ANY_WORD = 0


class ToxicityModel(NamedTuple):
    """Sorted feature hashes, training grades in ascending order and the fitted regression."""

    features: np.ndarray
    grades: np.ndarray
    fit: OrdinalFit


def train_toxicity_model(
    documents: DataFrame,
    grades: DataFrame,
    *,
    max_documents: int = 50_000,
    max_features: int = 4096,
    penalty: float = 0.5,
) -> ToxicityModel:
    """Train a model on the ``text`` of documents labelled in ``grades`` (``doc_id``, ``grade``).

    Grades are numeric, and the lowest means harmless. A document with several grades takes the
    highest; null ids and grades are ignored. At most ``max_documents`` are sampled by a hash of
    the id, and at most ``max_features`` are selected.
    """
    sample = (
        grades.dropna(subset=["doc_id", "grade"])
        .groupBy("doc_id")
        .agg(F.max("grade").cast("double").alias("grade"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    sample = broadcast_if_small(checkpoint(sample), max_documents)
    texts = documents.select("doc_id", null_to_empty("text").alias("text"))
    labelled = join_unique(texts, sample, ["doc_id"], "inner")
    features = _select_features(
        labelled, sample.agg(F.min("grade")).first()[0], max_features
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        words = split_normalised_words(texts)
        batch_matrix = _build_feature_matrix(
            words, features, sizes_to_offsets(words.counts)[:-1], words.counts
        )
        sizes = np.bincount(batch_matrix.rows, minlength=len(texts))
        columns = batch_matrix.columns.astype(np.int32)
        values = batch_matrix.values.astype(np.float32)
        return list_array(sizes, struct_array(column=columns, value=values))

    feature_vector = apply_arrow_kernel(
        extract_features, col("text"), "array<struct<column: int, value: float>>"
    )
    sample_key = xxhash64("doc_id", "text").alias("draw")
    training_rows = labelled.select(sample_key, "grade", feature_vector.alias("cells"))
    # Documents may have duplicate ids, so apply the limit again after the join.
    table = training_rows.orderBy("draw").limit(max_documents).toArrow()
    levels, ranks = np.unique(table["grade"].to_numpy(), return_inverse=True)
    vectors = table["cells"].combine_chunks()
    columns, values = (field.to_numpy() for field in vectors.flatten().flatten())
    row_indices = pc.list_parent_indices(vectors).to_numpy()
    matrix = SparseRows(row_indices, columns, values, (len(vectors), len(features)))
    return ToxicityModel(features, levels, fit_ordinal(matrix, ranks, penalty))


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    *,
    window_words: int = 200,
) -> DataFrame:
    """Score each document's ``text``, adding ``expected_severity``, ``p_toxic`` and ``toxic``.

    Each text is scored as a whole and in sliding windows of ``window_words`` that cover it with 50%
    overlap. The maximum score is used, so clean text outside a window cannot dilute a toxic
    passage.

    ``p_toxic`` is the probability of any grade above the lowest, and ``toxic`` is true when it is
    at least ``threshold``. Null and empty texts have no features and get the model's base rate. A
    model trained on fewer than two distinct grades flags nothing as toxic. No rows are dropped;
    existing columns with the output names are overwritten.
    """
    if window_words < 2:
        raise ValueError("window_words must be at least 2")

    def score_texts(texts: pa.Array) -> pa.Array:
        words = split_normalised_words(texts)
        text_indices, starts, sizes = _passage_bounds(words.counts, window_words)
        passage_exceedance = model.fit.exceedance(
            _build_feature_matrix(words, model.features, starts, sizes)
        )
        text_exceedance = np.zeros((len(texts), passage_exceedance.shape[1]))
        np.maximum.at(text_exceedance, text_indices, passage_exceedance)
        severity = model.grades[:1].sum() + text_exceedance @ np.diff(model.grades)
        p_toxic = text_exceedance.max(axis=1, initial=0)
        return struct_array(
            expected_severity=severity.round(6), p_toxic=p_toxic.round(6)
        )

    schema = "expected_severity double, p_toxic double"
    scored = with_struct_fields(
        documents, apply_arrow_kernel(score_texts, null_to_empty("text"), schema)
    )
    return scored.withColumn("toxic", col("p_toxic") >= threshold)


def _hash_word_features(words: Words) -> np.ndarray:
    """Hash each word and its stems into an array of shape (feature kinds, vocabulary size)."""
    forms = [words.vocabulary]
    forms += [
        pc.utf8_slice_codeunits(words.vocabulary, 0, length) for length in STEM_LENGTHS
    ]
    return np.stack(
        [hash_strings(form).view(np.int64) ^ kind for kind, form in enumerate(forms)]
    )


def _passage_bounds(word_counts: np.ndarray, window_words: int) -> np.ndarray:
    """Return the text index, start offset and size of each full text and each sliding window.

    Only texts longer than ``window_words`` are split into windows.
    """
    offsets = sizes_to_offsets(word_counts)[:-1]
    stride = window_words // 2
    max_start = word_counts - window_words
    text_indices, window_indices = expand_runs(
        np.where(max_start > 0, (max_start + stride - 1) // stride + 1, 0)
    )
    # Shift the last window back to keep it full size; a short one would inflate term frequencies.
    starts = offsets[text_indices] + np.minimum(
        window_indices * stride, max_start[text_indices]
    )
    full_text_bounds = np.stack([np.arange(len(word_counts)), offsets, word_counts])
    return np.hstack(
        [
            full_text_bounds,
            np.stack([text_indices, starts, np.full(len(text_indices), window_words)]),
        ]
    )


def _build_feature_matrix(
    words: Words, features: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> SparseRows:
    """Build a sparse passage-by-feature matrix of log(1 + occurrences per thousand words)."""
    hashes = _hash_word_features(words)
    n_columns = max(1, len(features))
    feature_indices = (
        pc.index_in(hashes.ravel(), pa.array(features)).fill_null(-1).to_numpy()
    )
    word_features = feature_indices.reshape(hashes.shape).T[words.codes]
    positions, kinds = np.nonzero(word_features >= 0)
    first_match = positions.searchsorted(starts)
    passage_indices, match_offsets = expand_runs(
        positions.searchsorted(starts + sizes) - first_match
    )
    matched_features = word_features[positions, kinds][
        first_match[passage_indices] + match_offsets
    ]
    flat_indices, counts = np.unique(
        passage_indices * n_columns + matched_features, return_counts=True
    )
    rows, columns = np.divmod(flat_indices, n_columns)
    values = np.log1p(1000 * counts / sizes[rows])
    return SparseRows(rows, columns, values, (len(starts), len(features)))


def _select_features(
    labelled: DataFrame, min_grade: float | None, max_features: int
) -> np.ndarray:
    """Return the sorted hashes of the features most associated with grades above ``min_grade``.

    Each word is counted once per document, so repetition within a text does not inflate the counts.
    """

    def count_features(batches):
        for batch in batches:
            for chunk in bounded_slices(batch.to_struct_array()):
                words = split_normalised_words(chunk.field("text"))
                is_toxic = np.asarray(chunk.field("toxic"))
                vocab_size, (word_text_indices, _) = len(words.vocabulary), expand_runs(
                    words.counts
                )
                text_indices, codes = np.divmod(
                    pc.unique(word_text_indices * vocab_size + words.codes),
                    max(1, vocab_size),
                )
                doc_counts = np.bincount(codes, minlength=vocab_size)
                toxic_counts = np.bincount(
                    codes[is_toxic[text_indices]], minlength=vocab_size
                )
                hashes = _hash_word_features(words)
                yield pa.record_batch(
                    {
                        "feature": np.append(hashes, _ANY_WORD),
                        "uses": np.append(
                            np.tile(doc_counts, len(hashes)), doc_counts.sum()
                        ),
                        "toxic": np.append(
                            np.tile(toxic_counts, len(hashes)), toxic_counts.sum()
                        ),
                    }
                )

    counts = (
        labelled.select("text", (col("grade") > lit(min_grade)).alias("toxic"))
        .mapInArrow(count_features, "feature bigint, uses bigint, toxic bigint")
        .groupBy("feature")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum(col("uses") - col("toxic")).alias("harmless"),
        )
        .filter(col("toxic") > 0)
    )
    with cached(counts):
        totals = counts.filter(col("feature") == _ANY_WORD).collect()
        if not totals or not totals[0].harmless:
            return np.zeros(0, np.int64)
        base_odds = totals[0].toxic / totals[0].harmless
        selected = (
            counts.filter(col("toxic") >= col("harmless") * base_odds * _MIN_ODDS_RATIO)
            .select(
                "feature", _g_statistic(base_odds / (1 + base_odds)).alias("evidence")
            )
            .filter(col("evidence") >= _MIN_G_STATISTIC)
            .orderBy(desc("evidence"), "feature")
            .take(max_features)
        )
    return np.sort(np.array([row.feature for row in selected], np.int64))


def _g_statistic(base_rate: float) -> Column:
    """Return the G-statistic of a feature's toxic and harmless counts against the base rate."""
    toxic = col("toxic")
    harmless = col("harmless")
    return 2 * sum(
        observed * log(greatest(observed, lit(1)) / ((toxic + harmless) * rate))
        for observed, rate in ((toxic, base_rate), (harmless, 1 - base_rate))
    )
