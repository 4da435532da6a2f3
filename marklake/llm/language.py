"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample. It then classifies every byte of every text, window by
window, and a document's probabilities are mean-pooled over its letters. Inference is a single pass
without a shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from marklake.llm import gru
from marklake.llm.batches import (
    expand_runs,
    sizes_to_offsets,
    struct_array,
    apply_arrow_kernel,
)
from marklake.llm.columns import null_to_empty, with_struct_fields
from marklake.operators.keyed import broadcast_if_small, join_unique
from marklake.sources.scratch import checkpoint

UNDETERMINED = "und"

# Texts are split into windows so that a very long text is processed as a batch of short sequences.
WINDOW_BYTES = 96
_INFERENCE_BATCH_SIZE = 512
_TRAINING_BATCH_SIZE = 64
_LEARNING_RATE = 0.03
_SAMPLING_RANGE = 1 << 40

# After lower-casing: a to z and the bytes of all non-ASCII characters.
_IS_LETTER = np.isin(
    np.arange(gru.PADDING + 1), [*range(0x61, 0x7B), *range(0x80, 0x100)]
)


class LanguageModel(NamedTuple):
    """A trained network and the language for each class label. ``languages`` may be empty."""

    languages: list[str]
    network: gru.Network | None


class _EncodedTexts(NamedTuple):
    """Lower-cased texts concatenated into one UTF-8 byte buffer."""

    data: np.ndarray
    offsets: np.ndarray

    def windows(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return symbols of shape (position, window), read from each start and padded from its end."""
        indices = starts + np.arange(WINDOW_BYTES)[:, None]
        return np.where(
            indices < ends, self.data.take(indices, mode="clip"), np.int64(gru.PADDING)
        )


def train_language_model(
    labelled: DataFrame,
    *,
    documents_per_language: int = 1000,
    max_documents: int = 20_000,
    excerpt_chars: int = 1000,
    units: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with no language or no letters.

    The sample is bounded: one excerpt of ``excerpt_chars`` from each of about
    ``documents_per_language`` documents per language, and at most ``max_documents`` in total.
    Sampling is by text hash, so the model does not depend on row order or partitioning.
    Languages are weighted equally. Increase ``units`` and ``steps`` for dozens of languages.
    """
    sample = _sample_excerpts(
        labelled, documents_per_language, max_documents, excerpt_chars, seed
    )
    if not sample:
        return LanguageModel([], None)
    languages, language_offsets, counts = np.unique(
        [row.lang for row in sample], return_index=True, return_counts=True
    )
    texts = _encode_texts(pa.array([row.excerpt for row in sample]))
    rng = np.random.default_rng(seed)

    def next_batch() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(languages), size=_TRAINING_BATCH_SIZE)
        text_indices = language_offsets[labels] + rng.integers(counts[labels])
        starts = texts.offsets[text_indices]
        ends = texts.offsets[text_indices + 1]
        starts += rng.integers(np.maximum(1, ends - starts - WINDOW_BYTES // 2))
        # Truncate about a third of the windows to mimic short texts and the ends of texts.
        lengths = rng.integers(4, 3 * WINDOW_BYTES, size=len(labels))
        return texts.windows(starts, np.minimum(ends, starts + lengths)), labels

    network = gru.init_network(len(languages), units, rng)
    return LanguageModel(
        languages.tolist(), gru.train(network, next_batch, steps, _LEARNING_RATE)
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the mean probability over the letters of ``text``.

    For a bilingual text, the score is roughly the dominant language's share. Ties go to the
    language that sorts first. Null texts and texts without letters get ``und`` with score 0, as do
    all texts if the model has no languages. All rows are preserved; existing columns with these two
    names are replaced.
    """

    def predict_language(texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if model.languages and has_letter.any():
            pooled = _mean_pool_probabilities(
                model, _encode_texts(texts.filter(has_letter))
            )
            predictions[has_letter] = np.array(model.languages, object)[
                pooled.argmax(axis=1)
            ]
            scores[has_letter] = pooled.max(axis=1).round(4)
        return struct_array(lang_pred=pa.array(predictions, pa.string()), score=scores)

    schema = "lang_pred string, score double"
    return with_struct_fields(
        documents, apply_arrow_kernel(predict_language, null_to_empty("text"), schema)
    )


def _sample_excerpts(
    labelled: DataFrame, per_language: int, max_rows: int, excerpt_chars: int, seed: int
) -> list:
    """Return a sorted sample of at most ``max_rows`` (lang, excerpt) rows.

    Sampling uses a hash threshold per language, so no single task receives a whole language.
    """
    eligible = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    text_hash = pmod(xxhash64("text", lit(seed)), lit(_SAMPLING_RANGE))
    target_threshold = per_language * _SAMPLING_RANGE / approx_count_distinct(text_hash)
    thresholds = eligible.groupBy("lang").agg(
        greatest(target_threshold, F.min(text_hash)).alias("limit")
    )
    thresholds = checkpoint(thresholds)
    start = (
        pmod(text_hash, greatest(length("text") - excerpt_chars + 1, lit(1))).cast(
            "int"
        )
        + 1
    )
    return sorted(
        eligible.select("lang", "text")
        .transform(
            join_unique, broadcast_if_small(thresholds, thresholds.count()), ["lang"]
        )
        .filter(text_hash <= col("limit"))
        .select("lang", substring("text", start, excerpt_chars).alias("excerpt"))
        .distinct()
        .orderBy(xxhash64("excerpt", "lang"))
        .take(max_rows)
    )


def _encode_texts(texts: pa.Array) -> _EncodedTexts:
    lowered = pc.utf8_lower(texts).cast(pa.binary())
    data = np.frombuffer(b"".join(lowered.to_pylist()), np.uint8)
    return _EncodedTexts(data, sizes_to_offsets(pc.binary_length(lowered).to_numpy()))


def _mean_pool_probabilities(model: LanguageModel, texts: _EncodedTexts) -> np.ndarray:
    """Return probabilities of shape (text, language), averaged over the letters of each text."""
    text_indices, window_indices = expand_runs(
        -(-np.diff(texts.offsets) // WINDOW_BYTES)
    )
    starts = texts.offsets[text_indices] + window_indices * WINDOW_BYTES
    ends = texts.offsets[text_indices + 1]
    totals = np.zeros((len(texts.offsets) - 1, len(model.languages)))
    for batch_start in range(0, len(text_indices), _INFERENCE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
        symbols = texts.windows(starts[batch], ends[batch])
        probabilities = gru.predict_position_probabilities(model.network, symbols)
        probabilities *= _IS_LETTER[symbols][:, None]
        np.add.at(totals, text_indices[batch], probabilities.sum(axis=0).T)
    return totals / totals.sum(axis=1, keepdims=True)
