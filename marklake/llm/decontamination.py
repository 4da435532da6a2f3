"""Detect benchmark contamination in a corpus using approximate string matching.

An item that allows k word edits is split into k + 1 disjoint n-grams. Each edit affects at most one
n-gram, so every occurrence contains at least one unchanged. Exact n-gram hits generate candidates.
A count filter on the item's words around each hit prunes most of them, and Myers' bit-parallel
algorithm (1999) verifies the rest. There are no false negatives within the edit budget.

The benchmark is indexed in blocks of bounded size, each requiring one scan of the corpus.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    md5,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from marklake.llm.batches import (
    GOLDEN_RATIO_64,
    expand_runs,
    expand_runs_in_chunks,
    sizes_to_offsets,
    split_normalised_words,
    apply_arrow_kernel,
)
from marklake.llm.columns import (
    null_to_empty,
    build_struct,
    with_struct_fields,
    with_lookup,
)
from marklake.operators.keyed import broadcast_if_small, union_all
from marklake.sources.scratch import checkpoint

_MATCHES = "array<struct<item_id: bigint, distance: int>>"
_BYTES_PER_ITEM = 64
_FILTER_BITS = 22

# Items generated from the same template share n-grams, so a few texts can produce millions of hits.
_HITS_AT_ONCE = 1 << 18


class _BenchmarkIndex(NamedTuple):
    """Index of one benchmark block: the items' word hashes and their n-grams, sorted by hash."""

    item_ids: list[int | None]
    words: np.ndarray
    offsets: np.ndarray
    budgets: np.ndarray
    piece_hashes: np.ndarray
    piece_items: np.ndarray
    piece_starts: np.ndarray
    piece_lengths: frozenset[int]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = 0.2,
    min_words: int = 8,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Add ``matches``, the benchmark items found in each ``text``, and a ``contaminated`` flag.

    Matching ignores case and punctuation. An item (``item_id``, ``text``) of n words matches if
    some passage is within floor(``error_rate`` * n) word insertions, deletions or substitutions.
    ``matches`` is a sorted array of each matching ``item_id`` and its minimum ``distance``.

    Items shorter than ``min_words`` words must match exactly; a common phrase will still flag every
    text that contains it. Items with null text or no words never match, and duplicate items are
    reported once. Null and empty texts are never flagged, and an empty benchmark flags nothing. All
    rows are preserved; existing ``matches`` and ``contaminated`` columns are overwritten.

    A benchmark of up to ``block_bytes`` needs one pass and no shuffle. A larger one needs one pass
    per block; only the matches are checkpointed, and they are then joined back to the documents.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError("error_rate must be in [0, 1) and min_words at least 1")
    items = benchmark.select(col("item_id").cast("bigint"), "text").dropna(
        subset="text"
    )
    total_bytes = (
        items.agg(F.sum(octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 0
    )
    n_blocks = math.ceil(total_bytes / block_bytes)

    def match_block(df: DataFrame, block_id: int) -> DataFrame:
        in_block = pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        index = _build_index(
            items.filter(in_block).distinct().toArrow(), error_rate, min_words
        )
        return with_struct_fields(
            df, build_struct(matches=_match_benchmark_items(index))
        )

    if n_blocks == 0:
        result = documents.withColumn("matches", array().cast(_MATCHES))
    elif n_blocks == 1:
        result = match_block(documents, 0)
    else:
        block_results = (
            match_block(documents.select("text"), block_id)
            for block_id in range(n_blocks)
        )
        result = _with_matches(documents, block_results)
    return result.withColumn("contaminated", size("matches") > 0)


def infix_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from a non-empty ``pattern`` to any substring of ``text``.

    The current column of the dynamic programming matrix is encoded as two bit vectors: its positive
    and negative vertical deltas.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_row_bit:
            distance += 1
        elif horiz_neg & last_row_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


def _with_matches(
    documents: DataFrame, block_results: Iterator[DataFrame]
) -> DataFrame:
    """Merge the per-block ``matches`` and join them to the documents by text digest."""
    digest = md5(null_to_empty("text"))
    block_matches = (
        df.select(digest.alias("digest"), inline("matches")) for df in block_results
    )
    # Checkpoint each block's matches so that its index can be released.
    all_matches = union_all(map(checkpoint, block_matches))
    min_distances = all_matches.groupBy("digest", "item_id").agg(
        F.min("distance").alias("distance")
    )
    by_digest = min_distances.groupBy("digest").agg(
        sort_array(collect_list(struct("item_id", "distance"))).alias("matches")
    )

    def match_columns(match: Column) -> dict[str, Column]:
        return {"matches": coalesce(match["matches"], array().cast(_MATCHES))}

    return with_lookup(
        documents,
        digest,
        broadcast_if_small(by_digest, all_matches.count()),
        match_columns,
    )


def _build_index(items: pa.Table, error_rate: float, min_words: int) -> _BenchmarkIndex:
    words = split_normalised_words(items["text"].combine_chunks())
    hashes = words.hashes()
    offsets = sizes_to_offsets(words.counts)
    sizes = words.counts
    max_edits = np.where(
        sizes >= min_words, np.floor(sizes * error_rate + 1e-9), 0
    ).astype(np.int64)
    item_idx, ngram_idx = expand_runs(np.where(sizes > 0, max_edits + 1, 0))
    starts = ngram_idx * sizes[item_idx] // (max_edits[item_idx] + 1)
    lengths = (ngram_idx + 1) * sizes[item_idx] // (max_edits[item_idx] + 1) - starts
    ngram_lengths = frozenset(lengths.tolist())
    ngram_hashes = np.zeros(len(item_idx), np.uint64)
    for length, rolling_hashes in _ngram_hashes(hashes, ngram_lengths):
        ngram_hashes[lengths == length] = rolling_hashes[
            (offsets[item_idx] + starts)[lengths == length]
        ]
    order = np.argsort(ngram_hashes)
    ngram_fields = ngram_hashes[order], item_idx[order], starts[order], ngram_lengths
    return _BenchmarkIndex(
        items["item_id"].to_pylist(), hashes, offsets, max_edits, *ngram_fields
    )


def _ngram_hashes(
    words: np.ndarray, lengths: frozenset[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n in ``lengths`` with the rolling hashes of all word n-grams."""
    rolling_hashes = words
    for length in range(1, max(lengths, default=0) + 1):
        if length in lengths:
            yield length, rolling_hashes
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_RATIO_64 + words[length:]


def _find_ngram_hits(
    index: _BenchmarkIndex, words: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word positions, n-gram indices) for hits in the index, in chunks of bounded size."""
    shift = np.uint64(64 - _FILTER_BITS)
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[index.piece_hashes >> shift] = True
    for _, rolling_hashes in _ngram_hashes(words, index.piece_lengths):
        positions = np.flatnonzero(prefilter[rolling_hashes >> shift])
        first_match = np.searchsorted(
            index.piece_hashes, rolling_hashes[positions], "left"
        )
        match_counts = (
            np.searchsorted(index.piece_hashes, rolling_hashes[positions], "right")
            - first_match
        )
        for hit_idx, offset in expand_runs_in_chunks(match_counts, _HITS_AT_ONCE):
            yield positions[hit_idx], first_match[hit_idx] + offset


class _WordPositionIndex:
    """Positional index of sorted keys, each packing a word hash's low bits and its position."""

    def __init__(self, words: np.ndarray):
        self._count = len(words)
        self._keys = np.sort(self._key(words, np.arange(len(words))))

    def is_near(
        self, words: np.ndarray, positions: np.ndarray, tolerance: np.ndarray
    ) -> np.ndarray:
        """Test if each word is within ``tolerance`` of its position, with rare false positives."""
        low = self._key(words, positions - tolerance)
        high = self._key(words, positions + tolerance)
        nearest = self._keys.take(self._keys.searchsorted(low), mode="clip")
        return (low <= nearest) & (nearest <= high)

    def _key(self, words: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return words << self._count.bit_length() | positions.clip(
            0, self._count
        ).astype(np.uint64)


def _may_match(
    index: _BenchmarkIndex,
    position_index: _WordPositionIndex,
    items: np.ndarray,
    aligned_starts: np.ndarray,
) -> np.ndarray:
    """Apply the count filter: given k edits, all but k words must be within k positions of expected."""
    n_missing = np.zeros(len(items), np.int64)
    max_edits = index.budgets[items]
    starts = index.offsets[items]
    for hit_idx, offset in expand_runs_in_chunks(
        index.offsets[items + 1] - starts, _HITS_AT_ONCE
    ):
        is_near = position_index.is_near(
            index.words[starts[hit_idx] + offset],
            aligned_starts[hit_idx] + offset,
            max_edits[hit_idx],
        )
        np.add.at(n_missing, hit_idx[~is_near], 1)
    return n_missing <= max_edits


def _find_candidate_windows(
    index: _BenchmarkIndex, words: np.ndarray, offsets: np.ndarray
) -> list[list[int]]:
    """Return the windows to verify as [text index, item index, start, end], merging overlaps."""
    position_index = _WordPositionIndex(words)
    candidates = set()
    for positions, ngrams in _find_ngram_hits(index, words):
        texts = offsets.searchsorted(positions, "right") - 1
        hits = np.stack(
            [texts, index.piece_items[ngrams], positions - index.piece_starts[ngrams]]
        )
        # Hits from one occurrence are usually consecutive; deduplicate them to avoid repeat checks.
        hits = hits[:, np.diff(hits, prepend=-1).any(axis=0)]
        texts, items, aligned_starts = hits[
            :, _may_match(index, position_index, *hits[1:])
        ]
        sizes = index.offsets[items + 1] - index.offsets[items]
        max_edits = index.budgets[items]
        starts = np.maximum(aligned_starts - max_edits, offsets[texts])
        ends = np.minimum(aligned_starts + sizes + max_edits, offsets[texts + 1])
        candidates.update(zip(*np.stack([texts, items, starts, ends]).tolist()))
    windows: list[list[int]] = []
    for text_idx, item_idx, start, end in sorted(candidates):
        if (
            windows
            and windows[-1][:2] == [text_idx, item_idx]
            and start <= windows[-1][3]
        ):
            windows[-1][3] = max(windows[-1][3], end)
        else:
            windows.append([text_idx, item_idx, start, end])
    return windows


def _match_benchmark_items(index: _BenchmarkIndex) -> Column:
    def match_items(texts: pa.Array) -> pa.Array:
        words = split_normalised_words(texts)
        hashes = words.hashes()
        min_distances: list[dict] = [{} for _ in range(len(texts))]
        for text_idx, item_idx, start, end in _find_candidate_windows(
            index, hashes, sizes_to_offsets(words.counts)
        ):
            pattern = index.words[index.offsets[item_idx] : index.offsets[item_idx + 1]]
            distance = infix_distance(pattern.tolist(), hashes[start:end].tolist())
            if distance <= index.budgets[item_idx]:
                item_id = index.item_ids[item_idx]
                min_distances[text_idx][item_id] = min(
                    distance, min_distances[text_idx].get(item_id, distance)
                )
        match_type = pa.struct({"item_id": pa.int64(), "distance": pa.int32()})
        return pa.array(
            [list(matches.items()) for matches in min_distances], pa.list_(match_type)
        )

    return sort_array(apply_arrow_kernel(match_items, null_to_empty("text"), _MATCHES))
