"""Build a suffix array over token streams and enumerate long substrings from its LCP intervals."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from marklake.llm.batches import GOLDEN_RATIO_64, expand_runs, mix64, sizes_to_offsets


class Substrings(NamedTuple):
    """Distinct substrings and their occurrences, stored as ``n_places`` contiguous entries each."""

    fingerprints: np.ndarray
    lengths: np.ndarray
    n_streams: np.ndarray
    n_places: np.ndarray
    streams: np.ndarray
    positions: np.ndarray


def suffix_array(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) with its predecessor.

    Ranks are refined by prefix doubling (Manber and Myers, 1993). The ranks from each level then
    determine one bit of the LCP lengths.
    """
    size = len(tokens)
    ranks_by_level = [np.unique(tokens, return_inverse=True)[1]]
    while ranks_by_level[-1].max(initial=0) < size - 1:
        offset = 1 << (len(ranks_by_level) - 1)
        rank_pairs = ranks_by_level[-1] * (size + 1)
        rank_pairs[:-offset] += ranks_by_level[-1][offset:] + 1
        ranks_by_level.append(np.unique(rank_pairs, return_inverse=True)[1])
    order = np.argsort(ranks_by_level.pop())
    lcp = np.zeros(size, np.int64)
    for level in reversed(range(len(ranks_by_level))):
        ranks = np.append(ranks_by_level[level], -1)
        lcp[1:] += (ranks[order[:-1] + lcp[1:]] == ranks[order[1:] + lcp[1:]]) << level
    return order, lcp


def find_long_substrings(
    tokens: np.ndarray, widths: np.ndarray, sizes: np.ndarray, min_width: int
) -> Iterator[Substrings]:
    """Yield the minimal long substrings of concatenated streams, with their occurrences.

    A substring is long if its positive token ``widths`` sum to at least ``min_width``, and minimal
    if dropping its first or last token takes it below that. Minimal substrings cover all longer
    ones, so their counts identify the tokens in long repeats. Counts are additive across calls.
    """
    # Terminate each stream with a unique separator so that common prefixes never span streams.
    ends = np.cumsum(sizes)
    symbols = np.insert(
        np.unique(tokens, return_inverse=True)[1], ends, -1 - np.arange(len(sizes))
    )
    tokens = np.insert(tokens, ends, 0)
    width_offsets = sizes_to_offsets(np.insert(widths, ends, 0))
    starts, lcp = suffix_array(symbols)
    streams, positions = (values[starts] for values in expand_runs(sizes + 1))
    max_lengths = sizes[streams] - positions
    lengths = np.searchsorted(width_offsets, width_offsets[starts] + min_width) - starts
    is_active = lengths <= max_lengths
    while is_active.any():
        # Suffixes that share a prefix are adjacent; a new interval starts where the prefix changes.
        is_interval_start = (lcp < lengths)[is_active]
        interval_ids = np.cumsum(is_interval_start) - 1
        stream_intervals = np.unique(
            interval_ids * len(sizes) + streams[is_active]
        ) // len(sizes)
        yield Substrings(
            fingerprints=_fingerprints(
                tokens,
                starts[is_active][is_interval_start],
                lengths[is_active][is_interval_start],
            ),
            lengths=lengths[is_active][is_interval_start],
            n_streams=np.bincount(stream_intervals),
            n_places=np.bincount(interval_ids),
            streams=streams[is_active],
            positions=positions[is_active],
        )
        lengths += 1
        width_without_first = (
            width_offsets.take(starts + lengths, mode="clip")
            - width_offsets[starts + 1]
        )
        is_active &= (lengths <= max_lengths) & (width_without_first < min_width)


def _fingerprints(
    tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    substring_indices, offsets = expand_runs(lengths)
    token_hashes = mix64(
        tokens[starts[substring_indices] + offsets].view(np.uint64)
        + offsets.view(np.uint64) * GOLDEN_RATIO_64
    )
    return np.add.reduceat(token_hashes, sizes_to_offsets(lengths)[:-1]).view(np.int64)
