"""Per-task kernels for near-duplicate detection: shingle, sketch, estimate and verify."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from marklake.llm.batches import (
    GOLDEN_RATIO_64,
    list_array,
    mix64,
    sizes_to_offsets,
    split_words,
    struct_array,
)
from marklake.llm.set_sketch import compare_sketches, sketch_sets


class SimilarityConfig(NamedTuple):
    """Shingle size, Jaccard threshold and LSH banding parameters for near-duplicate detection.

    With the defaults, the probability that a pair shares no band is 1 in 400,000 at the threshold
    and 1 in 200 million at 80 percent similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    registers_per_band: int = 5

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each text as sorted 64-bit hashes."""
        words = split_words(pc.ascii_lower(texts))
        # Zero-pad each text so that shingles never span texts and short texts get a full shingle.
        starts = sizes_to_offsets(words.counts + self.shingle_words)
        ends = np.repeat(np.cumsum(words.counts), self.shingle_words)
        hashes = padded = np.insert(words.hashes(), ends, 0)
        for offset in range(1, self.shingle_words):
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + padded[offset:]
        hashes = mix64(hashes).view(np.int64)
        sizes = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        return [
            _deduplicate_sorted(hashes[start : start + size])
            for start, size in zip(starts, sizes)
        ]

    def list_shingles(self, texts: pa.Array) -> pa.Array:
        """Return ``shingle_sets`` as an Arrow list array."""
        sets = self.shingle_sets(texts)
        return list_array(
            np.array([len(shingles) for shingles in sets]), np.concatenate(sets)
        )

    def sketch_texts(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``n_shingles``, 128-bit shingle set ``fingerprint`` and ``sketch``."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        n_registers = self.bands * self.registers_per_band
        sketches = sketch_sets(np.concatenate(sets).view(np.uint64), sizes, n_registers)
        return struct_array(
            n_shingles=sizes,
            fingerprint=pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
            ),
            sketch=pa.array([sketch.tobytes() for sketch in sketches], pa.binary()),
        )

    def confirm_pairs(self, pairs: pa.StructArray) -> pa.Array:
        """Return whether each pair of (text, n_shingles, sketch) structs is a near duplicate."""
        sides = pairs.flatten()
        comparison = compare_sketches(
            *(_unpack_sketches(side.field("sketch")) for side in sides),
            *(side.field("n_shingles").to_numpy() for side in sides),
        )
        is_match = comparison.may_reach(self.percent / 100)
        if is_match.any():
            sets = [
                self.shingle_sets(side.field("text").filter(is_match)) for side in sides
            ]
            is_match[is_match] = list(map(self.is_link, *sets))
        return pa.array(is_match)

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return spanning forest edges (a, b) for the components linked by a tile's two blocks."""
        sketches = _unpack_sketches(tile["sketch"])
        sizes = tile["n_shingles"].to_numpy()
        sets = tile["shingles"].to_numpy()
        blocks = tile["block"].to_numpy()
        components = tile["component"].to_numpy().copy()
        in_high_block = blocks == tile["high"][0].as_py()
        edges = []
        for i in np.flatnonzero(blocks == tile["low"][0].as_py()):
            in_high_block[i] = False
            candidates = np.flatnonzero(in_high_block & (components != components[i]))
            if not candidates.size:
                continue
            comparison = compare_sketches(
                sketches[i], sketches[candidates], sizes[i], sizes[candidates]
            )
            for j in candidates[comparison.may_reach(self.percent / 100)]:
                if components[j] != components[i] and self.is_link(sets[i], sets[j]):
                    edges.append((components[i], components[j]))
                    components[components == components[j]] = components[i]
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])

    def is_link(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        n_common = len(np.intersect1d(first, second, assume_unique=True))
        return 100 * n_common >= self.percent * (len(first) + len(second) - n_common)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _unpack_sketches(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.uint16).reshape(
        len(packed), -1
    )
