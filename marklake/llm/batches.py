"""Running numpy code over a column, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

MAX_SLICE_BYTES = 2 << 20

# An odd constant with well-spread bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Have the session send Python about a slice at a time; by default both sides buffer 64 MB."""
    spark.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", 3 * MAX_SLICE_BYTES // 4
    )


def apply_arrow_kernel(
    kernel: Callable[[pa.Array], pa.Array], column: Column, result_type: str
) -> Column:
    """Apply ``kernel``, which returns one value per value, to ``bounded_slices`` of a column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, bounded_slices(batch))
        # The process outlives its task, and would keep this memory from the next one.
        pa.default_memory_pool().release_unused()

    apply.__name__ = getattr(kernel, "__name__", "kernel")
    return arrow_udf(apply, result_type)(column)


def bounded_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Consecutive parts of at most ``SLICE_BYTES``; a single larger value stays whole."""
    if len(values) <= 1 or values.nbytes <= MAX_SLICE_BYTES:
        yield values
    else:
        yield from bounded_slices(values[: len(values) // 2])
        yield from bounded_slices(values[len(values) // 2 :])


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """An Arrow struct array with the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(sizes: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """``values`` cut into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given sizes begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive runs of the given sizes: its run, and its place in that."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - sizes_to_offsets(sizes)[run]


def expand_runs_in_chunks(
    sizes: np.ndarray, most: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``expand`` for at most so many elements at a time, however long the runs are."""
    offsets = sizes_to_offsets(sizes)
    for first in range(0, offsets[-1], most):
        elements = np.arange(first, min(first + most, offsets[-1]))
        run = offsets.searchsorted(elements, "right") - 1
        yield run, elements - offsets[run]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, by the finaliser of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_bytes(values: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_strings(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    return hash_bytes(values.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist())


class Words(NamedTuple):
    """The words of several texts, one text after another, as ``codes`` into a ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split texts at ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    owners = pc.list_parent_indices(lists).filter(is_word).to_numpy()
    coded = words.filter(is_word).dictionary_encode()
    counts = np.bincount(owners, minlength=len(texts))
    return Words(coded.dictionary, coded.indices.to_numpy(), counts)


def split_normalised_words(texts: pa.Array) -> Words:
    """Lower-case runs of letters and digits; in scripts without spaces, single characters."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN\pM ]+", " ")
    unspaced_script = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
    return split_words(pc.replace_substring_regex(spaced, unspaced_script, r" \0 "))
