"""Byte-level BPE encoding and decoding with a ranked vocabulary.

Text is split into pre-tokens, which are encoded in two steps. A minimal perfect hash resolves those
already in the vocabulary. The rest are merged pair by pair, lowest rank first, using a heap over a
linked list of their bytes. Encoding and decoding each take a single pass without a shuffle.
"""

import base64
from array import array
from collections.abc import Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marklake.llm.batches import (
    hash_bytes,
    list_array,
    struct_array,
    apply_arrow_kernel,
)
from marklake.llm.columns import null_to_empty, build_struct, with_struct_fields
from marklake.llm.perfect_hash import PerfectHash, build_perfect_hash

# The pre-tokenization pattern that the 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each task caches token ids by pre-token and clears the cache once it exceeds this size.
_MEMO_BYTES = 80 << 20
_BYTES_PER_MEMO_ENTRY = 140


class Vocabulary(NamedTuple):
    """Tokenizer lookup tables. A token's id is also its merge rank."""

    pattern: str
    tokens: pa.Array
    whole_tokens: PerfectHash
    id_of_slot: np.ndarray
    id_of_byte: list[int]
    merges: np.ndarray

    def decode_ids(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten()
        is_in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        token_lists = list_array(
            sizes, self.tokens.take(pc.if_else(is_in_range, ids, None))
        )
        return pc.if_else(id_lists.is_valid(), pc.binary_join(token_lists, b""), None)


def build_vocabulary(
    ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Index a ranked vocabulary. It must contain all 256 single bytes; ranks may have gaps."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    if len(tokens_by_id) != len(ranks):
        raise ValueError("two tokens have the same rank")
    token_hashes = hash_bytes(list(ranks))
    whole_tokens = build_perfect_hash(token_hashes)
    id_of_slot = np.empty(len(ranks), np.int32)
    id_of_slot[whole_tokens.slots(token_hashes)] = list(ranks.values())
    merges = [
        (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
        for token, rank in ranks.items()
        for split_pos in range(1, len(token))
        if token[:split_pos] in ranks and token[split_pos:] in ranks
    ]
    return Vocabulary(
        pattern=pattern,
        tokens=pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        ),
        whole_tokens=whole_tokens,
        id_of_slot=id_of_slot,
        id_of_byte=[ranks[bytes([byte])] for byte in range(256)],
        merges=np.array(merges, np.int32).reshape(-1, 3),
    )


def read_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a file with one base64 token and its rank per line. Only the driver needs the file."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return build_vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, without truncation or special tokens.

    Null and empty texts produce no ids. All rows, including duplicates, and all other columns are
    preserved. An existing ``token_ids`` column is overwritten.
    """
    ids = apply_arrow_kernel(
        Encoder(vocabulary).encode_texts, null_to_empty("text"), "array<int>"
    )
    return with_struct_fields(documents, build_struct(token_ids=ids))


def decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The result is null if the array is null or contains a null or unknown id. All rows and all other
    columns are preserved. An existing ``decoded`` column is overwritten.
    """
    decoded = apply_arrow_kernel(vocabulary.decode_ids, col("token_ids"), "binary")
    return with_struct_fields(documents, build_struct(decoded=decoded))


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single UDF, using one Python worker per task instead of two."""
    encoder = Encoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder.encode_texts(texts)
        return struct_array(token_ids=ids, decoded=vocabulary.decode_ids(ids))

    schema = "token_ids array<int>, decoded binary"
    return with_struct_fields(
        documents, apply_arrow_kernel(encode_and_decode, null_to_empty("text"), schema)
    )


class Encoder:
    """Per-task BPE encoder that caches the packed token ids of each pre-token."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        # An out-of-range sentinel id marks pre-token boundaries and positions consumed by a merge.
        self._nothing = len(vocabulary.tokens)
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        pre_tokenize = regex.compile(self._vocabulary.pattern).findall
        # By default the GIL is released and reacquired for every match.
        pre_tokens = [
            pre_tokenize(text, concurrent=False) for text in texts.to_pylist()
        ]
        if self._memo_bytes > _MEMO_BYTES:
            self._memo, self._memo_bytes = {}, 0
        self._look_up(list(set().union(*pre_tokens).difference(self._memo)))
        packed_ids = [
            b"".join(map(self._memo.__getitem__, pieces)) for pieces in pre_tokens
        ]
        sizes = np.array([len(ids) // 4 for ids in packed_ids])
        return list_array(sizes, np.frombuffer(b"".join(packed_ids), np.int32))

    @cached_property
    def _merges(self) -> list[dict[int, int]]:
        """Merged token ids indexed by left id, then right id. Built lazily in the task."""
        merges: list[dict[int, int]] = [{} for _ in range(self._nothing + 1)]
        for left_id, right_id, merged_id in zip(*self._vocabulary.merges.T.tolist()):
            merges[left_id][right_id] = merged_id
        return merges

    def _look_up(self, pre_tokens: list[str]) -> None:
        vocabulary = self._vocabulary
        pieces = [pre_token.encode() for pre_token in pre_tokens]
        candidate_ids = vocabulary.id_of_slot[
            vocabulary.whole_tokens.slots(hash_bytes(pieces))
        ]
        hits = pc.equal(
            vocabulary.tokens.take(candidate_ids), pa.array(pieces, pa.binary())
        ).to_pylist()
        for pre_token, piece, candidate_id, hit in zip(
            pre_tokens, pieces, candidate_ids.tolist(), hits
        ):
            ids = array("i", [candidate_id] if hit else self._merge(piece)).tobytes()
            self._memo[pre_token] = ids
            self._memo_bytes += _BYTES_PER_MEMO_ENTRY + len(piece) + len(ids)

    def _merge(self, piece: bytes) -> list[int]:
        """Merge adjacent tokens until no merge applies, lowest rank first and leftmost on ties.

        ``pair_ranks`` holds the rank of the pair starting at each position. A heap entry packs a
        rank and a position into one integer, and becomes stale when that position's rank changes.
        """
        merges = self._merges
        sentinel = self._nothing
        size = len(piece)
        ids = [*map(self._vocabulary.id_of_byte.__getitem__, piece), sentinel]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        pair_ranks = list(map(dict.get, map(merges.__getitem__, ids), ids[1:]))
        heap = [
            rank * size + pos for pos, rank in enumerate(pair_ranks) if rank is not None
        ]
        heapify(heap)
        while heap:
            merged_id, pos = divmod(heappop(heap), size)
            if pair_ranks[pos] != merged_id:
                continue
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos], pair_ranks[removed_pos] = (
                merged_id,
                sentinel,
                None,
            )
            left, right = prev_pos[pos], next_pos[removed_pos]
            next_pos[pos], prev_pos[right] = right, pos
            pair_ranks[left] = rank = merges[ids[left]].get(merged_id)
            if rank is not None:
                heappush(heap, rank * size + left)
            pair_ranks[pos] = rank = merges[merged_id].get(ids[right])
            if rank is not None:
                heappush(heap, rank * size + pos)
        return [token_id for token_id in ids if token_id != sentinel]
