"""Byte-level BPE encoding and decoding, with merges vectorized over batches of texts.

Each task deduplicates the words in a batch, so each distinct word is encoded once. An inverted
index maps each token pair to its positions. Merges are then applied in rank order, each to all of
its positions at once, and only the neighboring pairs are reindexed. No text is shuffled, and the
token ids match those of the tiktoken library.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from fleetlens.llm.rows import utf8_bytes, with_computed_columns

# Pre-tokenization pattern used by the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NONE = -1
_TOKEN_ID_DTYPE = np.dtype("<u4")
_ENCODED_SCHEMA = "token_ids binary, n_tokens long"
_BATCH_BYTES, _PLACES_AT_ONCE = 4 * 2**20, 2**18


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE vocabulary indexed by token id: bytes in `tokens`, and merge pairs in `parts`."""

    tokens: pa.Array
    parts: np.ndarray
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return cls.from_ranks(ranks, pattern)

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        """Recover the merges from ranks, which must be contiguous from 0 and cover every byte."""
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("the ranks must run from 0 without gaps")
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte must be a token")
        tokens = sorted(ranks, key=ranks.get)
        merge_pairs = np.array(
            [_find_last_merge(token, ranks) for token in tokens], np.int32
        )
        return cls(pa.array(tokens, pa.binary()), merge_pairs, pattern)

    def encode(self, docs: DataFrame, batch_bytes: int = _BATCH_BYTES) -> DataFrame:
        """Tokenize `text` without truncation, adding `token_ids` and `n_tokens` columns.

        Ids are packed as little-endian uint32, the format trainers read. Null text is treated as
        empty and yields no tokens. There are no special tokens. When identical pairs overlap, the
        leftmost is merged. A row's ids do not depend on other rows or on `batch_bytes`.
        Existing columns with the output names are overwritten. Empty input gives empty output.
        """
        return with_computed_columns(
            docs, [utf8_bytes("text")], self._encode, _ENCODED_SCHEMA, batch_bytes
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode packed `token_ids` into a binary `decoded` column.

        Null is treated as an empty sequence. An out-of-vocabulary id raises an error.
        """
        packed_ids = coalesce("token_ids", lit(b""))
        return with_computed_columns(
            df, [packed_ids], self._decode, "decoded binary", _BATCH_BYTES
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Run `encode` then `decode`, using one Python worker per task instead of two."""

        def encode_and_decode(texts: pa.Array) -> tuple:
            packed_ids, n_tokens = self._encode(texts)
            return packed_ids, n_tokens, *self._decode(packed_ids)

        schema = f"{_ENCODED_SCHEMA}, decoded binary"
        return with_computed_columns(
            docs, [utf8_bytes("text")], encode_and_decode, schema, _BATCH_BYTES
        )

    def _encode(self, texts: pa.Array) -> tuple:
        pretokenize = regex.compile(self.pattern).findall
        words_per_text = pa.chunked_array(
            pa.array(
                [pretokenize(text.decode(errors="replace")) for text in batch],
                pa.list_(pa.binary()),
            )
            for batch in batched(texts.to_pylist(), 64)
        ).combine_chunks()
        words = words_per_text.flatten().dictionary_encode()
        encoded = self._replay(words.dictionary).take(words.indices)
        text_offsets = encoded.offsets.to_numpy()[words_per_text.offsets.to_numpy()]
        ids = encoded.values.to_numpy().astype(_TOKEN_ID_DTYPE)
        packed_ids = [ids[start:end].tobytes() for start, end in pairwise(text_offsets)]
        return pa.array(packed_ids, pa.binary()), np.diff(text_offsets)

    def _decode(self, packed_ids: pa.Array) -> tuple:
        ids_per_row = [
            np.frombuffer(row, _TOKEN_ID_DTYPE) for row in packed_ids.to_pylist()
        ]
        ids = pa.array(ids_per_row, pa.list_(pa.uint32()))
        token_bytes = pa.ListArray.from_arrays(
            ids.offsets, self.tokens.take(ids.values)
        )
        return (pc.binary_join(token_bytes, b""),)

    def _replay(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, merging over doubly linked lists stored in flat arrays."""
        word_offsets = np.append(0, np.cumsum(pc.binary_length(words).to_numpy()))
        byte_to_id = pc.index_in(
            [bytes([byte]) for byte in range(256)], self.tokens
        ).to_numpy()
        # Pointers past a word boundary refer to a trailing sentinel, which holds no token.
        word_bytes = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
        ids = np.append(byte_to_id[word_bytes], np.int32(_NONE))
        positions = np.arange(len(ids), dtype=np.int32)
        prev_pos, next_pos = positions - 1, positions + 1
        prev_pos[word_offsets] = next_pos[word_offsets - 1] = _NONE

        pair_index = _PairIndex(self.parts)
        for batch in np.array_split(positions, len(positions) // _PLACES_AT_ONCE + 1):
            pair_index.add(batch, ids[batch], ids[next_pos[batch]])
        while pair_index:
            rank, positions = pair_index.pop()
            left, right = self.parts[rank]
            positions = positions[
                (ids[positions] == left) & (ids[next_pos[positions]] == right)
            ]
            if left == right:
                positions = _drop_overlapping_pairs(np.unique(positions), next_pos)
            if not len(positions):
                continue
            right_positions = next_pos[positions]
            ids[positions], ids[right_positions] = rank, _NONE
            next_pos[positions] = next_pos[right_positions]
            prev_pos[next_pos[positions]] = positions
            to_reindex = np.concatenate([prev_pos[positions], positions])
            pair_index.add(to_reindex, ids[to_reindex], ids[next_pos[to_reindex]])

        token_positions = np.flatnonzero(ids != _NONE)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_positions, word_offsets).astype("i4"),
            ids[token_positions],
        )


class _PairIndex:
    """An inverted index from mergeable token pairs to their positions, popped in rank order."""

    def __init__(self, merge_pairs: np.ndarray) -> None:
        merge_ranks = np.flatnonzero(merge_pairs[:, 0] != _NONE)
        keys = self._key(merge_pairs[merge_ranks, 0], merge_pairs[merge_ranks, 1])
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = merge_ranks[order]
        self._places: dict[int, list[np.ndarray]] = {}
        self._waiting: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._waiting)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def add(self, positions: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        """Index the mergeable token pairs that start at `positions`."""
        keys = self._key(left, right)
        key_indices = self._keys.searchsorted(keys)
        is_mergeable = self._keys[key_indices] == keys
        ranks = self._ranks[key_indices[is_mergeable]]
        order = ranks.argsort()
        ranks = ranks[order]
        positions = positions[is_mergeable][order]
        group_starts = (ranks[1:] != ranks[:-1]).nonzero()[0] + 1
        for start, end in pairwise(
            [0, *group_starts.tolist(), len(ranks)] if len(ranks) else []
        ):
            rank = int(ranks[start])
            if rank not in self._places:
                heapq.heappush(self._waiting, rank)
            self._places.setdefault(rank, []).append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Pop the lowest pending rank and its positions, which may be stale after other merges."""
        rank = heapq.heappop(self._waiting)
        return rank, np.concatenate(self._places.pop(rank))


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other position in each run of identical tokens. `positions` must be sorted."""
    indices = np.arange(len(positions))
    run_start = indices.copy()
    run_start[1:][next_pos[positions[:-1]] == positions[1:]] = 0
    return positions[(indices - np.maximum.accumulate(run_start)) % 2 == 0]


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Find the pair that merges into `token` by applying lower-ranked merges to its bytes.

    Wherever the token forms, no earlier merge crosses its boundaries, so the pair is the same.
    """
    token_rank = ranks[token]
    parts = [token[pos : pos + 1] for pos in range(len(token))]
    while len(parts) > 2:
        rank, pos = min(
            (ranks.get(a + b, token_rank), i)
            for i, (a, b) in enumerate(pairwise(parts))
        )
        if rank >= token_rank:
            raise ValueError(f"token {token_rank} is not a merge of two earlier tokens")
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else (_NONE, _NONE)
