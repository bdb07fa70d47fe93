"""Byte-level BPE encoding by replaying merges over the corpus, and the matching decoding.

Merges are vectorized across words. Each task concatenates the distinct words in its chunk of the
corpus and builds an inverted index from token pair to positions. It then applies the merges in a
single pass, in rank order. Each merge visits only its indexed positions and indexes the newly
adjacent pairs for later merges. No shuffle is required.
"""

from base64 import b64decode
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from reelwise.llm.corpus import iter_blocks, cache_per_worker, texts
from reelwise.llm.pieces import Pieces, pre_tokenize
from reelwise.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
    slice_by_weight,
    stable_argsort,
    to_binary,
    to_lists,
)

# Sentinel for word boundaries and for the vacated right slot of a merged pair.
_NO_TOKEN = -1

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
_REPLAY_BYTES = 2**24
_DECODE_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by id (equal to their rank), and the merge pair of each multi-byte token."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a rank file in which each line contains a base64-encoded token and its rank."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls.from_ranks({b64decode(token): int(rank) for token, rank in lines})

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Build a vocabulary from a token-to-rank mapping.

        Raises ``ValueError`` if a byte has no token or a longer token cannot be built from merges.
        """
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        by_id = {rank: token for token, rank in ranks.items()}
        merges = [
            (rank, *_find_merge_pair(token, ranks))
            for token, rank in ranks.items()
            if token[1:]
        ]
        return cls(
            tokens=pa.array(
                [by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary()
            ),
            byte_ids=np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            merges=np.array(sorted(merges), np.int64).reshape(-1, 3),
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, replay_bytes: int = _REPLAY_BYTES
) -> DataFrame:
    """Return (doc_id, ids) for every row, with the token ids of each split-pattern match in order.

    No special tokens are used. Null or empty text yields an empty array. Duplicate rows and rows
    with a null id are encoded as usual, and texts are never truncated. Each merge pass covers about
    ``replay_bytes`` of text, which bounds task memory and does not affect the output.
    """
    get_vocab = cache_per_worker(docs.sparkSession, lambda: vocabulary)
    return texts(docs).mapInArrow(
        lambda batches: _encode_partition(batches, get_vocab(), replay_bytes),
        _ENCODED_SCHEMA,
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, replay_bytes: int = _REPLAY_BYTES
) -> DataFrame:
    """Encode and add a ``decoded`` column, using one Python worker per task instead of two."""
    get_vocab = cache_per_worker(docs.sparkSession, lambda: vocabulary)

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded in _encode_partition(batches, get_vocab(), replay_bytes):
            yield encoded.append_column(
                "decoded", _decode_all(encoded["ids"], get_vocab().tokens)
            )

    return texts(docs).mapInArrow(round_trip, f"{_ENCODED_SCHEMA}, decoded binary")


def decode(spark: SparkSession, ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes; null if the array is null or has an invalid id.

    The result is binary because a token sequence may end partway through a multi-byte character.
    """
    tokens = vocabulary.tokens
    get_tokens = cache_per_worker(spark, lambda: tokens)
    return arrow_udf(lambda id_lists: _decode_all(id_lists, get_tokens()), "binary")(
        ids
    )


class MergeReplay:
    """Applies BPE merges to words stored as linked lists of tokens.

    An inverted index maps each pair, keyed by merge rank, to its positions. It uses lazy deletion:
    entries remain when a neighbour changes, and stale ones are skipped when their merge runs.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = from_binary(words)
        self._bounds = offsets + np.arange(len(offsets))
        self._token = np.insert(vocabulary.byte_ids[data], offsets, _NO_TOKEN)
        positions = np.arange(len(self._token), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1

        self._merges = vocabulary.merges
        ranks, left_ids, right_ids = vocabulary.merges.T
        pairs = _pair_keys(left_ids, right_ids)
        order = np.argsort(pairs)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = ranks[order]
        self._index: dict[int, list[np.ndarray]] = defaultdict(list)
        for chunk in np.array_split(positions[:-1], 8):
            self._enter(chunk)

    def run(self) -> pa.ListArray:
        """Apply all merges and return the token ids of each word."""
        for rank, left, right in self._merges.tolist():
            if rank in self._index:
                self._merge(np.concatenate(self._index.pop(rank)), rank, left, right)
        is_token = self._token != _NO_TOKEN
        return to_lists(
            self._token[is_token], lengths_to_offsets(row_sums(is_token, self._bounds))
        )

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs starting at ``positions`` that have a merge rule."""
        pairs = _pair_keys(self._token[positions], self._token[self._after[positions]])
        pair_indices = np.searchsorted(self._pairs, pairs)
        has_merge = self._pairs[pair_indices] == pairs
        ranks = self._ranks[pair_indices[has_merge]]
        order = stable_argsort(ranks)
        ranks = ranks[order]
        positions = positions[has_merge][order]
        for start, stop in pairwise(run_offsets(ranks).tolist()):
            self._index[int(ranks[start])].append(positions[start:stop])

    def _merge(self, positions: np.ndarray, rank: int, left: int, right: int) -> None:
        tokens = self._token
        prev_pos = self._before
        next_pos = self._after
        positions = positions[
            (tokens[positions] == left) & (tokens[next_pos[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.unique(positions))
        right_positions = next_pos[positions]
        tokens[positions], tokens[right_positions] = rank, _NO_TOKEN
        next_pos[positions] = successors = next_pos[right_positions]
        prev_pos[successors] = positions
        self._enter(np.concatenate([prev_pos[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other position in a run of identical tokens, so pairs merge left to right."""
        run_ids = np.cumsum(
            np.append(True, self._after[positions[:-1]] != positions[1:])
        )
        return positions[concat_ranges(0, np.diff(run_offsets(run_ids))) % 2 == 0]


def _pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return left_ids.astype(np.int64) << 32 | right_ids


def _encode_partition(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, replay_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for block in iter_blocks(batches):
        # Copy the ids, because a slice would keep the whole batch of texts in memory.
        buffer.append(
            (pa.concat_arrays([block["doc_id"]]), pre_tokenize(block["text"]))
        )
        buffered_bytes += block.nbytes
        if buffered_bytes >= replay_bytes:
            yield from _encode_buffered_batches(buffer, vocabulary)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from _encode_buffered_batches(buffer, vocabulary)


def _encode_buffered_batches(
    buffer: list[tuple[pa.Array, Pieces]], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    block_words = [pieces.distinct for _, pieces in buffer]
    words = Pieces.of(
        pa.concat_arrays(block_words), lengths_to_offsets(list(map(len, block_words)))
    )
    ids = MergeReplay(words.distinct, vocabulary).run()
    for (doc_ids, pieces), (start, stop) in zip(
        buffer, pairwise(words.offsets), strict=True
    ):
        ids_per_word = ids.take(words.codes[start:stop])
        yield pa.record_batch(
            {"doc_id": doc_ids, "ids": pieces.concatenate(ids_per_word)}
        )


def _decode_all(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    row_slices = slice_by_weight(lengths, _DECODE_BATCH_SIZE)
    return pa.concat_arrays(
        [_decode(id_lists[rows], lengths[rows], tokens) for rows in row_slices]
    )


def _decode(id_lists: pa.Array, lengths: np.ndarray, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(_NO_TOKEN).to_numpy()
    row_offsets = lengths_to_offsets(lengths)
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    data, byte_offsets = from_binary(token_bytes)
    is_invalid = (
        row_sums(token_bytes.is_null().to_numpy(zero_copy_only=False), row_offsets) > 0
    )
    is_invalid |= id_lists.is_null().to_numpy(zero_copy_only=False)
    decoded = to_binary(data, byte_offsets[row_offsets]).cast(pa.binary())
    return decoded.take(pa.array(np.arange(len(id_lists)), mask=is_invalid))


def _find_merge_pair(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Recover a token's merge pair, which rank files omit, by applying lower-ranked merges."""
    rank = ranks[token]
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        pair_ranks = [ranks.get(left + right, rank) for left, right in pairwise(parts)]
        if min(pair_ranks) >= rank:
            raise ValueError(
                f"Token {token!r} does not arise from merges of lower rank"
            )
        index = pair_ranks.index(min(pair_ranks))
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return ranks[parts[0]], ranks[parts[1]]
