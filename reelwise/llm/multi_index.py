"""Exact Hamming k-NN search within one shard, using multi-index hashing (Norouzi et al., 2012).

Binary codes are split into m segments, each with its own hash table. Search step s probes table
s mod m at radius s div m. Any code not seen by step s is at Hamming distance at least s + 1 from
the query, so a query terminates once its kth verified distance is at most s.
"""

import math
from itertools import pairwise

import numpy as np

from reelwise.llm.ragged import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    slice_by_weight,
    stable_argsort,
)

# Segments have about log2(number of codes) bits, so each bucket holds about one code.
_SEGMENT_BITS = (4, 20)
_LOOKUP_BATCH_SIZE = 2**19


class MultiIndex:
    """Per-segment hash tables over ``codes``, a byte matrix with one code per row."""

    def __init__(self, codes: np.ndarray):
        self._size = len(codes)
        self._bits = 8 * codes.shape[1]
        self._words = _to_uint64_words(codes)
        n_segments = math.ceil(
            self._bits / np.clip(self._size.bit_length(), *_SEGMENT_BITS)
        )
        self._segments = list(
            pairwise(i * self._bits // n_segments for i in range(n_segments + 1))
        )
        self._tables = []
        for start, stop in self._segments:
            keys = _extract_segment(codes, start, stop)
            bucket_sizes = np.bincount(keys, minlength=1 << (stop - start))
            self._tables.append(
                (stable_argsort(keys), lengths_to_offsets(bucket_sizes))
            )
        self.verified = 0

    def nearest(
        self, queries: np.ndarray, k: int, max_distances: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and row indices of each query's ``k`` nearest codes.

        Ties are broken by lowest row index. ``max_distances`` limits each query's search radius;
        result slots left unfilled have a distance greater than that limit.
        """
        max_distances = (
            np.full(len(queries), self._bits)
            if max_distances is None
            else max_distances
        )
        # Each result is encoded as one integer: distance * number of codes + row index.
        top_k = np.repeat(
            (max_distances[:, None] + 1) * self._size, min(k, self._size), axis=1
        )
        query_words = _to_uint64_words(queries)
        active_ids = np.arange(len(queries))
        for step in range(self._bits + 1):
            radius, table_index = divmod(step, len(self._segments))
            start, stop = self._segments[table_index]
            flip_masks = np.flatnonzero(
                np.bitwise_count(np.arange(1 << (stop - start))) == radius
            )
            for batch in slice_by_weight(
                np.full(len(active_ids), len(flip_masks)), _LOOKUP_BATCH_SIZE
            ):
                query_ids = active_ids[batch]
                buckets = (
                    _extract_segment(queries[query_ids], start, stop)[:, None]
                    ^ flip_masks
                )
                self._verify(top_k, query_words, query_ids, table_index, buckets)
            distance_bounds = np.minimum(
                top_k[active_ids, -1] // self._size, max_distances[active_ids]
            )
            active_ids = active_ids[distance_bounds > step]
            if not len(active_ids):
                break
        return np.divmod(top_k, self._size)

    def _verify(
        self,
        top_k: np.ndarray,
        query_words: np.ndarray,
        query_ids: np.ndarray,
        table_index: int,
        buckets: np.ndarray,
    ) -> None:
        """Compute distances to the codes in each query's ``buckets`` and update ``top_k``."""
        order, offsets = self._tables[table_index]
        starts = offsets[buckets]
        bucket_sizes = offsets[buckets + 1] - starts
        candidate_counts = bucket_sizes.sum(axis=1)
        for batch in slice_by_weight(
            candidate_counts * query_words.shape[1], _LOOKUP_BATCH_SIZE
        ):
            rows = order[
                concat_ranges(starts[batch].ravel(), bucket_sizes[batch].ravel())
            ]
            row_query_ids = np.repeat(query_ids[batch], candidate_counts[batch])
            differing_bits = np.bitwise_count(
                self._words[rows] ^ query_words[row_query_ids]
            )
            results = differing_bits.sum(axis=1, dtype=np.int64) * self._size + rows
            is_better = results < top_k[row_query_ids, -1]
            self._merge(top_k, row_query_ids[is_better], results[is_better])
            self.verified += len(rows)

    def _merge(
        self, top_k: np.ndarray, query_ids: np.ndarray, results: np.ndarray
    ) -> None:
        stride = (self._bits + 2) * self._size
        updated_ids = np.unique(query_ids)
        merged = np.union1d(
            updated_ids[:, None] * stride + top_k[updated_ids],
            query_ids * stride + results,
        )
        query_ids, results = np.divmod(merged, stride)
        ranks = concat_ranges(0, np.diff(run_offsets(query_ids)))
        in_top_k = ranks < top_k.shape[1]
        top_k[query_ids[in_top_k], ranks[in_top_k]] = results[in_top_k]


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)


def _extract_segment(codes: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Return bits ``[start, stop)`` of each code as an integer."""
    segment_bytes = codes[:, start // 8 : (stop + 7) // 8].astype(np.int64)
    packed = segment_bytes @ (1 << 8 * np.arange(segment_bytes.shape[1]))
    return packed >> start % 8 & (1 << (stop - start)) - 1
