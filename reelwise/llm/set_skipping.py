"""Exact Jaccard similarity join within a task, using set-relation skipping (Wang et al., 2017).

Index-level skipping: each inverted list is split into blocks of equal-size sets, sorted by the
token's position in each set. Once an entry's position is too late to reach the required overlap,
the same holds for the rest of the block, which is skipped.

Answer-level skipping: only a few pivot sets probe the index. A set that is highly similar to a
pivot reuses the pivot's overlap counts and adjusts them for the few tokens that differ.

All thresholds are integer percentages to avoid rounding errors in comparisons.
"""

from collections.abc import Iterator

import numpy as np

from reelwise.llm.ragged import (
    LOW_32,
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    row_sums,
    run_offsets,
)


class SkippingIndex:
    """Inverted index over non-empty sets, built from each set's distinct values and offsets."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.sizes = np.diff(offsets)
        self._offsets = offsets
        set_ids = row_indices(offsets)
        _, tokens, frequencies = np.unique(
            values, return_inverse=True, return_counts=True
        )
        frequency_ranks = np.argsort(np.argsort(frequencies, kind="stable"))
        self._tokens = np.sort(set_ids << 32 | frequency_ranks[tokens]) & LOW_32
        self._lists = lengths_to_offsets(np.sort(frequencies))

        positions = np.arange(len(set_ids)) - offsets[set_ids]
        block_keys = self._tokens << 32 | self.sizes[set_ids]
        order = np.lexsort((positions, block_keys))
        self._entries = set_ids[order]
        self._blocks = run_offsets(block_keys[order])
        self._block_keys = block_keys[order[self._blocks[:-1]]]
        self._places = row_indices(self._blocks) << 32 | positions[order]
        self.probes = self.entries_read = 0

    def answers(
        self, query_mask: np.ndarray, threshold_pct: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set in ``query_mask`` with all others at least ``threshold_pct`` similar to it.

        Jaccard distance satisfies the triangle inequality, so probing with the threshold lowered
        by ``radius`` finds every match for every set within that distance of the pivot.
        """
        radius = min(100 - threshold_pct, threshold_pct // 2)
        is_pending = query_mask.copy()
        # Sets of frequent tokens are central to their clusters, so they make the best pivots.
        mean_frequency = (
            row_sums(np.diff(self._lists)[self._tokens], self._offsets) / self.sizes
        )
        for pivot in np.argsort(-mean_frequency, kind="stable"):
            if not is_pending[pivot]:
                continue
            candidates = self._candidates(pivot, threshold_pct - radius)
            overlaps = self._overlaps(pivot, candidates)
            neighbors = candidates[
                is_pending[candidates]
                & self._similar(pivot, candidates, overlaps, 100 - radius)
            ]
            is_pending[neighbors] = False
            for neighbor in neighbors:
                neighbor_overlaps = (
                    overlaps + self._corrections(pivot, neighbor)[candidates]
                )
                is_match = self._similar(
                    neighbor, candidates, neighbor_overlaps, threshold_pct
                ) & (candidates != neighbor)
                yield neighbor, candidates[is_match]

    def _set(self, set_id: int) -> np.ndarray:
        return self._tokens[self._offsets[set_id] : self._offsets[set_id + 1]]

    def _candidates(self, set_id: int, threshold_pct: int) -> np.ndarray:
        """Return the sets passing the prefix, size and position filters, including ``set_id``."""
        size = int(self.sizes[set_id])
        min_size = -(-threshold_pct * size // 100)
        prefix = self._set(set_id)[: size - min_size + 1]
        max_sizes = (size - np.arange(len(prefix))) * (
            100 + threshold_pct
        ) // threshold_pct - size
        start_blocks = np.searchsorted(self._block_keys, prefix << 32 | min_size)
        stop_blocks = np.searchsorted(
            self._block_keys, (prefix << 32) + max_sizes, "right"
        )
        blocks = concat_ranges(start_blocks, np.maximum(stop_blocks - start_blocks, 0))

        candidate_sizes = self._block_keys[blocks] & LOW_32
        min_overlaps = -(
            -threshold_pct * (size + candidate_sizes) // (100 + threshold_pct)
        )
        stops = np.searchsorted(
            self._places, (blocks << 32) + candidate_sizes - min_overlaps, "right"
        )
        entry_indices = concat_ranges(
            self._blocks[blocks], stops - self._blocks[blocks]
        )
        self.probes, self.entries_read = self.probes + 1, self.entries_read + len(
            entry_indices
        )
        return np.flatnonzero(np.bincount(self._entries[entry_indices]))

    def _overlaps(self, set_id: int, candidates: np.ndarray) -> np.ndarray:
        is_query_token = np.zeros(len(self._lists), bool)
        is_query_token[self._set(set_id)] = True
        tokens = self._tokens[
            concat_ranges(self._offsets[candidates], self.sizes[candidates])
        ]
        return row_sums(
            is_query_token[tokens], lengths_to_offsets(self.sizes[candidates])
        )

    def _corrections(self, pivot: int, neighbor: int) -> np.ndarray:
        """Return each set's overlap with ``neighbor`` minus its overlap with ``pivot``."""
        old, new = self._set(pivot), self._set(neighbor)
        return self._holders(_find_missing_tokens(old, new)) - self._holders(
            _find_missing_tokens(new, old)
        )

    def _holders(self, tokens: np.ndarray) -> np.ndarray:
        starts = self._lists[tokens]
        entries = self._entries[concat_ranges(starts, self._lists[tokens + 1] - starts)]
        return np.bincount(entries, minlength=len(self.sizes))

    def _similar(
        self,
        set_id: int,
        candidates: np.ndarray,
        overlaps: np.ndarray,
        threshold_pct: int,
    ) -> np.ndarray:
        return 100 * overlaps >= threshold_pct * (
            self.sizes[set_id] + self.sizes[candidates] - overlaps
        )


def _find_missing_tokens(sorted_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return tokens[
        sorted_tokens.take(np.searchsorted(sorted_tokens, tokens), mode="clip")
        != tokens
    ]
