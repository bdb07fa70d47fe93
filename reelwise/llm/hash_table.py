"""A compact hash table with vectorized batch lookups, and a token id cache built on it.

Keys are 64-bit fingerprints; the original strings are not stored. With two million entries, the
probability that a lookup hits a fingerprint collision is about 1 in 10^13.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from reelwise.llm.pieces import fingerprints, merge_by_mask
from reelwise.llm.ragged import from_lists, lengths_to_offsets, concat_ranges, to_lists

# Average number of token ids allocated per cache entry.
_IDS_PER_ENTRY = 6


class FingerprintTable:
    """Linear-probing hash table mapping up to ``capacity`` fingerprints to insertion indices."""

    def __init__(self, capacity: int):
        self.size = 0
        self._keys = np.zeros(capacity + 1, np.int64)
        self._slots = np.zeros(2 << max(capacity - 1, 1).bit_length(), np.int32)

    @classmethod
    def of(cls, keys: np.ndarray) -> "FingerprintTable":
        """Build a table containing exactly the given keys, which must be distinct."""
        table = cls(len(keys))
        table.add(keys)
        return table

    def add(self, keys: np.ndarray) -> None:
        """Add distinct keys that are not yet in the table."""
        entries = self.size + 1 + np.arange(len(keys))
        self._keys[entries] = keys
        self.size += len(keys)
        slots = self._wrap(keys)
        while len(entries):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = entries[is_free]
            is_collision = self._slots[slots] != entries
            entries = entries[is_collision]
            slots = self._wrap(slots[is_collision] + 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the insertion index of each key, or -1 if it is missing."""
        slots = self._wrap(keys)
        entries = self._slots[slots]
        collisions = np.flatnonzero((entries > 0) & (self._keys[entries] != keys))
        while len(collisions):
            slots[collisions] = self._wrap(slots[collisions] + 1)
            entries[collisions] = probed = self._slots[slots[collisions]]
            collisions = collisions[
                (probed > 0) & (self._keys[probed] != keys[collisions])
            ]
        return entries - 1

    def _wrap(self, slots: np.ndarray) -> np.ndarray:
        return slots & (len(self._slots) - 1)


class IdCache:
    """Cache of the token ids that ``encode`` returns for each string. Cleared when full."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], capacity: int = 2**21
    ):
        self._encode = encode
        self._capacity = capacity
        self._table = FingerprintTable(capacity)
        self._offsets = np.zeros(capacity + 1, np.int32)
        self._ids = np.zeros(capacity * _IDS_PER_ENTRY, np.int32)

    def __call__(self, strings: pa.Array) -> pa.ListArray:
        """Return the token ids for each of ``strings``, which must be distinct."""
        keys = fingerprints(strings)
        entries = self._table.find(keys)
        is_cached = entries >= 0
        starts = self._offsets[entries[is_cached]]
        lengths = self._offsets[entries[is_cached] + 1] - starts
        cached_ids = to_lists(
            self._ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )
        new_ids = self._encode(strings.filter(~is_cached))
        self._remember(keys[~is_cached], *from_lists(new_ids))
        return merge_by_mask(is_cached, cached_ids, new_ids)

    def _remember(self, keys: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        size = self._table.size
        write_offset = int(self._offsets[size])
        if size + len(keys) > self._capacity or write_offset + len(ids) > len(
            self._ids
        ):
            self._table = FingerprintTable(self._capacity)
            return
        self._ids[write_offset : write_offset + len(ids)] = ids
        self._offsets[size : size + len(offsets)] = write_offset + offsets
        self._table.add(keys)
