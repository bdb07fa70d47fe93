"""Compute word shingles of texts as sorted sets of 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.llm.pieces import fingerprints, split_words
from reelwise.llm.ragged import lengths_to_offsets, concat_ranges, row_sums

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets of each text's distinct word shingles, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words yields a single shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    # Zero-pad each text to complete short shingles and keep them from spanning two texts.
    starts = words.offsets[:-1] + shingle_size * np.arange(len(texts))
    padded = np.zeros(len(words.codes) + shingle_size * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, word_counts)] = fingerprints(words.distinct).view(
        np.uint64
    )[words.codes]
    window_hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for position in range(shingle_size):
        window_hashes += padded[position : position + len(window_hashes)]
        window_hashes *= _MULTIPLIER
        window_hashes ^= window_hashes >> 29

    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    hashes = window_hashes.view(np.int64)[concat_ranges(starts, shingle_counts)]
    offsets = lengths_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    return hashes[is_first_occurrence[:-1]], lengths_to_offsets(
        row_sums(is_first_occurrence[:-1], offsets)
    )
