"""Hash the character n-grams of words and sum their embeddings per text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.llm.pieces import as_objects, split_words
from reelwise.llm.ragged import lengths_to_offsets, row_sums

BUCKET_BITS = 18
MAX_NGRAM_LENGTH = 4

# Padding bucket for positions where no n-gram starts. Its embedding must remain zero.
NO_SUBWORD = 0

_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARACTERS_PER_BATCH = 2**16


def normalize_letters(strings: pa.Array) -> pa.Array:
    """Lowercase, then replace each run of anything but letters and combining marks with a space."""
    return pc.replace_substring_regex(pc.utf8_lower(strings), r"[^\pL\pM]+", " ")


def to_code_points(words: list[str]) -> np.ndarray:
    """Return the code points of the words, padding each word with a space on both sides."""
    return np.frombuffer(f" {'  '.join(words)} ".encode("utf-32-le"), np.uint32)


def subword_ids(code_points: np.ndarray) -> np.ndarray:
    """Return the hash bucket for each n-gram length and start position.

    N-grams never span multiple words, but may include a word's surrounding spaces.
    """
    bucket_ids = np.full((MAX_NGRAM_LENGTH, len(code_points)), NO_SUBWORD, np.uint32)
    padded = np.append(code_points, np.full(MAX_NGRAM_LENGTH, ord(" "), np.uint32))
    is_letter = padded != ord(" ")
    hashes = np.zeros(len(code_points), np.uint32)
    is_valid = is_letter[: len(code_points)]
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes ^ hashes >> 15 ^ padded[offset:][: len(code_points)]
        ) * _MULTIPLIER
        if offset == 1:
            is_valid = is_valid | is_letter[1:][: len(code_points)]
        elif offset > 1:
            is_valid = is_valid & is_letter[offset - 1 :][: len(code_points)]
        bucket_ids[offset] = np.maximum(hashes >> (32 - BUCKET_BITS), 1) * is_valid
    return bucket_ids


def sum_vectors(texts: pa.Array, embeddings: np.ndarray) -> np.ndarray:
    """Sum the rows of ``embeddings`` that each text's n-grams hash to."""
    raw_words = split_words(texts)
    normalized_words = split_words(normalize_letters(raw_words.distinct))
    code_points = to_code_points(as_objects(normalized_words.distinct))
    offsets = lengths_to_offsets(
        pc.utf8_length(normalized_words.distinct).to_numpy() + 2
    )
    word_vectors = np.zeros(
        (len(normalized_words.distinct), embeddings.shape[1]), embeddings.dtype
    )
    for start in range(0, offsets[-1], _CHARACTERS_PER_BATCH):
        stop = min(start + _CHARACTERS_PER_BATCH, offsets[-1])
        bucket_ids = subword_ids(code_points[start : stop + MAX_NGRAM_LENGTH])[
            :, : stop - start
        ]
        word_start = np.searchsorted(offsets, start, "right") - 1
        word_stop = np.searchsorted(offsets, stop)
        batch_offsets = (
            np.clip(offsets[word_start : word_stop + 1], start, stop) - start
        )
        word_vectors[word_start:word_stop] += row_sums(
            embeddings.take(bucket_ids, axis=0).sum(axis=0), batch_offsets
        )
    return raw_words.total(normalized_words.total(word_vectors))
