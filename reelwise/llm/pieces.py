"""Split texts into dictionary-encoded words or pre-tokens.

Words repeat often in natural text, so operators run expensive computations once per distinct piece
in a block, then map the results back to the texts with vectorized operations.
"""

from itertools import chain
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split
from xxhash import xxh3_64_intdigest

from reelwise.llm.ragged import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    row_sums,
    to_binary,
    to_lists,
)

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table for the UTF-8 lead bytes of all Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = np.isin(
    np.arange(256), [*b" \t\n\v\f\r", 0xC2, 0xE1, 0xE2, 0xE3]
)
_ASCII_LETTERS = np.isin(np.arange(256), list(ascii_letters.encode()))


class Pieces(NamedTuple):
    """Dictionary-encoded texts: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, pieces: pa.Array, offsets: np.ndarray) -> "Pieces":
        """Dictionary-encode a flat array of pieces given in text order."""
        encoded = pieces.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def total(self, piece_values: np.ndarray) -> np.ndarray:
        """Sum the per-piece scalars or vectors for each text."""
        return row_sums(piece_values.take(self.codes, axis=0), self.offsets)

    def concatenate(self, piece_lists: pa.ListArray) -> pa.ListArray:
        """Concatenate the per-piece lists for each text."""
        values, offsets = from_lists(piece_lists)
        values, offsets = from_binary(
            to_binary(values, offsets).take(self.codes), values.dtype
        )
        return to_lists(values, offsets[self.offsets])

    def refine(self, subpieces: "Pieces") -> "Pieces":
        """Split the texts further by replacing each distinct piece with its ``subpieces``."""
        codes = self.concatenate(to_lists(subpieces.codes, subpieces.offsets))
        return Pieces(subpieces.distinct, *from_lists(codes))


def split_words(texts: pa.Array) -> Pieces:
    """Split texts on ASCII whitespace, dropping empty strings."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = Pieces.of(
        word_lists.flatten(), lengths_to_offsets(word_lists.value_lengths().to_numpy())
    )
    empty_indices = np.flatnonzero(words.codes == pc.index(words.distinct, "").as_py())
    offsets = words.offsets - np.searchsorted(empty_indices, words.offsets)
    return Pieces(words.distinct, np.delete(words.codes, empty_indices), offsets)


def pre_tokenize(texts: pa.Array) -> Pieces:
    """Split texts into matches of ``SPLIT_PATTERN``.

    A match always starts at a space followed by non-whitespace, and at a comma or full stop after
    a letter. Texts are first split at those boundaries, and the regex runs only on distinct chunks
    that are not plain words. It is evaluated by the ``tokenizers`` library, because the definition
    of a letter depends on the regex engine's Unicode version.
    """
    data, text_offsets = from_binary(texts)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_boundary[
        spaces[~_WHITESPACE_LEAD_BYTES[data[spaces + 1]] & ~is_boundary[spaces + 1]]
    ] = True
    is_boundary[punctuation[_ASCII_LETTERS[data[punctuation - 1]]]] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = Pieces.of(
        to_binary(data, boundaries).view(pa.large_string()),
        np.searchsorted(boundaries, text_offsets),
    )

    is_word = contains_pattern(chunks.distinct, r"^ ?\pL+$")
    split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
    non_word_chunks = as_objects(chunks.distinct.filter(~is_word))
    matches = [[match for match, _ in split(chunk)] for chunk in non_word_chunks]
    subpieces = merge_by_mask(
        is_word,
        to_lists(chunks.distinct.filter(is_word), np.arange(is_word.sum() + 1)),
        to_list_array(matches, pa.large_string()),
    )
    return chunks.refine(Pieces.of(subpieces.flatten(), subpieces.offsets.to_numpy()))


def contains_pattern(strings: pa.Array, pattern: str) -> np.ndarray:
    """Return a boolean mask of the strings that contain a match for the RE2 ``pattern``."""
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def as_objects(strings: pa.Array) -> list:
    """Convert Arrow strings to a Python list. Much faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def to_list_array(rows: list[list], value_type: pa.DataType) -> pa.ListArray:
    """Convert Python lists to an Arrow list array."""
    values = pa.array(list(chain.from_iterable(rows)), value_type)
    return to_lists(values, lengths_to_offsets(list(map(len, rows))))


def merge_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge two arrays that were split by ``mask``, restoring the original order."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def fingerprints(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across machines."""
    as_bytes = as_objects(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxh3_64_intdigest, as_bytes), np.uint64, len(strings)).view(
        np.int64
    )
