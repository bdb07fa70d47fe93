"""Compute the text metrics used by quality rules in a single pass over each full text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.llm.pieces import Pieces, contains_pattern, split_words
from reelwise.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    row_indices,
    row_sums,
    run_offsets,
)

# Words are delimited by ASCII whitespace and lines by \n. Blank lines are not counted.
MEASURES = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_dup_lines": "lines equal to an earlier line",
    "n_repeat_words": "words in three-word windows that the text has twice or more",
    "n_digits": "ASCII digits",
    "n_letter_words": "words with a letter",
    "n_upper_words": "words in capitals",
    "top_word_uses": "uses of the most frequent word",
    "n_lines": "lines",
    "n_closed_lines": "lines that end like a sentence",
    "n_bullet_lines": "lines that begin with a bullet",
    "n_cut_lines": "lines that end in an ellipsis",
}

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_DIGITS = np.isin(np.arange(256), list(b"0123456789"))
_LINE_PATTERNS = {
    "n_closed_lines": r"""[.!?"'”»。！？]\s*$""",
    "n_bullet_lines": r"^\s*[-*•·‣◦]\s",
    "n_cut_lines": r"(\.\.\.|…)\s*$",
}


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute every metric in ``MEASURES`` for each text."""
    words = split_words(texts)
    counts = {
        **_word_counts(words),
        **_line_counts(texts),
        "n_repeat_words": _count_repeated_words(words),
        "top_word_uses": _top_word_counts(words),
    }
    columns = [pa.array(counts[name], pa.int64()) for name in MEASURES]
    return pa.StructArray.from_arrays(columns, list(MEASURES))


def _word_counts(words: Pieces) -> dict[str, np.ndarray]:
    data, offsets = from_binary(words.distinct)
    word_metrics = {
        "word_chars": pc.utf8_length(words.distinct).to_numpy(),
        "n_symbols": row_sums(_SYMBOLS[data], offsets),
        "n_digits": row_sums(_DIGITS[data], offsets),
        "n_letter_words": contains_pattern(words.distinct, r"\pL"),
        "n_upper_words": pc.utf8_is_upper(words.distinct).to_numpy(
            zero_copy_only=False
        ),
    }
    totals = {name: words.total(counts) for name, counts in word_metrics.items()}
    return {"n_words": np.diff(words.offsets), **totals}


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = Pieces.of(
        line_lists.flatten(), lengths_to_offsets(line_lists.value_lengths().to_numpy())
    )
    has_word = contains_pattern(lines.distinct, r"[^\x20\x09-\x0D]")
    text_line_keys = (row_indices(lines.offsets) << 32 | lines.codes)[
        has_word[lines.codes]
    ]
    n_distinct = np.bincount(np.unique(text_line_keys) >> 32, minlength=len(texts))
    counts = {
        name: lines.total(contains_pattern(lines.distinct, pattern))
        for name, pattern in _LINE_PATTERNS.items()
    }
    n_lines = lines.total(has_word)
    return {**counts, "n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _count_repeated_words(words: Pieces) -> np.ndarray:
    """Count the words covered by repeated trigrams in each text.

    Collision-free n-gram ids are built one word at a time, pruning n-grams that do not repeat.
    """
    text_ids = row_indices(words.offsets)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    ngram_ids = text_ids[starts] * len(words.distinct) + words.codes[starts]
    for step in (1, 2):
        extended_keys = ngram_ids * len(words.distinct) + words.codes[starts + step]
        ngram_ids = (
            pa.array(extended_keys)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(text_ids), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return row_sums(is_covered, words.offsets)


def _top_word_counts(words: Pieces) -> np.ndarray:
    text_word_keys = np.sort(row_indices(words.offsets) << 32 | words.codes)
    group_offsets = run_offsets(text_word_keys)
    max_counts = np.zeros(len(words.offsets) - 1, np.int64)
    np.maximum.at(
        max_counts, text_word_keys[group_offsets[:-1]] >> 32, np.diff(group_offsets)
    )
    return max_counts
