"""Tokenize texts with the ``tokenizers`` library, caching the token ids of each distinct word."""

import json
import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelwise.llm.corpus import cache_per_worker
from reelwise.llm.hash_table import IdCache
from reelwise.llm.pieces import (
    as_objects,
    merge_by_mask,
    to_list_array,
    contains_pattern,
    split_words,
)
from reelwise.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    slice_by_weight,
    to_lists,
)

Encoder = Callable[[pa.Array], pa.ListArray]

# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x00, 0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = {
    byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}

# Config of a tokenizer that lowercases, drops whitespace and keeps runs of letters intact.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# For matching words, the config above only lowercases and splits off trailing punctuation.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿА-я]+[.,;:!?]?$"
_TRAILING_PUNCTUATION = "([.,;:!?])$"

# Bytes of text per tokenizer call, limited because the results use a lot of memory.
_TOKENIZER_BATCH_BYTES = 2**17


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from a JSON string, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def build_document_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Encoder:
    """Build an encoder for tasks that appends ``end_id`` to each text, but no other special tokens.

    The file is read on the driver, so executors do not need a copy. Any tokenizer is supported,
    but one that encodes each word independently is many times faster.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    if _supports_per_word_encoding(json.loads(tokenizer_json)):
        get_encoder = cache_per_worker(
            spark, lambda: WordEncoder(load_tokenizer(tokenizer_json))
        )
    else:
        get_encoder = cache_per_worker(
            spark, lambda: partial(encode_texts, load_tokenizer(tokenizer_json))
        )

    def encode(texts: pa.Array) -> pa.ListArray:
        token_ids, offsets = from_lists(get_encoder()(texts))
        return to_lists(
            np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )

    return encode


def encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Encode each text to token ids using the full tokenizer pipeline."""
    # Each task has one core, so prevent the library from starting a thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    chunks = [to_list_array([], pa.int32())]
    for rows in slice_by_weight(
        pc.binary_length(texts).to_numpy(), _TOKENIZER_BATCH_BYTES
    ):
        encodings = tokenizer.encode_batch_fast(
            as_objects(texts[rows]), add_special_tokens=False
        )
        chunks.append(
            to_list_array([encoding.ids for encoding in encodings], pa.int32())
        )
    return pa.concat_arrays(chunks)


def encode_pre_tokens(tokenizer: Tokenizer, pre_tokens: pa.Array) -> pa.ListArray:
    """Encode normalized, pre-tokenized strings using only the tokenizer's byte-level model."""
    tokenize = tokenizer.model.tokenize
    token_ids = []
    lengths = []
    for pre_token in as_objects(pre_tokens.cast(pa.large_binary())):
        tokens = tokenize(pre_token.decode("latin-1").translate(_BYTE_TO_CODE_POINT))
        token_ids += [token.id for token in tokens]
        lengths.append(len(tokens))
    return to_lists(np.array(token_ids, np.int32), lengths_to_offsets(lengths))


class WordEncoder:
    """Encodes texts using two caches: one for raw words and one for their normalized forms."""

    def __init__(self, tokenizer: Tokenizer):
        normalized_cache = IdCache(partial(encode_pre_tokens, tokenizer))
        self._written_forms = IdCache(
            partial(_encode_words, tokenizer, normalized_cache)
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        return words.concatenate(self._written_forms(words.distinct))


def _encode_words(
    tokenizer: Tokenizer, bare_forms: IdCache, written: pa.Array
) -> pa.ListArray:
    is_plain = contains_pattern(written, _PLAIN_WORD)
    lowercased = pc.utf8_lower(written.filter(is_plain))
    pre_tokens = split_words(
        pc.replace_substring_regex(lowercased, _TRAILING_PUNCTUATION, r" \1")
    )
    plain_token_ids = pre_tokens.concatenate(bare_forms(pre_tokens.distinct))
    return merge_by_mask(
        is_plain, plain_token_ids, encode_texts(tokenizer, written.filter(~is_plain))
    )


def _supports_per_word_encoding(config: dict) -> bool:
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and all(
            token.startswith("<") and token.split() == [token] for token in added_tokens
        )
    )
