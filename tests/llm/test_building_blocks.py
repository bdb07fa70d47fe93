"""Tests for task-level splitting, hashing and caching, and for shared document preprocessing."""

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import col, lit

from reelwise.llm import corpus, pieces
from reelwise.llm.hash_table import FingerprintTable, IdCache
from reelwise.llm.ragged import slice_by_weight, to_lists
from reelwise.llm.tokenizing import (
    build_document_encoder,
    load_tokenizer,
    resolve_tokenizer_path,
)
from tests.llm.samples import (
    WORD_PATTERN,
    to_arrow_array,
    create_documents_df,
    generate_fuzz_texts,
    generate_mixed_texts,
)

TEXTS = [text or "" for text in generate_mixed_texts() + generate_fuzz_texts(3_000)]


def decode_words(encoded: pieces.Pieces) -> list[list[str]]:
    return to_lists(encoded.distinct.take(encoded.codes), encoded.offsets).to_pylist()


@pytest.mark.parametrize("texts", [TEXTS, [""], [" ", ""], []])
def test_split_words_and_pre_tokenize_match_reference_regexes(texts):
    sliced_array = to_arrow_array(["skipped", *texts])[1:]
    assert decode_words(pieces.split_words(sliced_array)) == [
        WORD_PATTERN.findall(text) for text in texts
    ]
    assert decode_words(pieces.pre_tokenize(sliced_array)) == [
        regex.findall(pieces.SPLIT_PATTERN, text) for text in texts
    ]


def test_fingerprint_table_lookup_is_exact_when_all_keys_collide():
    keys = np.arange(-100, 100) << 32
    table = FingerprintTable(len(keys))
    table.add(keys[:50])
    table.add(keys[50:])
    assert table.find(keys).tolist() == list(range(200))
    assert set(table.find(np.append(keys + 1, 777 << 32))) == {-1}
    assert FingerprintTable.of(keys[:0]).find(keys).max() == -1


def test_id_cache_encodes_only_misses_and_handles_overflow():
    cache_misses = []

    def encode(strings):
        cache_misses.extend(strings.to_pylist())
        return pieces.to_list_array(
            [list(text.encode()) for text in strings.to_pylist()], pa.int32()
        )

    cache = IdCache(encode, capacity=4)
    for batch in (
        ["a", "bb"],
        ["bb", "", "a"],
        ["a", "c", "d", "e"],
        ["x" * 99],
        ["e", "a"],
    ):
        assert cache(pa.array(batch)).to_pylist() == [
            list(text.encode()) for text in batch
        ]
    assert cache_misses[:6] == ["a", "bb", "", "c", "d", "e"]


def test_slice_by_weight_puts_oversized_row_in_own_slice():
    slices = slice_by_weight(np.array([2, 2, 9, 1, 4, 0]), 5)
    assert [(part.start, part.stop) for part in slices] == [(0, 2), (2, 3), (3, 6)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_with_cold_and_warm_caches(spark, name):
    with open(resolve_tokenizer_path(name), encoding="utf-8") as file:
        tokenizer = load_tokenizer(file.read())
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in TEXTS
    ]
    encode = build_document_encoder(spark, resolve_tokenizer_path(name), end_id=7)
    for _ in range(2):
        assert encode(to_arrow_array(TEXTS)).to_pylist() == expected
    assert encode(to_arrow_array([""])).to_pylist() == [[7]]


def test_deduplicates_documents_by_id(spark):
    rows = [(1, "a"), (1, "a"), (2, "x"), (2, "y"), (3, None), (None, "lost")]
    assert sorted(
        corpus.deduplicate_by_id(create_documents_df(spark, rows)).collect()
    ) == [
        (1, "a"),
        (2, "y"),
        (3, ""),
    ]


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # The invalid byte is intentional.
    docs = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").alias("text")
    )
    assert corpus.texts(docs).first().text == "a�b"
