"""Test token counts and byte-level BPE against the reference tokenizer libraries."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, lit, repeat, when

from reelwise.llm import bpe, token_counts
from reelwise.llm.corpus import texts
from reelwise.llm.tokenizing import resolve_tokenizer_path
from reelwise.sources.tables import create_small_table
from tests.llm.samples import (
    collect_by_doc_id,
    create_documents_df,
    generate_mixed_texts,
)

TEXTS = generate_mixed_texts()
SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


def count_bpe_tokens(docs, **options):
    return token_counts.count_tokens(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), **options
    )


@pytest.mark.parametrize("table_size", [0, 20, 100_000])
def test_token_counts_are_independent_of_lookup_table_size(
    spark, library_count, table_size
):
    actual = collect_by_doc_id(
        count_bpe_tokens(
            create_documents_df(spark, enumerate(TEXTS)), table_size=table_size
        )
    )
    assert [tuple(actual[doc_id])[1:] for doc_id in range(len(TEXTS))] == [
        (len((text or "").encode()), library_count(text)) for text in TEXTS
    ]


def test_broadcast_table_contains_most_frequent_pre_tokens(spark):
    texts_df = texts(
        create_documents_df(
            spark, [(n, f"rare{n} the the the cat cat") for n in range(40)]
        )
    )
    assert token_counts.find_frequent_pre_tokens(texts_df, 2).to_pylist() == [
        " the",
        " cat",
    ]


@pytest.mark.parametrize("partitions", [1, 12])
def test_finds_frequent_pre_token_concentrated_in_one_document(spark, partitions):
    id_col = col("id")
    text_col = when(id_col == 12_345, repeat(lit(" needle"), 9_000))
    text_col = text_col.otherwise(concat(lit("hay"), id_col % 5))
    texts_df = spark.range(30_000, numPartitions=partitions).select(
        text_col.alias("text")
    )
    pre_tokens = token_counts.find_frequent_pre_tokens(texts_df, 6).to_pylist()
    assert pre_tokens[:2] == ["hay", " needle"] and len(pre_tokens) <= 6


def test_counting_and_encoding_do_not_shuffle(spark, vocabulary, capsys):
    docs = create_documents_df(spark, [(1, "a")])
    count_bpe_tokens(docs).explain()
    bpe.encode(docs, vocabulary).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, vocabulary):
    docs = create_documents_df(spark, [(1, "a a"), (1, "a a"), (None, "a a")])
    assert [row.n_tokens for row in count_bpe_tokens(docs).collect()] == [2, 2, 2]
    assert [row.ids for row in bpe.encode(docs, vocabulary).collect()] == [
        [64, 257]
    ] * 3
    empty_df = create_documents_df(spark, [])
    assert (
        count_bpe_tokens(empty_df).collect()
        == bpe.encode(empty_df, vocabulary).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.count_tokens(
            create_documents_df(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )


@pytest.mark.parametrize(
    "name, replay_bytes",
    [("byte_bpe_50k.tiktoken", 2**24), ("byte_bpe_multi_50k.tiktoken", 1)],
)
def test_encode_matches_tiktoken_and_round_trips(
    spark, tiktoken_for, name, replay_bytes
):
    vocabulary = bpe.Vocabulary.read(resolve_tokenizer_path(name))
    reference_encode = tiktoken_for(name)
    encoded_df = bpe.encode(
        create_documents_df(spark, enumerate(TEXTS)), vocabulary, replay_bytes
    )
    actual = collect_by_doc_id(
        encoded_df.withColumn("decoded", bpe.decode(spark, col("ids"), vocabulary))
    )
    for doc_id, text in enumerate(TEXTS):
        assert actual[doc_id].ids == reference_encode(text or "")
        assert actual[doc_id].decoded == (text or "").encode()


def test_overlapping_pairs_merge_left_to_right(vocabulary, tiktoken_for):
    rng = random.Random(0)
    words = ["".join(rng.choices("aaab", k=rng.randint(1, 25))) for _ in range(2_000)]
    words += [character * length for character in "-=.0x" for length in range(1, 140)]
    reference_encode = tiktoken_for("byte_bpe_50k.tiktoken")
    ids = bpe.MergeReplay(pa.array(words), vocabulary).run()
    assert ids.to_pylist() == list(map(reference_encode, words))


def test_each_vocabulary_token_encodes_to_its_own_id(vocabulary):
    ids = bpe.MergeReplay(vocabulary.tokens, vocabulary).run()
    assert ids.flatten().to_pylist() == list(range(len(vocabulary.tokens)))


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    rows = [([64],), (None,), ([],), ([64, None],), ([-1],), ([10**6],), ([64, 257],)]
    ids_df = create_small_table(spark, "ids array<int>", rows).coalesce(1)
    decoded = ids_df.select(bpe.decode(spark, col("ids"), vocabulary)).collect()
    assert [row[0] for row in decoded] == [b"a", None, b"", None, None, None, b"a a"]


@pytest.mark.parametrize("ranks", [{b"a": 0}, {**SINGLE_BYTE_VOCAB, b"abc": 256}])
def test_rejects_invalid_merge_ranks(ranks):
    with pytest.raises(ValueError):
        bpe.Vocabulary.from_ranks(ranks)
