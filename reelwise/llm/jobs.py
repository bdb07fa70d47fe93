"""Jobs that run each corpus operator on a directory of input tables with production settings.

The tables are Parquet files or directories: ``documents`` (doc_id, text, lang), ``conversations``
(conv_id, turn, role, text) and ``embeddings`` (vec_id, embedding). Jobs with large outputs return
digests instead of the full data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr, sha2, size

from reelwise.llm import (
    bpe,
    chat,
    hamming,
    jaccard,
    language,
    licences,
    packing,
    quality,
    records,
)
from reelwise.llm.token_counts import count_tokens
from reelwise.llm.tokenizing import build_document_encoder, resolve_tokenizer_path
from reelwise.sources.scratch import materialize, create_scratch_folder
from reelwise.sources.tables import table_path

__all__ = [
    "assess_quality",
    "bpe_round_trip",
    "count_document_tokens",
    "format_chats",
    "identify_languages",
    "link_near_duplicates",
    "pack_documents",
    "scan_licences",
    "search_sign_codes",
    "write_token_records",
]

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4_096
TOKEN_LIMIT = 1_024
NUM_NEIGHBOURS = 10
QUERY_SAMPLE_INTERVAL = 100


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training.

    Returns (doc_id, held_out, lang_pred, score, familiarity, rejected). Use the held-out documents
    to measure the model's accuracy.
    """
    docs = _read_table(spark, data_dir, "documents")
    predictions = language.identify_language(
        docs, language.train(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), *predictions.columns[1:]
    )


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licence texts and notices in every document.

    Returns (doc_id, licences, category, is_licence_text).
    """
    return licences.detect_licences(_read_table(spark, data_dir, "documents"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack all documents into 4,096-token sequences, aiming to minimize the sequence count.

    Returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset) for each piece.
    """
    return build_packing_plan(_read_table(spark, data_dir, "documents"))


def write_token_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write every document's token ids as binary records, and verify them by reading them back.

    Returns (doc_id, start, n_tokens, ids_crc32) as read from the files. If ``folder`` is omitted,
    the files go to a scratch directory that lasts only as long as the application.
    """
    folder = folder or create_scratch_folder(spark)
    encode = build_document_encoder(
        spark, resolve_tokenizer_path(TRAINING_TOKENIZER), END_OF_DOCUMENT
    )
    records.write_records(_read_table(spark, data_dir, "documents"), folder, encode)
    return records.read_records(spark, folder).select(
        "doc_id",
        "start",
        expr("length(ids) div 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's bytes and tokens, and flag documents over 1,024 tokens.

    Returns (doc_id, n_bytes, n_tokens, over_limit).
    """
    counts = count_tokens(
        _read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again.

    Returns (doc_id, n_tokens, ids_sha256, decoded_sha256). ``ids_sha256`` is the digest of the
    space-separated decimal token ids.
    """
    vocabulary = bpe.Vocabulary.read(resolve_tokenizer_path(BYTE_RANKS))
    return bpe.encode_and_decode(
        _read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations, dropping any that are an earlier snapshot of a longer one.

    Returns (conv_id, part, n_turns, n_copies, text, trained_spans, has_marker).
    """
    return chat.format_conversations(_read_table(spark, data_dir, "conversations"))


def search_sign_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by sign-bit Hamming distance.

    Returns (query_id, rank, vec_id, distance).
    """
    vectors = _read_table(spark, data_dir, "embeddings")
    codes = materialize(
        vectors.select("vec_id", hamming.sign_code("embedding").alias("code"))
    )
    return hamming.find_nearest_codes(
        codes.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), codes, NUM_NEIGHBOURS
    )


def assess_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each document's quality rule results, then apply the base and standard policies.

    Returns doc_id, the quality metrics, failure_bits, base_failed, kept and policy_version.
    """
    rule_results = materialize(
        quality.evaluate_rules(_read_table(spark, data_dir, "documents"))
    )
    return quality.apply_policy(
        rule_results.withColumn(
            "base_failed", ~quality.passes_policy(quality.BASE_POLICY)
        )
    )


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster documents whose five-word shingles have at least 80% Jaccard similarity.

    Returns (doc_id, n_shingles, component_id, n_links).
    """
    return jaccard.similarity_join(_read_table(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each piece of ``docs`` a sequence and offset, replacing token ids with a checksum."""
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER)
    encode = build_document_encoder(docs.sparkSession, tokenizer_path, END_OF_DOCUMENT)
    pieces = packing.split_documents(docs, encode, SEQUENCE_TOKENS)
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def is_held_out() -> Column:
    """Return whether a document is in the language classifier's 25% holdout set."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
