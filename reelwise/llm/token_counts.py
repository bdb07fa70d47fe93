"""Compute exact token counts with a two-tier map-side lookup.

A text's token count is the sum of its pre-tokens' counts. The first tier is a broadcast hash table
of frequent pre-tokens. The second encodes lookup misses and stores them in a per-worker cache.
Neither pre-tokens nor texts are ever shuffled.

Frequent pre-tokens are found in an initial pass over all texts, in which each task maintains a
fixed-size summary (Misra and Gries, 1982). These summaries are mergeable (Agarwal et al., 2012).
"""

import json
import math
import re
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from reelwise.llm.corpus import iter_blocks, apply_text_udf, cache_per_worker, texts
from reelwise.llm.hash_table import FingerprintTable, IdCache
from reelwise.llm.pieces import fingerprints, pre_tokenize
from reelwise.llm.ragged import lengths_to_offsets, row_sums
from reelwise.llm.tokenizing import encode_pre_tokens, load_tokenizer
from reelwise.sources.scratch import materialize

# Approximate number of full summaries merged by each task, and finally by the driver.
_SUMMARIES_PER_MERGE = 4
_MAX_FREQUENT_BYTES = 32
_COUNTS_SCHEMA = "pre_token string, uses bigint"
_EMPTY_COUNTS = pa.schema({"pre_token": pa.string(), "uses": pa.int64()}).empty_table()


def count_tokens(
    docs: DataFrame, tokenizer_path: str, table_size: int = 2**17
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for every row, using a byte-level BPE ``tokenizers`` file.

    No BOS or EOS token is added, and a special token appearing in a text counts as one token.
    Null and empty texts have zero bytes and tokens. Duplicate rows and rows with a null id are
    counted like any other, and texts are never truncated.

    The broadcast table holds at most ``table_size`` pre-tokens, at 17 bytes each. Its size affects
    only performance, not the results.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    special_tokens = _get_special_tokens(json.loads(tokenizer_json))
    text_df = texts(docs)
    frequent_pre_tokens = find_frequent_pre_tokens(text_df, table_size)
    table = FingerprintTable.of(fingerprints(frequent_pre_tokens))
    lengths = encode_pre_tokens(
        load_tokenizer(tokenizer_json), frequent_pre_tokens
    ).value_lengths()
    build_counter = partial(
        TokenCounter,
        tokenizer_json,
        special_tokens,
        table,
        lengths.to_numpy().astype(np.uint8),
    )
    get_counter = cache_per_worker(docs.sparkSession, build_counter)
    return text_df.select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        apply_text_udf(lambda block: get_counter()(block), "bigint").alias("n_tokens"),
    )


def find_frequent_pre_tokens(docs: DataFrame, table_size: int) -> pa.Array:
    """Return up to ``table_size`` frequent short pre-tokens, by descending estimated frequency.

    Any that accounts for more than ``1 / (table_size + 1)`` of all occurrences is included,
    regardless of partitioning. Summaries are tree-merged through the shared scratch directory.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _summarize_counts(
            map(_count_pre_tokens, iter_blocks(batches)), table_size
        ).to_batches()

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _summarize_counts(batches, table_size).to_batches()

    summaries = materialize(
        docs.select("text").mapInArrow(summarize_partition, _COUNTS_SCHEMA)
    )
    rows_per_merge = _SUMMARIES_PER_MERGE * table_size
    while (n_rows := summaries.count()) > rows_per_merge:
        coalesced = summaries.coalesce(math.ceil(n_rows / rows_per_merge))
        summaries = materialize(coalesced.mapInArrow(merge_summaries, _COUNTS_SCHEMA))
    merged = _summarize_counts(summaries.toArrow().to_batches(), table_size)
    return merged.sort_by([("uses", "descending")])["pre_token"].combine_chunks()


class TokenCounter:
    """Counts tokens using the broadcast lookup table, falling back to a per-worker cache."""

    def __init__(
        self,
        tokenizer_json: str,
        special_tokens: list[str],
        table: FingerprintTable,
        lengths: np.ndarray,
    ):
        self._special = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._table, self._lengths = table, lengths
        self._cache = IdCache(
            partial(encode_pre_tokens, load_tokenizer(tokenizer_json))
        )

    def __call__(self, block: pa.Array) -> pa.Array:
        if not self._special:
            return pa.array(self._count(block))
        segments = pc.split_pattern_regex(block, self._special)
        segment_counts = segments.value_lengths().to_numpy()
        regular_token_counts = row_sums(
            self._count(segments.flatten()), lengths_to_offsets(segment_counts)
        )
        return pa.array(regular_token_counts + segment_counts - 1)

    def _count(self, segments: pa.Array) -> np.ndarray:
        pre_tokens = pre_tokenize(segments)
        entries = self._table.find(fingerprints(pre_tokens.distinct))
        is_miss = entries < 0
        lengths = np.empty(len(entries), np.int32)
        lengths[~is_miss] = self._lengths[entries[~is_miss]]
        lengths[is_miss] = (
            self._cache(pre_tokens.distinct.filter(is_miss)).value_lengths().to_numpy()
        )
        return pre_tokens.total(lengths)


def _count_pre_tokens(block: pa.RecordBatch) -> pa.RecordBatch:
    pre_tokens = pre_tokenize(block["text"])
    counts = pa.record_batch(
        [pre_tokens.distinct, np.bincount(pre_tokens.codes)],
        schema=_EMPTY_COUNTS.schema,
    )
    return counts.filter(
        pc.less_equal(pc.binary_length(pre_tokens.distinct), _MAX_FREQUENT_BYTES)
    )


def _summarize_counts(batches: Iterable[pa.RecordBatch], max_size: int) -> pa.Table:
    """Reduce (pre_token, uses) rows to at most ``max_size`` counters, in bounded memory."""
    summary = _EMPTY_COUNTS
    for batch in batches:
        summary = pa.concat_tables([summary, pa.table(batch).cast(summary.schema)])
        if len(summary) > _SUMMARIES_PER_MERGE * max_size:
            summary = _prune_counts(summary, max_size)
    return _prune_counts(summary, max_size)


def _prune_counts(counts: pa.Table, max_size: int) -> pa.Table:
    """Sum counts per pre-token, then decrement all totals until at most ``max_size`` are positive."""
    encoded = counts["pre_token"].combine_chunks().dictionary_encode()
    totals = np.bincount(encoded.indices.to_numpy(), counts["uses"].to_numpy()).astype(
        np.int64
    )
    if len(totals) > max_size:
        totals -= np.partition(totals, -max_size - 1)[-max_size - 1]
    return pa.table([encoded.dictionary, totals], counts.schema).filter(totals > 0)


def _get_special_tokens(config: dict) -> list[str]:
    """Validate that token counts are additive over pre-tokens, and return the special tokens."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or config["model"].get("dropout")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        raise ValueError("Counting by pre-token needs a plain byte-level tokenizer")
    return [token["content"] for token in added_tokens]
