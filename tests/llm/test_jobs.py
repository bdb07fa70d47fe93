"""Test the jobs and pipeline on sample tables against reference libraries or brute force."""

import hashlib
import math
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from reelwise.llm import jobs, jobs_sql
from reelwise.llm.__main__ import main
from reelwise.sources.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_prose,
)
from tests.llm.test_chat import chat_ml
from tests.llm.test_jaccard import brute_force_join
from tests.llm.test_packing import count_valid_sequences
from tests.llm.test_quality import compute_expected_metrics
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def corpus(sample_dir):
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="module")
def texts(corpus):
    return {row["doc_id"]: row["text"] for row in corpus}


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_identify_languages_is_accurate_on_held_out_documents(
    spark, sample_dir, corpus
):
    predictions = collect_by_doc_id(jobs.identify_languages(spark, sample_dir))
    held_out = [
        row for row in corpus if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id, row in predictions.items() if row.held_out
    }
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        > 0.98
    )
    assert np.mean([row.rejected for row in predictions.values()]) < 0.01


def test_scan_licences_detects_notice_lines(spark, sample_dir, texts):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-all-rights-reserved",
        "Released under the MIT License.": "MIT",
    }
    actual = collect_by_doc_id(jobs.scan_licences(spark, sample_dir))
    assert any(row.licences for row in actual.values())
    for doc_id, text in texts.items():
        lines = text.split("\n")
        assert actual[doc_id].licences == [
            notices[line] for line in notices if line in lines
        ]


def test_pack_documents_minimizes_sequence_count(
    spark, sample_dir, texts, document_ids
):
    rows = jobs.pack_documents(spark, sample_dir).collect()
    expected = []
    for doc_id, ids in zip(texts, map(document_ids, texts.values()), strict=True):
        for start in range(0, len(ids), 4_096):
            piece = ids[start : start + 4_096]
            expected.append(
                (doc_id, start // 4_096, start, len(piece), checksum(piece))
            )
    assert sorted(row[:5] for row in rows) == expected
    assert count_valid_sequences(rows, 4_096) == math.ceil(
        sum(row.length for row in rows) / 4_096
    )


def test_token_records(spark, sample_dir, texts, document_ids):
    ids = list(map(document_ids, texts.values()))
    offsets = accumulate(map(len, ids[:-1]), initial=0)
    expected = list(zip(texts, offsets, map(len, ids), map(checksum, ids), strict=True))
    assert sorted(jobs.write_token_records(spark, sample_dir).collect()) == expected


def test_token_counts(spark, sample_dir, texts, library_count):
    counts = {doc_id: library_count(text) for doc_id, text in texts.items()}
    assert sorted(jobs.count_document_tokens(spark, sample_dir).collect()) == [
        (doc_id, len(texts[doc_id].encode()), n, n > 1_024)
        for doc_id, n in counts.items()
    ]


def test_bpe_round_trip(spark, sample_dir, texts, tiktoken_for):
    encode = tiktoken_for(jobs.BYTE_RANKS)
    actual = collect_by_doc_id(jobs.bpe_round_trip(spark, sample_dir))
    for doc_id, text in texts.items():
        ids = encode(text)
        digests = (
            hashlib.sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, ids)), text)
        )
        assert actual[doc_id] == (doc_id, len(ids), *digests)


def test_search_sign_codes_matches_sql(spark, sample_dir):
    result_df = jobs.search_sign_codes(spark, sample_dir)
    assert assert_matches_sql(result_df, jobs_sql.NEAREST_SIGN_CODES, sample_dir) > 0


def test_format_chats_cli(spark, sample_dir, tmp_path):
    main(
        ["format_chats", "--data", sample_dir, "--output", str(tmp_path / "chats")],
        spark,
    )
    turns = defaultdict(list)
    for row in (
        pq.read_table(f"{sample_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        turns[row["conv_id"]].append((row["role"], row["text"]))
    chats = set(map(chat_ml, turns.values()))
    non_prefix_chats = [
        text
        for text in chats
        if not any(other.startswith(text) for other in chats - {text})
    ]
    assert sorted(pq.read_table(tmp_path / "chats")["text"].to_pylist()) == sorted(
        non_prefix_chats
    )


def test_assess_quality_matches_labels(spark, sample_dir, texts):
    actual = collect_by_doc_id(jobs.assess_quality(spark, sample_dir))
    for doc_id, text in texts.items():
        row = actual[doc_id]
        assert compute_expected_metrics(text).items() <= row.asDict().items()
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
    for label in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist():
        row = actual[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)


def test_link_near_duplicates_matches_sql(spark, sample_dir):
    result_df = jobs.link_near_duplicates(spark, sample_dir)
    assert assert_matches_sql(result_df, jobs_sql.NEAR_DUPLICATE_GROUPS, sample_dir) > 0


def test_pipeline_packs_filtered_and_deduplicated_documents(spark, sample_dir, texts):
    kept_ids = [
        row.doc_id
        for row in jobs.assess_quality(spark, sample_dir).filter("kept").collect()
    ]
    component_ids = {
        row[2]
        for row in brute_force_join({doc_id: texts[doc_id] for doc_id in kept_ids})
    }
    rows = corpus_pipeline.run(spark, sample_dir).collect()
    assert {row.doc_id for row in rows} == component_ids
    assert count_valid_sequences(rows, 4_096) == math.ceil(
        sum(row.length for row in rows) / 4_096
    )


def test_pipeline_stages_drop_expected_documents_and_preserve_columns(spark):
    clean_rows = [(doc_id, generate_prose(doc_id, 200)) for doc_id in range(30)]
    cyrillic_text = generate_prose(40, 200).translate(
        str.maketrans("kalominuterswh", "каломинутерсвх")
    )
    bad_rows = [
        (40, cyrillic_text),
        (41, clean_rows[0][1] + " more"),
        *enumerate(EDGE_CASE_TEXTS, 50),
    ]
    docs = create_documents_df(spark, [*clean_rows, clean_rows[1], *bad_rows])
    docs = docs.withColumn("lang", when(col("doc_id") < 25, "aa"))
    columns, id_diffs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, ""))
        id_diffs.append({row.doc_id for row in docs.collect()} ^ set(range(30)))
    assert id_diffs == [{40, 41}, {41}, set(), set()]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    empty_df = create_documents_df(spark, []).withColumn("lang", lit("aa"))
    empty_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
