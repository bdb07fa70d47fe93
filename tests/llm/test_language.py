"""Test language identification: held-out accuracy, calibration and rejection."""

import numpy as np
import pytest

from reelwise.llm import language, subwords
from reelwise.llm.language_model import TrainingConfig
from reelwise.sources.tables import create_small_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_arrow_array,
    collect_by_doc_id,
    create_documents_df,
    generate_prose,
)

LANGUAGES = ("aa", "bb", "cc")
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
FAST_TRAINING = TrainingConfig(min_steps=300, epochs=1)
ROWS = [
    (n, generate_prose(n, 20 + n, LANGUAGES[n % 3]), LANGUAGES[n % 3])
    for n in range(240)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (-1, None, "xx"),
        (-2, "123", "xx"),
        (-3, generate_prose(0, 9), None),
    ]
    mislabelled_rows = [(None, generate_prose(1_000, 50, "aa"), "bb")]
    return language.train(
        create_small_table(
            spark, LABELLED_SCHEMA, ROWS + ROWS[:5] + invalid_rows + mislabelled_rows
        )
    )


def test_classifies_and_accepts_unseen_documents(spark, model):
    lengths = [30] * 59 + [40_000]
    rows = [
        (n, generate_prose(5_000 + n, length, LANGUAGES[n % 3]))
        for n, length in enumerate(lengths)
    ]
    predictions = collect_by_doc_id(
        language.identify_language(create_documents_df(spark, rows), model)
    )
    assert model.languages == LANGUAGES
    for doc_id, row in predictions.items():
        assert (row.lang_pred, row.rejected) == (LANGUAGES[doc_id % 3], False)
        assert 0.95 < row.score <= 1


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_by_doc_id(
        language.identify_language(
            create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), model
        )
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        if any(map(str.isalpha, text or "")):
            assert (
                predictions[doc_id].lang_pred in LANGUAGES
                and 0 < predictions[doc_id].score <= 1
            )
        else:
            assert tuple(predictions[doc_id])[1:] == ("und", 0, 0, True)


def test_filters_out_unknown_languages(spark, model):
    known_rows = [
        (1, generate_prose(7_000, 60, "cc")),
        (1, generate_prose(7_000, 60, "cc")),
        (None, generate_prose(7_001, 60)),
    ]
    unknown_rows = [
        (2, "Съешь же ещё этих мягких булок"),
        (3, "日本語のテキストです"),
        (4, None),
    ]
    docs = create_documents_df(spark, known_rows + unknown_rows)
    assert language.filter_identified(docs, model).collect() == docs.collect()[:3]


def test_scores_are_calibrated_on_single_words(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    model = language.train(docs.filter("doc_id % 2 = 0"))
    held_out = docs.filter("doc_id % 2 = 1").collect()
    labelled_words = [
        (word, row.lang) for row in held_out for word in row.text.split()[-8:]
    ]
    words, labels = zip(*labelled_words, strict=True)
    predictions = model.predict(to_arrow_array(words))
    correct = predictions.field("lang_pred").to_numpy(zero_copy_only=False) == np.array(
        labels
    )
    scores = predictions.field("score").to_numpy()
    rejected = predictions.field("rejected").to_numpy(zero_copy_only=False)
    assert abs(scores.mean() - correct.mean()) < 0.06
    assert correct[rejected].mean() < 0.6 < 0.85 < correct[~rejected].mean()


def test_sum_vectors_includes_all_subwords_regardless_of_word_length():
    embeddings = (
        np.random.default_rng(0)
        .integers(0, 3, (2**subwords.BUCKET_BITS, 2))
        .astype(np.float32)
    )
    embeddings[:, 1], embeddings[subwords.NO_SUBWORD] = 1, 0
    sums = subwords.sum_vectors(
        to_arrow_array(["Ab, ab-c", "", "xyz" * 50_000 + " ab"]), embeddings
    )
    for i, words in enumerate([["ab", "ab", "c"], [], ["xyz" * 50_000, "ab"]]):
        subword_vectors = [
            embeddings[subwords.subword_ids(subwords.to_code_points([word]))]
            for word in words
        ]
        assert (
            sums[i] == sum(vectors.sum(axis=(0, 1)) for vectors in subword_vectors)
        ).all()
        assert sums[i, 1] == sum(4 * len(word) for word in words)


def test_training_sample_is_independent_of_partitioning(spark):
    labelled_df = create_small_table(
        spark, LABELLED_SCHEMA, ROWS + [(999, "rare words", "dd")]
    )
    model_a, model_b = (
        language.train(labelled_df.repartition(n), max_docs=20, training=FAST_TRAINING)
        for n in (1, 5)
    )
    assert model_a.languages == (*LANGUAGES, "dd")
    assert np.array_equal(model_a.table, model_b.table)


@pytest.mark.parametrize("rows, name", [([], "und"), (ROWS[:1], "aa")])
def test_trains_on_empty_or_single_row_input(spark, rows, name):
    model = language.train(
        create_small_table(spark, LABELLED_SCHEMA, rows), training=FAST_TRAINING
    )
    row = language.identify_language(
        create_documents_df(spark, [(1, "some words")]), model
    ).first()
    assert (row.lang_pred, row.rejected) == (name, False)
    assert (
        language.identify_language(create_documents_df(spark, []), model).collect()
        == []
    )
