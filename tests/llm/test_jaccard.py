"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from reelwise.llm import jaccard
from reelwise.llm.set_skipping import SkippingIndex
from reelwise.llm.shingles import shingle_sets
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    to_arrow_array,
    create_documents_df,
    generate_prose,
)

SMALL_SIZING = jaccard.PartitionConfig(
    bucket_shingles=1_500, cell_weight=4_000, hot_texts=8
)


def get_shingles(text: str | None, width: int) -> set:
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_matches(texts: dict, width: int, percent: int) -> dict:
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    matches = {doc_id: set() for doc_id in texts}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            matches[left].add(right)
            matches[right].add(left)
    return matches


def brute_force_join(texts: dict, width: int = 5, percent: int = 80) -> list[tuple]:
    matches = brute_force_matches(texts, width, percent)
    component_ids = {}
    for root in sorted(texts):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root
                stack += matches[doc_id]
    return [
        (
            doc_id,
            len(get_shingles(text, width)),
            component_ids[doc_id],
            len(matches[doc_id]),
        )
        for doc_id, text in sorted(texts.items())
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"w{rng.randrange(4)}"] * rng.randint(
            0, 2
        )
    return " ".join(words)


def build_near_duplicate_corpus() -> list[str | None]:
    """Build near-threshold clusters, a transitive chain, duplicates, boilerplate and short texts."""
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_prose(1, 120), rng.randint(0, 4), rng)
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(generate_prose(n, 10 + 3 * n), rng.randint(0, 2), rng)
        for n in [*range(40)] * 3
    ]
    chain_words = generate_prose(50, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [generate_prose(51, 60)] * 100 + [
        generate_prose(51, 60).upper().replace(" ", "\t ")
    ] * 100
    texts += [
        f"{generate_prose(52, 80)} {generate_prose(100 + n, 1 + n)}" for n in range(60)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(100)]
    texts += [
        generate_prose(53, 12_000),
        apply_random_edits(generate_prose(53, 12_000), 99, rng),
    ]
    texts += ["É a", "é a", *EDGE_CASE_TEXTS * 2]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, percent, sizing",
    [(5, 80, jaccard.PartitionConfig()), (5, 80, SMALL_SIZING), (2, 50, SMALL_SIZING)],
)
def test_similarity_join_matches_brute_force(
    spark, nothing_is_small, width, percent, sizing
):
    texts = {
        (i - 300) * 2**34: text for i, text in enumerate(build_near_duplicate_corpus())
    }
    result_df = jaccard.similarity_join(
        create_documents_df(spark, texts.items()), width, percent, sizing
    )
    assert sorted(result_df.collect()) == brute_force_join(texts, width, percent)


@pytest.mark.parametrize(
    "width, percent", [(5, 80), (1, 100), (3, 67), (2, 30), (4, 1)]
)
def test_skipping_index_matches_brute_force(width, percent):
    texts = [
        text for text in build_near_duplicate_corpus() if get_shingles(text, width)
    ][:350]
    index = SkippingIndex(*shingle_sets(to_arrow_array(texts), width))
    query_mask = np.arange(len(texts)) % 4 > 0
    expected = brute_force_matches(dict(enumerate(texts)), width, percent)
    actual = {
        query_id: set(matches)
        for query_id, matches in index.answers(query_mask, percent)
    }
    assert actual == {
        query_id: expected[query_id] for query_id in np.flatnonzero(query_mask)
    }


def test_cluster_uses_single_probe_and_skips_most_index_entries():
    rng = random.Random(1)
    cluster = [apply_random_edits(generate_prose(1, 300), 2, rng) for _ in range(200)]
    index = SkippingIndex(*shingle_sets(to_arrow_array(cluster), 5))
    assert all(
        len(matches) == 199 for _, matches in index.answers(np.ones(200, bool), 80)
    )
    assert index.probes == 1
    assert index.entries_read < index.sizes.sum() / 3


def test_templated_texts_collapse_to_one_candidate_with_exact_match_counts(
    spark, monkeypatch
):
    """One template has a single variable field; the other has too many for its texts to match."""
    prefix = generate_prose(60, 50)
    suffix = generate_prose(61, 50)
    texts = [f"{prefix} order{n} {suffix}" for n in [*range(400), 0, 0, 1]]
    texts += [
        f"{prefix} {' '.join(f'item{n}-{i}' for i in range(8))} {suffix}"
        for n in range(30)
    ]
    texts += [f"{prefix} {suffix}", f"{prefix} order7 {suffix} thanks", prefix, suffix]
    original_in_cells = jaccard._in_cells
    candidate_counts = []

    def spy_in_cells(candidates, weight):
        candidate_counts.append(candidates.count())
        return original_in_cells(candidates, weight)

    monkeypatch.setattr(jaccard, "_in_cells", spy_in_cells)
    docs = create_documents_df(spark, enumerate(texts)).coalesce(1)
    result_df = jaccard.similarity_join(
        docs, sizing=jaccard.PartitionConfig(hot_texts=50)
    )
    assert sorted(result_df.collect()) == brute_force_join(dict(enumerate(texts)))
    assert candidate_counts[0] < 40


def test_drop_near_duplicates_keeps_one_doc_per_group_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(14)]
    text_10, text_8, text_6 = (
        " ".join(words[: num_shingles + 4]) for num_shingles in (10, 8, 6)
    )
    rows = [
        (1, text_10),
        (1, text_10),
        (3, text_6),
        (4, None),
        (5, None),
        (None, text_10),
        (2, text_8),
        (2, text_8),
    ]
    docs = create_documents_df(spark, rows)
    assert jaccard.drop_near_duplicates(docs).collect() == docs.collect()[:6]


def test_similarity_join_handles_empty_input(spark):
    assert jaccard.similarity_join(create_documents_df(spark, [])).collect() == []


def generate_variants(seed: int, count: int, max_edits: int) -> list[str]:
    """Generate variants of one text, using few replacement words so edits are rarely unique."""
    rng = random.Random(seed)
    base_words = generate_prose(seed, 150).split()
    variants = []
    for _ in range(count):
        words = list(base_words)
        for pos in rng.sample(range(len(base_words)), rng.randint(1, max_edits)):
            words[pos] = rng.choice(["x", "y", "z"])
        variants.append(" ".join(words))
    return variants


def test_find_components_preserves_outlier_and_cross_cluster_edges(spark):
    corpus = [
        *generate_variants(1, 150, 4),
        *generate_variants(2, 80, 1),
        *generate_variants(3, 3, 1),
        None,
        "",
        "a",
        "a",
    ]
    random.Random(0).shuffle(corpus)
    texts = dict(enumerate(corpus))
    sizing = jaccard.PartitionConfig(cell_weight=2_000, crowded_cells=2)
    actual = jaccard.find_components(
        create_documents_df(spark, texts.items()), sizing=sizing
    ).collect()
    assert sorted(actual) == sorted(row[:3] for row in brute_force_join(texts))


def test_find_components_limits_row_replication_for_large_clusters(spark, monkeypatch):
    assignment_dfs = []
    original_seats = jaccard._seats

    def spy_seats(*args):
        assignment_dfs.append(original_seats(*args))
        return assignment_dfs[-1]

    monkeypatch.setattr(jaccard, "_seats", spy_seats)
    cluster = sorted(set(generate_variants(4, 1_500, 1)))
    # Produces about 20 cells. Counting matches would require comparing every pair of them.
    sizing = jaccard.PartitionConfig(cell_weight=20 * len(cluster))
    actual = jaccard.find_components(
        create_documents_df(spark, enumerate(cluster)), sizing=sizing
    ).collect()
    assert [row.component_id for row in actual] == [0] * len(cluster)
    assert sum(df.count() for df in assignment_dfs) <= 3 * len(cluster)
