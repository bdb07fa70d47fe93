"""Test quality metrics against a pure-Python reference, and ablations against policy reruns."""

from collections import Counter
from dataclasses import replace

import pytest

from reelwise.llm import quality
from reelwise.llm.text_measures import measure
from reelwise.sources.scratch import materialize
from tests.llm.samples import (
    WORD_PATTERN,
    to_arrow_array,
    collect_by_doc_id,
    create_documents_df,
    generate_fuzz_texts,
    generate_mixed_texts,
    generate_prose,
)

CLEAN_TEXT = generate_prose(1, 200)
CLEAN_LINES = CLEAN_TEXT.split("\n")

# Maps each rule name to a text constructed to fail that rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_prose(2, 49),
    "repeated_phrases": generate_prose(3, 40) * 3,
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "odd_word_length": CLEAN_TEXT.replace("a", "aaaaaaaaaaaa"),
    "few_letter_words": " ".join(
        f"{word} {n}" for n, word in enumerate(CLEAN_TEXT.split(" "))
    ),
    "dominant_word": CLEAN_TEXT.replace(" ", " buy "),
    "mostly_capitals": CLEAN_TEXT.upper(),
    "duplicate_lines": "\nHome.\n".join(CLEAN_LINES),
    "many_digits": CLEAN_TEXT.replace(" ", "12 "),
    "few_sentences": CLEAN_TEXT.replace(".", ""),
    "bullet_list": "\n".join(f"• {line}" for line in CLEAN_LINES),
    "cut_off_lines": CLEAN_TEXT.replace(".\n", "...\n"),
    "too_long": generate_prose(4, 100_001),
}
TEXTS = [
    CLEAN_TEXT,
    generate_prose(5, 50),
    LOW_QUALITY_TEXTS["bullet_list"].replace(".", ""),
    None,
    *LOW_QUALITY_TEXTS.values(),
]


def compute_expected_metrics(text: str) -> dict:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_digits": sum(character in "0123456789" for character in text),
        "n_letter_words": sum(any(map(str.isalpha, word)) for word in words),
        "top_word_uses": max(Counter(words).values(), default=0),
        "n_lines": len(lines),
    }


@pytest.fixture(scope="module")
def ledger(spark):
    return materialize(
        quality.evaluate_rules(create_documents_df(spark, enumerate(TEXTS)))
    )


def get_kept_ids(rule_results_df, policy) -> set[int]:
    return {
        row.doc_id
        for row in quality.apply_policy(rule_results_df, policy)
        .filter("kept")
        .collect()
    }


@pytest.mark.parametrize(
    "texts",
    [
        generate_mixed_texts()
        + generate_fuzz_texts(2_000)
        + ["a a a a", "a b c", "a b c"],
        [""],
        ["a b"],
    ],
)
def test_metrics_match_reference_implementation(texts):
    for text, actual in zip(
        texts, measure(to_arrow_array(texts)).to_pylist(), strict=True
    ):
        assert compute_expected_metrics(text or "").items() <= actual.items()


def test_each_rule_sets_its_failure_bit(ledger):
    rule_results = collect_by_doc_id(ledger)
    assert rule_results[0].failure_bits == rule_results[1].failure_bits == 0
    assert rule_results[TEXTS.index(None)].failure_bits == 1
    for rule in quality.RULES:
        assert (
            rule_results[TEXTS.index(LOW_QUALITY_TEXTS[rule.name])].failure_bits
            >> rule.bit
            & 1
        ), rule.name


def test_policy_versions_are_increasingly_strict(ledger):
    base_ids, standard_ids, strict_ids = (
        get_kept_ids(ledger, policy)
        for policy in (
            quality.BASE_POLICY,
            quality.STANDARD_POLICY,
            quality.STRICT_POLICY,
        )
    )
    assert strict_ids == {0, 1}
    assert standard_ids == strict_ids | {
        TEXTS.index(LOW_QUALITY_TEXTS[name]) for name in quality.STANDARD_POLICY.soft
    }
    assert standard_ids < base_ids and 2 in base_ids


def test_ablations_match_rerunning_policy_without_each_rule(ledger):
    policy = quality.STANDARD_POLICY
    rule_results = collect_by_doc_id(ledger)
    ablations = {
        row.rule: row for row in quality.compute_ablations(ledger, policy).collect()
    }
    baseline_ids = get_kept_ids(ledger, policy)
    for rule in quality.RULES:
        hard_rules, soft_rules = (
            tuple(set(names) - {rule.name}) for names in (policy.hard, policy.soft)
        )
        recovered_ids = (
            get_kept_ids(ledger, replace(policy, hard=hard_rules, soft=soft_rules))
            - baseline_ids
        )
        failure_masks = [
            row.failure_bits
            for row in rule_results.values()
            if row.failure_bits >> rule.bit & 1
        ]
        assert tuple(ablations[rule.name])[1:] == (
            len(failure_masks),
            len(recovered_ids),
            sum(rule_results[doc_id].n_words for doc_id in recovered_ids),
            [
                other.name
                for other in quality.RULES
                if other != rule
                and all(mask >> other.bit & 1 for mask in failure_masks)
            ],
        )


def test_filter_preserves_passing_rows_including_duplicates_and_null_ids(spark):
    docs = create_documents_df(
        spark,
        [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (None, CLEAN_TEXT), (2, None), (3, "short")],
    )
    filtered_df = quality.keep_good(docs)
    assert filtered_df.columns == docs.columns
    assert filtered_df.collect() == docs.collect()[:3]


def test_empty_input_produces_empty_results(spark):
    empty_df = quality.evaluate_rules(create_documents_df(spark, []))
    assert (
        quality.apply_policy(empty_df).collect()
        == quality.compute_ablations(empty_df).collect()
        == []
    )


def test_rejects_duplicate_rule_bits_and_unknown_rule_names(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        quality.evaluate_rules(
            create_documents_df(spark, []),
            [*quality.RULES, quality.Rule(0, "again", "true")],
        )
    with pytest.raises(ValueError, match="No such rules"):
        quality.passes_policy(quality.Policy(9, hard=("misspelt",)))
