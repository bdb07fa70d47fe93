"""Document quality filtering, with rule failures stored as a bitmask.

Texts are read once to produce a results table with each document's metrics and one failure bit per
rule. Policies (which failures are allowed) and ablations (how much data each rule removes) are then
bitwise operations on that table, so evaluating a new policy never rereads the texts.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from reelwise.llm.corpus import apply_text_udf, texts
from reelwise.llm.text_measures import MEASURES, measure


@dataclass(frozen=True)
class Rule:
    """A quality rule, where ``fails_if`` is a SQL predicate over ``MEASURES``.

    Never reuse a ``bit``: persisted results depend on it.
    """

    bit: int
    name: str
    fails_if: str


@dataclass(frozen=True)
class Policy:
    """Accepts documents that fail no ``hard`` rules and at most ``tolerance`` ``soft`` rules."""

    version: int
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerance: int = 0


# Most thresholds come from Rae et al. (2021), "Scaling Language Models", appendix A.
RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "odd_word_length", "word_chars not between 3 * n_words and 10 * n_words"),
    Rule(4, "few_letter_words", "100 * n_letter_words < 80 * n_words"),
    Rule(5, "dominant_word", "100 * top_word_uses > 30 * n_words"),
    Rule(6, "mostly_capitals", "100 * n_upper_words > 60 * n_words"),
    Rule(7, "duplicate_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(8, "many_digits", "100 * n_digits > 25 * word_chars"),
    Rule(9, "few_sentences", "100 * n_closed_lines < 12 * n_lines"),
    Rule(10, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(11, "cut_off_lines", "100 * n_cut_lines > 30 * n_lines"),
    Rule(12, "too_long", "n_words > 100000"),
)

_BASE_RULES = ("too_short", "repeated_phrases")
_NON_PROSE_RULES = (
    "many_symbols",
    "odd_word_length",
    "few_letter_words",
    "dominant_word",
    "mostly_capitals",
)
_SUSPICIOUS_TEXT_RULES = (
    "duplicate_lines",
    "many_digits",
    "few_sentences",
    "bullet_list",
    "cut_off_lines",
    "too_long",
)

BASE_POLICY = Policy(1, hard=_BASE_RULES)
STANDARD_POLICY = Policy(
    2, hard=_BASE_RULES + _NON_PROSE_RULES, soft=_SUSPICIOUS_TEXT_RULES, tolerance=1
)
STRICT_POLICY = Policy(3, hard=_BASE_RULES + _NON_PROSE_RULES + _SUSPICIOUS_TEXT_RULES)


def evaluate_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return (doc_id, the ``MEASURES``, failure_bits) for every input row.

    Persist the result, then apply policies to it. Null or empty text has all-zero metrics and so
    fails ``too_short``. Duplicate rows and rows with a null id are evaluated like any other, and
    texts are never truncated. A value exactly at a threshold passes.
    """
    measured = texts(docs).select("doc_id", _compute_measures().alias("measures"))
    return measured.select("doc_id", "measures.*").withColumn(
        "failure_bits", _failure_bits(rules)
    )


def passes_policy(policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """Return a predicate for whether a row from ``evaluate_rules`` passes ``policy``."""
    return _accepts(col("failure_bits"), policy, rules)


def apply_policy(
    rule_results: DataFrame,
    policy: Policy = STANDARD_POLICY,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it to ``rule_results``."""
    decision_columns = {
        "kept": passes_policy(policy, rules),
        "policy_version": lit(policy.version),
    }
    return rule_results.withColumns(decision_columns)


def compute_ablations(
    rule_results: DataFrame,
    policy: Policy = STANDARD_POLICY,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return (rule, docs_failing, docs_regained, words_regained, always_with) for each rule.

    The "regained" columns count the extra data ``policy`` would accept without that rule.
    ``always_with`` lists the other rules that fail whenever this one does, making it redundant.
    Results are first aggregated by bitmask, so later steps are cheap. Empty input returns no rows.
    """
    failure_bits = col("failure_bits")
    rule_bit = col("bit")
    bitmask_counts = rule_results.groupBy(failure_bits).agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rule_structs = array(
        *(
            struct(lit(rule.name).alias("rule"), _rule_bit(rule).alias("bit"))
            for rule in rules
        )
    )
    fails_rule = failure_bits.bitwiseAND(rule_bit) != 0
    is_regained = (
        fails_rule
        & _accepts(failure_bits - rule_bit, policy, rules)
        & ~_accepts(failure_bits, policy, rules)
    )
    totals = (
        bitmask_counts.select("*", inline(rule_structs))
        .groupBy("rule")
        .agg(
            F.sum(when(fails_rule, col("docs")).otherwise(0)).alias("docs_failing"),
            F.sum(when(is_regained, col("docs")).otherwise(0)).alias("docs_regained"),
            F.sum(when(is_regained, col("words")).otherwise(0)).alias("words_regained"),
            bit_and(when(fails_rule, failure_bits - rule_bit)).alias("always_with"),
        )
    )
    co_failing_rules = F.filter(
        rule_structs, lambda rule: rule.bit.bitwiseAND(totals.always_with) != 0
    )
    return totals.withColumn("always_with", co_failing_rules["rule"])


def keep_good(
    docs: DataFrame, policy: Policy = STANDARD_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``policy``, unchanged and without a shuffle."""
    measured = docs.select(
        struct("*").alias("row"), _compute_measures().alias("measures")
    )
    rule_results = measured.select("row", "measures.*").withColumn(
        "failure_bits", _failure_bits(rules)
    )
    return rule_results.filter(passes_policy(policy, rules)).select("row.*")


def _compute_measures() -> Column:
    return apply_text_udf(measure, ", ".join(f"{name} bigint" for name in MEASURES))


def _rule_bit(rule: Rule) -> Column:
    return lit(1 << rule.bit).cast("bigint")


def _failure_bits(rules: Sequence[Rule]) -> Column:
    if len({rule.bit for rule in rules} & set(range(63))) < len(rules):
        raise ValueError("Every rule needs a bit of its own, from 0 to 62")
    failures = (
        when(expr(rule.fails_if), _rule_bit(rule)).otherwise(0) for rule in rules
    )
    return sum(failures, lit(0).cast("bigint"))


def _rule_mask(names: Iterable[str], rules: Sequence[Rule]) -> int:
    bit_by_name = {rule.name: rule.bit for rule in rules}
    if unknown := set(names) - set(bit_by_name):
        raise ValueError(f"No such rules: {sorted(unknown)}")
    return sum(1 << bit_by_name[name] for name in set(names))


def _accepts(failure_bits: Column, policy: Policy, rules: Sequence[Rule]) -> Column:
    hard_bits, soft_bits = (
        failure_bits.bitwiseAND(_rule_mask(names, rules))
        for names in (policy.hard, policy.soft)
    )
    return (hard_bits == 0) & (bit_count(soft_bits) <= policy.tolerance)
