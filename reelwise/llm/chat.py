"""Deduplicate chat log snapshots and render them as training text, using only Spark built-ins.

A service that logs the full history with every request stores each conversation many times, with
each snapshot a prefix of the next. Every prefix of every conversation is keyed by a rolling hash.
An anti-join drops conversations whose key matches a proper prefix of another, so only maximal
conversations are rendered. Prefix matching shuffles only digests, not texts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    floor,
    length,
    lit,
    lower,
    md5,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from reelwise.operators.ranking import running_count
from reelwise.operators.skew import skew_join
from reelwise.sources.scratch import materialize

# A prefix key is two independent 64-bit hashes, each the XOR of its (position, turn) hashes.
_HASH_COLUMNS = ("key_low", "key_high")
_PART_KEY = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``before_role``, role, ``after_role``, text, ``after_text``."""

    before_role: str
    after_role: str
    after_text: str
    trained_role: str = "assistant"


CHAT_ML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")
HEADER_TAGS = ChatTemplate("<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>")


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHAT_ML, part_turns: int = 512
) -> DataFrame:
    """Render each maximal conversation in a DataFrame of (conv_id, turn, role, text).

    Returns (conv_id, part, n_turns, n_copies, text, trained_spans, has_marker). Identical
    conversations are deduplicated to the lowest id and counted in ``n_copies``. ``trained_spans``
    holds the (start, end) character offsets of each turn of the trained role, including its closing
    marker. ``has_marker`` flags rows in which a turn itself contains a template marker. Each
    conversation produces one row (part 0) unless it exceeds ``part_turns`` turns, in which case it
    is split into multiple parts so that it does not have to fit in a single task.

    Conversations are compared by their ordered roles and texts, not by turn numbers. Null turn
    numbers sort last, and ties are broken by role and then by the MD5 of the text. Duplicate rows
    count once. Roles are trimmed and lowercased; a null role becomes "unknown" and a null text
    becomes empty. Rows with a null conv_id are dropped. Other columns are ignored.
    """
    turns_df = _assign_parts(_normalize_turns(turns), part_turns)
    maximal_df = _find_maximal_conversations(_add_prefix_keys(turns_df, part_turns))
    last_part = floor((col("n_turns") - 1) / part_turns)
    maximal_parts_df = maximal_df.withColumn(
        "part", explode(sequence(lit(0), last_part))
    )
    return (
        turns_df.join(maximal_parts_df, _PART_KEY)
        .groupBy(*_PART_KEY, "n_turns", "n_copies")
        .agg(_collect_sorted_turns("text").alias("turns"))
        .select(*_PART_KEY, "n_turns", "n_copies", *_render(col("turns"), template))
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    text = coalesce(col("text").cast("string"), lit(""))
    return turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce(lower(trim("role")), lit("unknown")).alias("role"),
        unhex(md5(text)).alias("digest"),
        text.alias("text"),
    )


def _collect_sorted_turns(*payload: str) -> Column:
    return sort_array(
        array_distinct(
            collect_list(struct("unnumbered", "turn", "role", "digest", *payload))
        )
    )


def _assign_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add a ``part`` column. Turn numbering for long conversations is distributed across tasks."""
    turn_counts_df = turns.groupBy("conv_id").count()
    long_ids_df = materialize(
        turn_counts_df.filter(col("count") > part_turns).select("conv_id")
    )
    first_part = lit(0).cast("bigint")
    if long_ids_df.isEmpty():
        return turns.withColumn("part", first_part)
    short_df = skew_join(turns, long_ids_df, ["conv_id"], "left_anti", like=turns)
    long_df = materialize(
        skew_join(turns, long_ids_df, ["conv_id"], "left_semi", like=turns).distinct()
    )
    order_cols = ["unnumbered", "turn", "role", "digest"]
    numbered_df = running_count(long_df, ["conv_id"], order_cols, "part")
    return short_df.withColumn("part", first_part).unionByName(
        numbered_df.withColumn("part", floor((col("part") - 1) / part_turns))
    )


def _add_prefix_keys(turns: DataFrame, part_turns: int) -> DataFrame:
    """Return each turn's hashes, with the prefix key of all preceding turns in ``before``.

    The rolling hash is computed within each part, then combined with the totals of earlier parts.
    """
    parts_df = turns.groupBy(*_PART_KEY).agg(_collect_sorted_turns().alias("turns"))
    hash_inputs = [col("part") * part_turns + col("place"), "turn.role", "turn.digest"]
    hashed_df = parts_df.select(
        *_PART_KEY, posexplode("turns").alias("place", "turn")
    ).select(
        *_PART_KEY,
        "place",
        *(xxhash64(lit(c), *hash_inputs).alias(c) for c in _HASH_COLUMNS)
    )
    rolling_df = materialize(
        hashed_df.withColumn("within", _rolling_prefix_hash(_PART_KEY, "place"))
    )
    carry_df = (
        rolling_df.groupBy(*_PART_KEY)
        .agg(*(bit_xor(c).alias(c) for c in _HASH_COLUMNS))
        .select(*_PART_KEY, _rolling_prefix_hash(["conv_id"], "part").alias("carry"))
    )
    key = (col("within")[c].bitwiseXOR(col("carry")[c]).alias(c) for c in _HASH_COLUMNS)
    return rolling_df.join(carry_df, _PART_KEY).select(
        "conv_id", *_HASH_COLUMNS, struct(*key).alias("before")
    )


def _rolling_prefix_hash(partition_cols: list[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    hashes = (
        bit_xor(c).over(window).bitwiseXOR(col(c)).alias(c) for c in _HASH_COLUMNS
    )
    return struct(*hashes)


def _find_maximal_conversations(keyed_turns: DataFrame) -> DataFrame:
    """Return (conv_id, n_turns, n_copies) for conversations that are no other's proper prefix.

    Both sides of the anti-join have one row per join key.
    """
    conversations_df = keyed_turns.groupBy("conv_id").agg(
        count("*").alias("n_turns"), *(bit_xor(c).alias(c) for c in _HASH_COLUMNS)
    )
    deduped_df = conversations_df.groupBy(*_HASH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"),
        F.min("n_turns").alias("n_turns"),
        count("*").alias("n_copies"),
    )
    prefixes_df = keyed_turns.select("before.*").distinct()
    return deduped_df.join(prefixes_df, list(_HASH_COLUMNS), "left_anti").drop(
        *_HASH_COLUMNS
    )


def _render(turns: Column, template: ChatTemplate) -> list[Column]:
    def render_header(turn: Column) -> Column:
        return concat(lit(template.before_role), turn.role, lit(template.after_role))

    def render_turn(turn: Column) -> Column:
        return concat(render_header(turn), turn.text, lit(template.after_text))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.end + length(render_header(turn))
        end = acc.end + length(render_turn(turn))
        extended = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn.role == template.trained_role, extended).otherwise(acc.spans)
        return struct(end.alias("end"), spans.alias("spans"))

    def contains_marker(turn: Column) -> Column:
        markers = [
            marker.strip() for marker in (template.before_role, template.after_text)
        ]
        content = concat_ws(" ", turn.role, turn.text)
        return exists(
            lit(markers), lambda marker: (marker != "") & content.contains(marker)
        )

    empty_spans = array().cast("array<struct<start:int,end:int>>")
    initial_state = struct(lit(0).alias("end"), empty_spans.alias("spans"))
    return [
        array_join(transform(turns, render_turn), "").alias("text"),
        aggregate(turns, initial_state, accumulate_spans)["spans"].alias(
            "trained_spans"
        ),
        exists(turns, contains_marker).alias("has_marker"),
    ]
