"""Licence detection by matching digests of normalized text.

Normalization loosely follows the SPDX matching guidelines: case, punctuation, list numbering,
copyright lines and spelling variants are ignored. The digest of the normalized text is hash-joined
to the digests of known licences. Matching is therefore exact and covers the full text: a licence
with one word changed does not match.

Licences can also be embedded in other documents, so any span of complete lines is a potential
match. Only spans with the same prefix and length as a known text can match, so digests are
computed only for those.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    bool_or,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    every,
    exists,
    least,
    left,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    replace,
    rtrim,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
)

from reelwise.llm.corpus import texts
from reelwise.llm.licence_texts import ALL_RIGHTS_RESERVED, CATEGORIES, known_texts
from reelwise.sources.scratch import materialize
from reelwise.sources.tables import create_small_table

# Maps spelling variants (regexes over lowercase text) to their normalized spelling.
_SPELLINGS = {
    "licenc": "licens",
    r"\bsub\slicens": "sublicens",
    r"\bnon\s(commercial|infringement)": "non$1",
    r"copyright\sowner": "copyright holder",
    "(acknowledg|judg)ement": "$1ment",
    "(author|organ|recogn|util)is(e|ation)": "$1iz$2",
    "(fav|lab)our": "$1or",
    "whilst": "while",
    r"\bper\scent": "percent",
    "https": "http",
}

_LINE_PREFIX = r"(?m)^[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_LINE = (
    _LINE_PREFIX + r"(copyright:?\h*+(\(c\)|©|\d{4}|[\[<{])|©|\(c\)\h*+\d{4}).*"
)
_LIST_NUMBER = _LINE_PREFIX + r"\(?(\d{1,2}|[a-z])[.)]\h++(?=\S)"
_NON_WORD_CHARS = r"[^\p{L}\p{N}\n]++"
_LINE_BREAKS = r" ?\n[ \n]*+"

# Prefix length in words, capped at the word count of the shortest known text.
_PREFIX_WORDS = 4

# Prefilter: a text with none of these keywords cannot match a known text that contains one.
_LICENCE_KEYWORDS = ("licen", "released", "distribut", "permission", "reserved")

# Broadcast threshold, equivalent to about 100 MB of digests.
_MAX_BROADCAST_DIGESTS = 1_000_000


def known_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in (licence, category, text) table. Add rows to detect more texts."""
    return create_small_table(
        spark, "licence string, category string, text string", known_texts()
    )


def read_licence_files(spark: SparkSession, directory: str, category: str) -> DataFrame:
    """Read a directory of text files, named by licence id, into the ``known_licences`` schema."""
    licence = regexp_replace("_metadata.file_name", r"\.txt$", "")
    files = spark.read.text(directory, wholetext=True)
    return files.select(licence, lit(category), "value").toDF(
        "licence", "category", "text"
    )


def normalize_text(text: Column) -> Column:
    """Normalize text for matching: lowercase words, standard spellings and single spaces."""
    return _join_lines(_normalize_lines(text))


def detect_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Return (doc_id, licences, category, is_licence_text) for every input row.

    ``licences`` holds the sorted ids of all matches, and ``category`` is their most restrictive
    category; an unknown category ranks above all others. "All rights reserved" often precedes a
    licence grant, so it is reported only when nothing else matches. ``is_licence_text`` is true
    if the whole document matched. An embedded licence must start and end on line boundaries, and
    may span any number of lines and paragraphs.

    Null, empty and unmatched texts have no licences and a null category. Rows with the same id,
    including a null id, share their matches.
    """
    known = known_licences(docs.sparkSession) if known is None else known
    normalized = col("form")
    n_words = size(split("form", " "))
    references = known.select(
        "licence", "category", normalize_text(col("text")).alias("form")
    )
    references = materialize(references.filter(normalized != "").distinct())
    n_references, all_have_keywords, prefix_words = references.agg(
        count("*"),
        every(_has_licence_keyword(normalized)),
        least(F.min(n_words), lit(_PREFIX_WORDS)),
    ).first()
    digests = references.select("licence", "category", _digest(normalized))
    prefixes = references.select(
        _prefix_hash(normalized, prefix_words), n_words, length(normalized)
    ).distinct()
    prefixes = prefixes.toDF("opening", "n_words", "n_chars")
    if n_references <= _MAX_BROADCAST_DIGESTS:
        digests = broadcast(digests)
        prefixes = broadcast(prefixes)
    doc_texts = texts(docs)
    candidates = (
        doc_texts.filter(_has_licence_keyword(lower("text")))
        if all_have_keywords
        else doc_texts
    )
    matches = _summarize_matches(
        _find_candidate_spans(candidates, prefixes, prefix_words).join(
            digests, "digest"
        )
    )
    doc_ids = doc_texts.select("doc_id")
    return doc_ids.join(
        matches, col("doc_id").eqNullSafe(col("found_in")), "left"
    ).select(
        "doc_id",
        coalesce("licences", array()).alias("licences"),
        "category",
        coalesce("is_whole", lit(False)).alias("is_licence_text"),
    )


def _find_candidate_spans(
    docs: DataFrame, prefixes: DataFrame, prefix_words: int
) -> DataFrame:
    """Return (doc_id, is_whole, digest) for line spans with a known text's prefix and length."""
    lines = col("lines")
    start_line = col("first")
    span = col("run")

    def hash_prefix_at(_: Column, index: Column) -> Column:
        return _prefix_hash(
            array_join(F.slice(lines, index + 1, prefix_words), " "), prefix_words
        )

    doc_lines = docs.select(
        "doc_id", split(_normalize_lines(col("text")), "\n").alias("lines")
    )
    # posexplode_outer stops Spark from evaluating the array again to filter out empty arrays.
    starts = doc_lines.withColumn("openings", transform(lines, hash_prefix_at)).select(
        "doc_id", lines, posexplode_outer("openings").alias("first", "opening")
    )
    # Every line has at least one word, so a match spans at most n_words lines.
    lookahead = concat(
        array_join(F.slice(lines, start_line + 1, "n_words"), "\n"), lit("\n")
    )
    spans = starts.join(prefixes, "opening").withColumn(
        "run", left(lookahead, col("n_chars") + 1)
    )
    is_whole_doc = regexp_count(span, lit("\n")) == size(lines)
    return spans.filter(span.endswith("\n")).select(
        "doc_id", is_whole_doc.alias("is_whole"), _digest(rtrim(_join_lines(span)))
    )


def _summarize_matches(matches: DataFrame) -> DataFrame:
    is_grant = col("licence") != ALL_RIGHTS_RESERVED
    category_rank = array_position(lit(list(CATEGORIES)), col("category"))
    strictness = struct(is_grant, category_rank == 0, category_rank, "category")
    grants = sort_array(collect_set(when(is_grant, col("licence"))))
    licences = when(bool_or(is_grant), grants).otherwise(lit([ALL_RIGHTS_RESERVED]))
    return matches.groupBy(col("doc_id").alias("found_in")).agg(
        licences.alias("licences"),
        F.max(strictness)["category"].alias("category"),
        bool_or("is_whole").alias("is_whole"),
    )


def _strip_copyright_and_numbering(text: Column) -> Column:
    lowercased = regexp_replace(lower(text), r"\r\n?", "\n")
    # Keep only "all rights reserved" from a copyright line, as a separate paragraph.
    rights_preserved = regexp_replace(
        lowercased, f"{_COPYRIGHT_LINE}(all rights reserved)", "\n$3\n"
    )
    return regexp_replace(rights_preserved, f"{_COPYRIGHT_LINE}|{_LIST_NUMBER}", "")


def _normalize_lines(text: Column) -> Column:
    """Normalize like ``normalize_text``, but separate lines with one newline instead of a space."""
    expanded = replace(_strip_copyright_and_numbering(text), lit("&"), lit(" and "))
    normalized = regexp_replace(
        regexp_replace(expanded, _NON_WORD_CHARS, " "), _LINE_BREAKS, "\n"
    )
    for pattern, replacement in _SPELLINGS.items():
        normalized = regexp_replace(normalized, pattern, replacement)
    return btrim(normalized, lit(" \n"))


def _join_lines(lines: Column) -> Column:
    return replace(lines, lit("\n"), lit(" "))


def _prefix_hash(normalized: Column, prefix_words: int) -> Column:
    return xxhash64(substring_index(normalized, " ", prefix_words))


def _has_licence_keyword(lowercased: Column) -> Column:
    return exists(
        array(lowercased),
        lambda text: reduce(or_, map(text.contains, _LICENCE_KEYWORDS)),
    )


def _digest(normalized: Column) -> Column:
    return unhex(sha2(normalized, 256)).alias("digest")
