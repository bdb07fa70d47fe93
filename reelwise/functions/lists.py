"""Helpers for delimited strings: ``A|B`` movie genres and comma-separated user lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    collect_list,
    concat,
    lit,
    rtrim,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from reelwise.functions.numbers import (
    PLAIN_DECIMAL,
    PLAIN_INTEGER,
    decimal_text,
    is_full_match,
    plain_integer,
)


def split_genres(genres: Column) -> Column:
    """Split on pipes and drop trailing empty items. Null or empty input gives an empty array."""
    trimmed = rtrim(genres, lit("|"))
    return when(trimmed != "", split(trimmed, r"\|")).otherwise(array())


def parse_movie_ids(text: Column) -> Column:
    """Parse comma-separated movie ids. Malformed items become null, preserving positions."""
    return transform(split(text, ","), plain_integer)


def format_rated_item(movie_id: Column, rating: Column) -> Column:
    """Format a ``movie:rating`` item for a recent ratings list."""
    return concat(movie_id.cast("string"), lit(":"), decimal_text(rating))


def is_rated_item(item: Column) -> Column:
    """Check whether the item consists of a 64-bit integer, a colon and a decimal number."""
    movie_id, _ = parse_rated_item(item)
    return (
        is_full_match(item, f"{PLAIN_INTEGER}:{PLAIN_DECIMAL}") & movie_id.isNotNull()
    )


def parse_rated_item(item: Column) -> tuple[Column, Column]:
    """Parse an item that passes ``is_rated_item`` into its movie id and rating."""
    movie_id = substring_index(item, ":", 1)
    rating = substring_index(item, ":", -1)
    return movie_id.try_cast("bigint"), rating.try_cast("double")


def collect_by_rank(value: Column, rank_col: str = "rank") -> Column:
    """Collect values into an array sorted by ``rank_col``. Groups must already be cut to top N."""
    return sort_array(collect_list(struct(rank_col, value.alias("value"))))["value"]
