"""Popularity fallback: recommend the most-rated unseen movies to users with no usable list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    col,
    explode,
    floor,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    struct,
)

from reelwise.defaults import NUM_RECOMMENDATIONS
from reelwise.functions.lists import collect_by_rank
from reelwise.functions.numbers import single_bit_mask
from reelwise.operators import popularity
from reelwise.operators.ranking import running_count, top_k
from reelwise.operators.skew import prune_by_keys, skew_join
from reelwise.sources.scratch import materialize

_PAGE_LENGTH = 64


def recommend_popular_unseen(
    users: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    k: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return (user_id, rank, movie_id) for each user's ``k`` most-rated unseen catalogue movies.

    The popularity ranking is split into pages of 64 positions, with a 64-bit mask per user and
    page marking the rated movies. The top unseen positions must be on the first page, on a page
    with a rated movie, or on the page after one. The result is therefore exact however many top
    movies a user has rated, without cross joining users with the full ranking.
    """
    if not 0 < k <= _PAGE_LENGTH:
        raise ValueError(f"A list has 1 to {_PAGE_LENGTH} movies")
    counts = popularity.counts(ratings).join(movies, "movie_id", "left_semi")
    ranking = running_count(counts, [], popularity.popularity_order(), "place")
    ranking = materialize(ranking.select("movie_id", (col("place") - 1).alias("place")))

    position = col("place")
    page = col("page")
    mask = col("mask")
    rated_pairs = prune_by_keys(ratings, users, "user_id").select("user_id", "movie_id")
    rated_pages = (
        skew_join(rated_pairs, ranking, ["movie_id"], like=rated_pairs)
        .groupBy("user_id", floor(position / _PAGE_LENGTH).alias("page"))
        .agg(bit_or(single_bit_mask(position % _PAGE_LENGTH)).alias("mask"))
    )
    empty_mask = lit(0).cast("bigint").alias("mask")
    page_and_next = array(
        struct(page, mask), struct((page + 1).alias("page"), empty_mask)
    )
    target_users = users.select("user_id").distinct()
    candidate_pages = (
        rated_pages.select("user_id", inline(page_and_next))
        .unionByName(target_users.select("user_id", lit(0).alias("page"), empty_mask))
        .groupBy("user_id", "page")
        .agg(bit_or(mask).alias("mask"))
        .filter(mask != -1)
    )
    first_pages = top_k(candidate_pages, ["user_id"], ["page"], k).join(
        target_users, "user_id"
    )
    bits = sequence(lit(0), lit(_PAGE_LENGTH - 1))
    first_unset_bits = F.slice(
        F.filter(bits, lambda bit: bit_get(mask, bit) == 0), 1, k
    )
    unseen_positions = first_pages.withColumn("bit", explode(first_unset_bits)).select(
        "user_id", (page * _PAGE_LENGTH + col("bit")).alias("place")
    )
    top_positions = top_k(unseen_positions, ["user_id"], ["place"], k)
    return skew_join(top_positions, ranking, ["place"]).select(
        "user_id", "rank", "movie_id"
    )


def fill_empty_replies(
    replies: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    k: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return (request_id, rank, movie_id, origin), filling empty replies with popular movies."""
    stored_movie_ids = col("recommended.movie_id").alias("movie_ids")
    replies = materialize(replies.select("request_id", "user_id", stored_movie_ids))
    empty_replies = replies.filter(size("movie_ids") == 0).drop("movie_ids")
    popular = recommend_popular_unseen(empty_replies, ratings, movies, k).groupBy(
        "user_id"
    )
    popular = popular.agg(collect_by_rank(col("movie_id")).alias("movie_ids"))
    fallback_replies = skew_join(
        empty_replies, popular, ["user_id"], like=empty_replies
    )
    return (
        replies.withColumn("origin", lit("stored"))
        .unionByName(fallback_replies.withColumn("origin", lit("popular")))
        .select(
            "request_id", posexplode("movie_ids").alias("rank", "movie_id"), "origin"
        )
        .withColumn("rank", col("rank") + 1)
    )
