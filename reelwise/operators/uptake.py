"""Attribution of ratings and likes to recommendation impressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
)

from reelwise.defaults import DAY, LIKE_THRESHOLD, RECOMMENDED_LIST
from reelwise.functions.calendar import period_start
from reelwise.functions.lists import collect_by_rank, parse_movie_ids
from reelwise.operators.serving import get_lists_as_of
from reelwise.operators.skew import prune_by_keys, materialize_if_large, skew_join
from reelwise.sources.scratch import materialize

_REQUEST_KEYS = ["user_id", "requested_at"]


def build_impressions(
    requests: DataFrame, list_writes: DataFrame, movies: DataFrame
) -> DataFrame:
    """Build impressions from the recommendation lists that were active at request time.

    Returns (user_id, requested_at, requests, rank, movie_id). A user's requests within the same
    second get the same response, so they are aggregated into one set of rows.
    """
    request_counts = materialize_if_large(
        requests.groupBy(*_REQUEST_KEYS).agg(count("*").alias("requests"))
    )
    active_lists = get_lists_as_of(
        request_counts, "requested_at", list_writes, [RECOMMENDED_LIST]
    )
    movie_ids = array_distinct(parse_movie_ids(col(RECOMMENDED_LIST).packed))
    list_items = active_lists.select(
        *_REQUEST_KEYS, posexplode(movie_ids).alias("rank", "movie_id")
    )
    return (
        skew_join(list_items, movies.select("movie_id"), ["movie_id"], "left_semi")
        .groupBy(*_REQUEST_KEYS)
        .agg(collect_by_rank(col("movie_id")).alias("shown"))
        .join(request_counts, _REQUEST_KEYS)
        .select(
            *_REQUEST_KEYS, "requests", posexplode("shown").alias("rank", "movie_id")
        )
        .withColumn("rank", col("rank") + 1)
    )


def aggregate_by_day_and_rank(
    impressions: DataFrame, valid_events: DataFrame, window_seconds: int = DAY
) -> DataFrame:
    """Aggregate the output of ``build_impressions`` by day and rank.

    Returns (day_start, rank, shown_count, rated_count, liked_count). An event is attributed to the
    latest impression for the same user and movie that occurred 1 to ``window_seconds`` seconds
    earlier. An impression counts once, regardless of how many events are attributed to it.
    """
    impressions = materialize(impressions)
    attributed = _attribute_events(impressions, valid_events, window_seconds)
    return (
        impressions.unionByName(attributed, allowMissingColumns=True)
        .groupBy(period_start(col("requested_at"), DAY).alias("day_start"), "rank")
        .agg(
            F.sum("requests").alias("shown_count"),
            count("is_liked").alias("rated_count"),
            count_if("is_liked").alias("liked_count"),
        )
    )


def _attribute_events(
    impressions: DataFrame, valid_events: DataFrame, window_seconds: int
) -> DataFrame:
    """Return (requested_at, rank, is_liked) for each impression with an attributed event.

    Each impression is modelled as a list write keyed by user and movie, with the attribution window
    as its TTL. This reuses the as-of join for active lists, which is robust to hot keys.
    """
    lookup_time = (col("received_at") - 1).alias("second")
    is_liked = bool_or(col("rating") > LIKE_THRESHOLD).alias("is_liked")
    events_by_second = materialize_if_large(
        valid_events.groupBy("user_id", "movie_id", lookup_time).agg(is_liked)
    )
    composite_key = struct("user_id", "movie_id").alias("user_id")
    impression_writes = prune_by_keys(
        impressions, events_by_second, "user_id", "movie_id"
    ).select(
        composite_key,
        lit("showing").alias("list_name"),
        col("requested_at").alias("written_at"),
        lit(0).alias("write_id"),
        col("rank").alias("packed"),
    )
    keyed_events = events_by_second.select(composite_key, "second", "is_liked")
    return (
        get_lists_as_of(
            keyed_events, "second", impression_writes, ["showing"], window_seconds
        )
        .dropna()
        .join(keyed_events, ["user_id", "second"])
        .groupBy("user_id", "showing")
        .agg(bool_or("is_liked").alias("is_liked"))
        .select("showing.written_at", "showing.packed", "is_liked")
        .toDF("requested_at", "rank", "is_liked")
    )
