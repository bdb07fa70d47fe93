"""Per-user lists with a TTL: serialisation, point-in-time lookup and request serving.

``writes`` is (write_id, user_id, list_name, packed, written_at). Each write overwrites the user's
list of that name; ties on ``written_at`` go to the higher ``write_id``. A list is active from
``written_at`` (inclusive) until ``written_at + lifetime`` (exclusive), in seconds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    last,
    lit,
    posexplode,
    posexplode_outer,
    split,
    struct,
    try_divide,
    when,
)

from reelwise.defaults import HOUR, LIST_TTL_SECONDS, RECOMMENDED_LIST
from reelwise.functions.calendar import period_start
from reelwise.functions.lists import (
    collect_by_rank,
    is_rated_item,
    parse_movie_ids,
    parse_rated_item,
    format_rated_item,
    split_genres,
)
from reelwise.functions.numbers import plain_integer
from reelwise.operators.skew import prune_by_keys, skew_join

LIST_KEY = ["list_name", "user_id"]

_LOOKUP_KEY = ["user_id", "requested_at"]


def pack_recommendations(ranked: DataFrame) -> DataFrame:
    """Return (user_id, packed), serialising each user's ranked movies as ``movie,movie``."""
    return _pack_list(ranked, ["user_id"], col("movie_id").cast("string"))


def pack_recent(
    recent_ratings: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Serialise the ranked ratings for each key into ``packed`` as ``movie:rating,movie:rating``."""
    return _pack_list(
        recent_ratings, keys, format_rated_item(col("movie_id"), col("rating"))
    )


def unpack_recommendations(lists: DataFrame) -> DataFrame:
    """Explode ``packed`` into rank and movie_id. Malformed items are dropped, leaving rank gaps."""
    items = _explode_items(lists).withColumn("movie_id", plain_integer(col("item")))
    return items.dropna(subset="movie_id").drop("item")


def unpack_recent(lists: DataFrame) -> DataFrame:
    """Explode ``packed`` into rank, movie_id and rating. Malformed items leave rank gaps."""
    movie_id, rating = parse_rated_item(col("item"))
    items = _explode_items(lists).filter(is_rated_item(col("item")))
    return items.withColumns({"movie_id": movie_id, "rating": rating}).drop("item")


def filter_by_list_name(writes: DataFrame, list_name: str) -> DataFrame:
    """Keep only the writes to ``list_name``."""
    return writes.filter(col("list_name") == list_name)


def latest(writes: DataFrame, lifetime: int = LIST_TTL_SECONDS) -> DataFrame:
    """Return the latest write for each list and user, with its ``expires_at``."""
    latest_writes = writes.groupBy(*LIST_KEY).agg(F.max(_write()).alias("write"))
    flattened = latest_writes.select(*LIST_KEY, "write.*")
    return flattened.withColumn("expires_at", col("written_at") + lifetime)


def get_active_writes(
    writes: DataFrame, now: int, lifetime: int = LIST_TTL_SECONDS
) -> DataFrame:
    """Return the ``latest`` writes active at ``now``, scanning only one TTL period of the log."""
    return latest(
        writes.filter(col("written_at").between(now - lifetime + 1, now)), lifetime
    )


def prune_writes_by_time(
    writes: DataFrame,
    lookups: DataFrame,
    time_col: str,
    lifetime: int = LIST_TTL_SECONDS,
) -> DataFrame:
    """Filter the write log to the time range relevant to ``lookups``, enabling file skipping."""
    min_time, max_time = lookups.agg(F.min(time_col), F.max(time_col)).first()
    return writes.filter(
        col("written_at").between((min_time or 0) - lifetime, max_time)
    )


def get_lists_as_of(
    lookups: DataFrame,
    time_col: str,
    writes: DataFrame,
    list_names: Sequence[str],
    lifetime: int = LIST_TTL_SECONDS,
) -> DataFrame:
    """Return the lists active at each distinct (user_id, ``time_col``) in ``lookups``.

    Each list name becomes a (written_at, write_id, packed) struct column, null if none is active.

    This as-of join unions lookups and writes into one timeline per user, aggregated to a row per
    second and partitioned into periods of ``lifetime`` seconds. Each write is also replicated to
    the start of the next period, the only other one in which it can be active. This bounds each
    window partition at ``lifetime`` rows, even for a hot user.
    """
    period = period_start(col(time_col), lifetime)
    window = Window.partitionBy("user_id", period).orderBy(time_col)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def null_if_expired(name: str) -> Column:
        return when(col(time_col) - col(name).written_at < lifetime, col(name)).alias(
            name
        )

    return (
        _build_timeline(lookups, time_col, writes, list_names, lifetime)
        .withColumns(
            {name: last(name, ignorenulls=True).over(window) for name in list_names}
        )
        .filter("is_asked")
        .select("user_id", time_col, *map(null_if_expired, list_names))
    )


def look_up_lists(
    requests: DataFrame, writes: DataFrame, list_names: Sequence[str]
) -> DataFrame:
    """Add a ``<name>_packed`` column per list with the value active at request time, or null."""
    packed_lists = get_lists_as_of(requests, "requested_at", writes, list_names).select(
        *_LOOKUP_KEY, *(col(name).packed.alias(f"{name}_packed") for name in list_names)
    )
    return skew_join(requests, packed_lists, _LOOKUP_KEY, "left", like=requests)


def nest_movie_details(
    ranked: DataFrame, movies: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Collect ranked catalogue movies into a ``recommended`` array of (movie_id, title, genres)."""
    movie = struct("movie_id", "title", split_genres(col("genres")).alias("genres"))
    enriched = skew_join(
        ranked, movies.select("movie_id", movie.alias("movie")), ["movie_id"]
    )
    return enriched.groupBy(*keys).agg(
        collect_by_rank(col("movie")).alias("recommended")
    )


def build_replies(
    requests: DataFrame, writes: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return each request with the nested movie details of its active list, or an empty array.

    Movies are deduplicated within a list, keeping the first occurrence.
    """
    lists = get_lists_as_of(requests, "requested_at", writes, [RECOMMENDED_LIST])
    movie_ids = array_distinct(parse_movie_ids(col(RECOMMENDED_LIST).packed))
    ranked = lists.select(*_LOOKUP_KEY, posexplode(movie_ids).alias("rank", "movie_id"))
    recommendations = nest_movie_details(ranked, movies, _LOOKUP_KEY)
    joined = skew_join(requests, recommendations, _LOOKUP_KEY, "left", like=requests)
    return joined.select(
        "request_id", "user_id", coalesce("recommended", array()).alias("recommended")
    )


def explode_replies(replies: DataFrame) -> DataFrame:
    """Explode ``build_replies`` output by movie. An empty reply yields rank 0 and a null movie."""
    exploded = replies.select(
        "*", posexplode_outer("recommended").alias("place", "movie")
    )
    rank = coalesce(col("place") + 1, lit(0)).alias("rank")
    return exploded.select(
        "request_id", "user_id", rank, "movie.movie_id", "movie.title"
    )


def compute_hit_rate(requests: DataFrame, writes: DataFrame) -> DataFrame:
    """Count the requests per hour that found an active list, an expired list or no list."""
    first_writes = filter_by_list_name(writes, RECOMMENDED_LIST).groupBy("user_id")
    first_writes = first_writes.agg(F.min("written_at").alias("first_written_at"))
    is_active = col(f"{RECOMMENDED_LIST}_packed").isNotNull()
    has_prior_write = coalesce(
        col("first_written_at") <= col("requested_at"), lit(False)
    )
    lookup_results = look_up_lists(requests, writes, [RECOMMENDED_LIST])
    lookup_results = lookup_results.select(*_LOOKUP_KEY, is_active.alias("is_live"))
    return (
        skew_join(lookup_results, first_writes, ["user_id"], "left", like=requests)
        .groupBy(period_start(col("requested_at"), HOUR).alias("hour_start"))
        .agg(
            count("*").alias("request_count"),
            count_distinct("user_id").alias("user_count"),
            count_if("is_live").alias("live_count"),
            count_if(has_prior_write & ~col("is_live")).alias("expired_count"),
            count_if(~has_prior_write).alias("unknown_count"),
        )
    )


def compute_exposure(
    lists: DataFrame, movies: DataFrame, rating_counts: DataFrame
) -> DataFrame:
    """Return each catalogue movie's list count and share, first-position count and rating count."""
    movie_ids = array_distinct(parse_movie_ids(col("packed")))
    exposure_counts = (
        lists.select(posexplode(movie_ids).alias("place", "movie_id"))
        .groupBy("movie_id")
        .agg(
            count("*").alias("list_count"),
            count_if(col("place") == 0).alias("first_count"),
        )
    )
    share = try_divide(col("list_count"), lists.select(count("*")).scalar())
    return (
        movies.select("movie_id")
        .join(exposure_counts, "movie_id", "left")
        .join(rating_counts, "movie_id", "left")
        .fillna(0)
        .select(
            "movie_id",
            "list_count",
            "first_count",
            share.alias("list_share"),
            "rating_count",
        )
    )


def _write() -> Column:
    """Return a write as a sortable struct, so that ``max`` selects the latest write."""
    return struct("written_at", "write_id", "packed")


def _build_timeline(
    lookups: DataFrame,
    time_col: str,
    writes: DataFrame,
    list_names: Sequence[str],
    lifetime: int,
) -> DataFrame:
    """Return a row per user and second with an ``is_asked`` lookup flag and each list's latest write."""
    written_at = col("written_at")
    timestamps = array(written_at, period_start(written_at, lifetime) + lifetime)
    pruned_writes = prune_by_keys(
        writes.filter(col("list_name").isin(*list_names)), lookups, "user_id"
    )
    latest_writes = (
        F.max(when(col("list_name") == n, col("write"))).alias(n) for n in list_names
    )
    return (
        pruned_writes.withColumn("write", _write())
        .select("user_id", explode(timestamps).alias(time_col), "list_name", "write")
        .unionByName(lookups.select("user_id", time_col), allowMissingColumns=True)
        .groupBy("user_id", time_col)
        .agg(bool_or(isnull("write")).alias("is_asked"), *latest_writes)
    )


def _pack_list(ranked: DataFrame, keys: Sequence[str], item: Column) -> DataFrame:
    return ranked.groupBy(*keys).agg(
        array_join(collect_by_rank(item), ",").alias("packed")
    )


def _explode_items(lists: DataFrame) -> DataFrame:
    items = lists.select("*", posexplode(split("packed", ",")).alias("rank", "item"))
    return items.withColumn("rank", col("rank") + 1).drop("packed")
