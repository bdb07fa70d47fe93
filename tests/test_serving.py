"""Tests for serving: serialization, publishing, expiry and responses."""

from reelwise.operators import fallback, serving
from tests.support import assert_rows, create_df

PACKED_SCHEMA = "user_id bigint, packed string"
MOVIES = [
    (1, "Alpha", "Action|Sci-Fi"),
    (2, None, None),
    (3, "Gamma", "Drama|"),
    (4, "Delta", ""),
]


def test_packed_ratings_round_trip(spark):
    rows = [(1, 1, 2**40, 3.7), (1, 2, -5, 1e-7), (1, 3, 2**40, 1e12), (2, 1, 9, -1.0)]
    recent_ratings = create_df(
        spark, "user_id bigint, rank int, movie_id bigint, rating double", rows[::-1]
    )
    assert_rows(serving.unpack_recent(serving.pack_recent(recent_ratings)), rows)


def test_as_of_lookup_respects_ttl_boundaries(spark):
    writes = [
        (2, 1, "a", "loses", -3),
        (3, 1, "a", "wins", -3),
        (1, 1, "a", "later", 10),
    ]
    requests = create_df(
        spark, "user_id bigint, at bigint", [(1, ts) for ts in range(-12, 32)]
    )
    result = serving.get_lists_as_of(
        requests, "at", create_df(spark, "list_writes", writes), ["a"], lifetime=10
    )
    expected_by_ts = {
        **dict.fromkeys(range(-3, 7), "wins"),
        **dict.fromkeys(range(10, 20), "later"),
    }
    assert_rows(
        result.select("at", "a.packed"),
        [(ts, expected_by_ts.get(ts)) for ts in range(-12, 32)],
    )


def test_fallback_finds_unseen_movies_at_any_popularity_rank(spark, nothing_is_small):
    popular_movies = range(400)
    unseen = {
        1: [],
        2: [63, 64, 127, 200, 300, 399],
        3: [398, 399],
        4: list(range(128, 400)),
        5: list(popular_movies),
    }
    seen = [
        (user, movie)
        for user in unseen
        for movie in popular_movies
        if movie not in unseen[user]
    ]
    null_user_pairs = [(None, movie) for user in unseen for movie in unseen[user]]
    recommendations = fallback.recommend_popular_unseen(
        create_df(spark, "user_id bigint", [(user,) for user in unseen] * 2),
        create_df(
            spark,
            "user_id bigint, movie_id bigint",
            seen + null_user_pairs + [(9, -1)] * 50,
        ),
        create_df(spark, "movie_id bigint", [(movie,) for movie in range(410)]),
    )
    expected = [
        (user, n + 1, movie)
        for user in unseen
        for n, movie in enumerate(unseen[user][:5])
    ]
    assert_rows(recommendations, expected)
