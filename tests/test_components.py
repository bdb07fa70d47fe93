"""Tests for connected components on synthetic graphs with known components."""

import random

from reelwise.operators.components import connected_groups
from tests.support import assert_rows, create_df


def test_finds_chain_star_and_pair_components(spark):
    ids = random.Random(0).sample(range(-(2**40), 2**40), 4_002)
    chain = sorted(ids[:2_000])
    star = ids[2_000:4_000]
    pair = ids[4_000:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        pair,
        pair[::-1],
        (5, 5),
    ]
    components = connected_groups(
        create_df(spark, "movie_id bigint, film_id bigint", edges), few_links=200
    )
    expected = [
        (movie, min(component), len(component))
        for component in (chain, star, pair)
        for movie in component
    ]
    assert_rows(components, expected)
