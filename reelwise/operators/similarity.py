"""Movie-to-movie cosine similarity over feature vectors.

``vectors`` is (movie_id, features) with valid features. A similarity table is (movie_id, film_id,
similarity), where ``film_id`` identifies a neighbour of ``movie_id``.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    bool_or,
    ceil,
    col,
    count,
    count_if,
    desc,
    lit,
    posexplode,
    shiftleft,
    zip_with,
)

from reelwise.defaults import NUM_TOP_MOVIES, NEIGHBOUR_THRESHOLD, SEED, SERVING_RANK
from reelwise.functions.vectors import dot, l2_normalize
from reelwise.operators import regions, search, tiles
from reelwise.operators.matrices import iter_slices, to_lists, to_matrix
from reelwise.operators.ranking import running_count
from reelwise.operators.skew import prune_by_keys, materialize_if_large, skew_join
from reelwise.session import tasks_for
from reelwise.sources.scratch import materialize

PAIR_KEY = ["movie_id", "film_id"]

_BUCKET_SIZE = 4_096
_MIN_HASH_BITS = 5
_MAX_HASH_BITS = 20
_HASH_BATCH_SIZE = 256
_ENTRIES_PER_TASK = 200_000


def compute_exact_similarities(
    vectors: DataFrame,
    threshold: float = NEIGHBOUR_THRESHOLD,
    block_size: int = tiles.BLOCK_SIZE,
) -> DataFrame:
    """Return every pair with similarity strictly above ``threshold``, in both directions.

    Unless the vectors are clustered, the cost is quadratic in the catalogue size; see
    ``compute_lsh_similarities`` for larger catalogues.
    """
    flagged = _drop_zero_vectors(vectors).withColumn("is_wanted", lit(True))
    return _compute_exact_pairs(flagged, threshold, block_size)


def compute_similarities_for_movies(
    vectors: DataFrame,
    movies: DataFrame,
    threshold: float = NEIGHBOUR_THRESHOLD,
    block_size: int = tiles.BLOCK_SIZE,
) -> DataFrame:
    """Return the rows of the exact similarity table with one of ``movies`` on either side."""
    target_ids = movies.select(
        col("movie_id").alias("id"), lit(True).alias("is_wanted")
    ).distinct()
    flagged = (
        _drop_zero_vectors(vectors)
        .join(target_ids, "id", "left")
        .fillna({"is_wanted": False})
    )
    return _compute_exact_pairs(materialize(flagged), threshold, block_size)


def add_shared_neighbours(
    similarities: DataFrame,
    vectors: DataFrame,
    movie_pairs: DataFrame,
    threshold: float = NEIGHBOUR_THRESHOLD,
    block_size: int = tiles.SEARCH_BLOCK_SIZE,
) -> DataFrame:
    """Extend a similarity table with two-hop neighbours for each (movie, via) in ``movie_pairs``.

    A neighbour of ``via`` in ``similarities`` is added to the movie if their cosine similarity is
    above ``threshold``. All three inputs are scanned repeatedly and should be materialized.
    """
    left_links = movie_pairs.toDF("id", "via")
    right_links = similarities.select(*PAIR_KEY).toDF("id", "via")
    shared = tiles.find_linked_pairs(
        _drop_zero_vectors(vectors), left_links, right_links, threshold, block_size
    )
    return deduplicate_pairs(
        similarities.unionByName(shared.toDF(*PAIR_KEY, "similarity"))
    )


def compute_lsh_similarities(
    vectors: DataFrame,
    rank: int = SERVING_RANK,
    threshold: float = NEIGHBOUR_THRESHOLD,
    recall: float = 0.9,
    seed: int = SEED,
    block_size: int = tiles.BLOCK_SIZE,
) -> DataFrame:
    """Approximate ``compute_exact_similarities`` with random-hyperplane LSH (Charikar, 2002).

    Movies are compared only if they share a bucket in one of several hash tables. A pair at the
    threshold is found with probability ``recall``, and more similar pairs with higher probability.
    There are no false positives. The bucket count scales with the catalogue size n, so the cost is
    roughly O(n^1.5).
    """
    vectors = _drop_zero_vectors(vectors)
    num_vectors = vectors.count()
    num_bits = min(
        max((num_vectors // _BUCKET_SIZE).bit_length(), _MIN_HASH_BITS), _MAX_HASH_BITS
    )
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    num_tables = math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
    hyperplanes = np.random.default_rng(seed).normal(size=(rank, num_tables, num_bits))
    num_partitions = 1 + num_vectors * num_tables // _ENTRIES_PER_TASK
    entries = _assign_lsh_buckets(
        vectors.repartition(num_partitions, "id"), hyperplanes
    )
    oversized_buckets = materialize(
        entries.groupBy("group")
        .agg(ceil(count("*") / block_size).alias("blocks"))
        .filter(col("blocks") > 1)
    )
    grouped = skew_join(
        entries, oversized_buckets, ["group"], "left", like=entries
    ).fillna({"blocks": 1})
    num_tiles = max(num_tables, num_vectors * num_tables // block_size)
    return tiles.similar_pairs(grouped, threshold, num_tiles).toDF(
        *PAIR_KEY, "similarity"
    )


def nearest(
    vectors: DataFrame,
    k: int = NUM_TOP_MOVIES,
    threshold: float = NEIGHBOUR_THRESHOLD,
    block_size: int = tiles.SEARCH_BLOCK_SIZE,
) -> DataFrame:
    """Find each movie's ``k`` nearest neighbours above ``threshold`` without listing all pairs."""
    unit_vectors = materialize(_normalize_vectors(vectors))
    # Fetch k + 1 to allow for a self-match. An exclusion costs more, as it copies vectors to tiles.
    matches = search.best_items(
        unit_vectors, unit_vectors, k + 1, block_size=block_size, floor=threshold
    )
    neighbours = matches.filter(
        (col("score") > threshold) & (col("id") != col("item_id"))
    )
    return tiles.rank_matches(neighbours, k).toDF(
        "movie_id", "rank", "film_id", "similarity"
    )


def mean_centre_vectors(vectors: DataFrame, rank: int) -> DataFrame:
    """Subtract the mean vector from each vector.

    A model without bias terms encodes the average rating in every movie's vector, which makes
    most pairs look similar. Centring leaves only the differences between movies.
    """
    mean = vectors.agg(*(avg(col("features")[i]) for i in range(rank))).first()
    centred = zip_with(
        "features", lit([x or 0.0 for x in mean]), lambda x, offset: x - offset
    )
    return vectors.withColumn("features", centred)


def deduplicate_pairs(similarities: DataFrame) -> DataFrame:
    """Deduplicate directed pairs, keeping the highest similarity for each."""
    return similarities.groupBy(*PAIR_KEY).agg(F.max("similarity").alias("similarity"))


def rank_neighbours(similarities: DataFrame, target_movies: DataFrame) -> DataFrame:
    """Rank all stored neighbours of each movie in ``target_movies`` by descending similarity."""
    movie_ids = target_movies.select("movie_id").distinct()
    pairs = materialize_if_large(
        deduplicate_pairs(
            skew_join(
                similarities, movie_ids, ["movie_id"], "left_semi", like=similarities
            )
        )
    )
    ranked = running_count(pairs, ["movie_id"], [desc("similarity"), "film_id"], "rank")
    return ranked.withColumn("rank", col("rank").cast("int"))


def look_up_similarities(pairs: DataFrame, similarities: DataFrame) -> DataFrame:
    """Return the stored similarity of each distinct directed pair, defaulting to 0.0."""
    joined = (
        pairs.select(*PAIR_KEY)
        .distinct()
        .join(deduplicate_pairs(similarities), PAIR_KEY, "left")
    )
    return joined.fillna({"similarity": 0.0})


def add_cosine_similarity(
    pairs: DataFrame, vectors: DataFrame, rank: int = SERVING_RANK
) -> DataFrame:
    """Add each pair's ``cosine``, which is null if a vector is missing or all zero."""
    unit_vectors = _normalize_vectors(vectors)
    joined = pairs
    for key in PAIR_KEY:
        joined = skew_join(
            joined, unit_vectors.toDF(key, f"{key}_unit"), [key], "left", like=pairs
        )
    return joined.select(
        *pairs.columns, dot("movie_id_unit", "film_id_unit", rank).alias("cosine")
    )


def count_neighbour_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count the neighbours added, removed and kept per movie between two similarity tables.

    ``new`` must have unique pairs and may be far larger than ``old``. It is counted map-side, and
    only pairs that may be in ``old`` are shuffled. Both tables are scanned repeatedly and should be
    materialized.
    """
    old_pairs = old.select(*PAIR_KEY, lit(False).alias("is_new"))
    candidate_pairs = prune_by_keys(new, old, *PAIR_KEY).select(
        *PAIR_KEY, lit(True).alias("is_new")
    )
    pairs = old_pairs.unionByName(candidate_pairs)
    old_pair_status = (
        pairs.repartition(tasks_for(new.sparkSession, pairs.count()), *PAIR_KEY)
        .groupBy(*PAIR_KEY)
        .agg(
            bool_or(~col("is_new")).alias("is_old"), bool_or("is_new").alias("is_kept")
        )
        .filter("is_old")
        .select("movie_id", "is_kept")
    )
    is_kept = col("is_kept")
    return (
        old_pair_status.unionByName(new.select("movie_id"), allowMissingColumns=True)
        .groupBy("movie_id")
        .agg(
            (count_if(is_kept.isNull()) - count_if(is_kept)).alias("added_count"),
            count_if(~is_kept).alias("removed_count"),
            count_if(is_kept).alias("kept_count"),
        )
    )


def _assign_lsh_buckets(vectors: DataFrame, hyperplanes: np.ndarray) -> DataFrame:
    """Emit one row per vector and hash table.

    ``group`` identifies the bucket, and ``met_before`` lists its buckets in earlier tables.
    """
    _, _, num_bits = hyperplanes.shape

    def add_buckets(batches):
        for batch in batches:
            for chunk in iter_slices(len(batch), _HASH_BATCH_SIZE):
                signs = (
                    np.tensordot(
                        to_matrix(batch[chunk]["features"]), hyperplanes, axes=1
                    )
                    > 0
                )
                buckets = signs @ (1 << np.arange(num_bits, dtype=np.int32))
                yield batch[chunk].append_column("buckets", to_lists(buckets))

    schema = "id bigint, features array<double>, buckets array<int>"
    hashed = materialize(vectors.mapInArrow(add_buckets, schema))
    table_index = col("table")
    return hashed.select("*", posexplode("buckets").alias("table", "bucket")).select(
        (shiftleft(table_index.cast("bigint"), num_bits) + col("bucket")).alias(
            "group"
        ),
        "id",
        "features",
        F.slice("buckets", 1, table_index).alias("met_before"),
    )


def _compute_exact_pairs(
    vectors: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    replicas, num_tiles = regions.copies_for_tiles(vectors, threshold, block_size)
    return tiles.pairs_between(replicas, threshold, num_tiles).toDF(
        *PAIR_KEY, "similarity"
    )


def _drop_zero_vectors(vectors: DataFrame) -> DataFrame:
    """Return (id, features) without zero vectors, for which cosine similarity is undefined."""
    is_nonzero = (array_max("features") != 0) | (array_min("features") != 0)
    return tiles.select_vectors(vectors, "movie_id").filter(is_nonzero)


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    return _drop_zero_vectors(vectors).withColumn(
        "features", l2_normalize(col("features"))
    )
