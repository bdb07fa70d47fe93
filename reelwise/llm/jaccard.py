"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, keeping a count of copies.
2. Compute each set's prefix of rarest shingles. Most prefixes contain only unique shingles, so
   those sets are pruned.
3. Merge templated texts that differ only in unique words. Partition the remaining sets into cells
   of bounded size, co-locating likely matches.
4. Build tiles from each cell (the host) and the smaller cells that share a prefix shingle with it
   (the guests).
5. Join each tile in one task using set-relation skipping. Tasks return link counts and a spanning
   forest rather than all matching pairs, however large a cluster of near duplicates is.
6. Merge the forests by computing connected components.

With exact link counts, the number of tiles is quadratic in the size of a cluster whose members
differ in more than unique words. When only components are needed, such a cluster is first
connected along a tree of its cells, and the sets connected that way are not compared again.
Shingles are compared by 64-bit hashes and sets by 128-bit digests.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    shiftright,
    struct,
    when,
    xxhash64,
)

from reelwise.llm.corpus import deduplicate_by_id, exclude_documents
from reelwise.llm.set_skipping import SkippingIndex
from reelwise.llm.shingle_prefixes import compute_prefixes, profile_shingle_sets
from reelwise.llm.shingles import shingle_sets
from reelwise.operators.components import connected_components
from reelwise.operators.skew import prune_by_keys, skew_join
from reelwise.session import get_parallelism
from reelwise.sources.scratch import materialize

# A set's weight is its shingle count plus this overhead, which also caps the tiny sets per cell.
_SET_OVERHEAD = 256
_TILE_KEY = ["host", "bundle"]
_FOREST_SCHEMA = "doc_id bigint, root bigint, links bigint"

# Sentinel ``family`` id for a set that is not yet known to be in a large component.
_NO_FAMILY = 0


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings. These do not affect the result.

    A task counts about ``bucket_shingles`` shingles at once, and joins sets with a total weight of
    about twice ``cell_weight``. Shingles that occur in at least ``hot_texts`` texts are counted by
    partial aggregation. Unless links are counted, groups of likely matches that span more than
    ``crowded_cells`` cells are connected along a tree first.
    """

    bucket_shingles: int = 2**21
    cell_weight: int = 2**19
    hot_texts: int = 1_000
    crowded_cells: int = 8


@dataclass(frozen=True)
class _JoinContext:
    """Input ``rows`` (doc_id, text) and settings for one similarity join."""

    rows: DataFrame
    width: int
    percent: int
    sizing: PartitionConfig

    def forests(
        self, members: DataFrame, pairs: DataFrame, unjoined: DataFrame
    ) -> DataFrame:
        """Compute (doc_id, root, links) across cell ``pairs`` and within ``unjoined`` cells."""
        width, percent = self.width, self.percent
        assignments = materialize(
            _seats(members, pairs, unjoined, self.sizing.cell_weight)
        )
        return materialize(
            prune_by_keys(self.rows, assignments, "doc_id")
            .join(assignments, "doc_id")
            .repartition(get_parallelism(assignments.sparkSession), *_TILE_KEY)
            .groupBy(*_TILE_KEY)
            .applyInArrow(lambda tile: _join_tile(tile, width, percent), _FOREST_SCHEMA)
        )


def similarity_join(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    sizing: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Link similar documents and return (doc_id, n_shingles, component_id, n_links) per document.

    Two documents are linked if the Jaccard similarity of their sets (see ``shingle_sets``), as a
    percentage, is greater than or equal to ``percent``. ``n_links`` counts the other documents
    linked to this one, including exact duplicates. ``component_id`` is the lowest id in the
    document's connected component.

    A text that is null or has no words has an empty set and never matches, even another empty set.
    Texts are never truncated. Rows that share an id are treated as one document (see
    ``deduplicate_by_id``).
    """
    return _join(docs, width, percent, sizing, count_links=True)


def find_components(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    sizing: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return the same rows as ``similarity_join``, without ``n_links``.

    Comparisons between already connected documents are skipped, so a cluster of mutual near
    duplicates is processed in linear time.
    """
    return _join(docs, width, percent, sizing, count_links=False).drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the rows of ``docs`` with the lowest id in their component or a null id, unchanged."""
    components = find_components(docs, width, percent)
    return exclude_documents(
        docs, components.filter(col("component_id") != col("doc_id"))
    )


def _join(
    docs: DataFrame,
    width: int,
    percent: int,
    sizing: PartitionConfig,
    count_links: bool,
) -> DataFrame:
    if not 1 <= percent <= 100 or width < 1:
        raise ValueError(
            "A join needs a percentage from 1 to 100 and a width of at least 1"
        )
    unique_docs = deduplicate_by_id(docs)
    profiles = materialize(profile_shingle_sets(unique_docs, width))
    documents = profiles.drop("frequent")
    sets = materialize(
        documents.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    candidates = materialize(
        compute_prefixes(
            unique_docs,
            profiles,
            sets,
            width,
            percent,
            sizing.bucket_shingles,
            sizing.hot_texts,
        )
    )
    candidates, sets = _merge_templates(candidates, sets)
    members = materialize(_in_cells(candidates, sizing.cell_weight))
    context = _JoinContext(unique_docs, width, percent, sizing)
    skewed_members = members.filter(col("cells") > sizing.crowded_cells)
    if count_links or skewed_members.isEmpty():
        forests = context.forests(members, _find_cell_pairs(members, percent), members)
    else:
        forests = _build_spanning_forests(candidates, skewed_members, context)
    return _build_document_results(documents, sets, forests)


def _merge_templates(
    candidates: DataFrame, sets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge sets that share a template into the one with the lowest id, counting them as copies."""
    has_template = col("template").isNotNull()
    templated = candidates.filter(has_template)
    if templated.isEmpty():
        return candidates, sets
    merged = materialize(
        templated.groupBy(*templated.drop("doc_id", "copies").columns).agg(
            F.min("doc_id").alias("doc_id"), F.sum("copies").alias("copies")
        )
    )
    representatives = merged.select(
        "template", struct("doc_id", "copies").alias("leader")
    )
    id_mapping = skew_join(
        templated.select("doc_id", "template"),
        representatives,
        ["template"],
        like=templated,
    )
    sets = sets.join(id_mapping, "doc_id", "left").select(
        "digest",
        *(
            coalesce(f"leader.{name}", name).alias(name)
            for name in ("doc_id", "copies")
        ),
    )
    return candidates.filter(~has_template).unionByName(merged), materialize(sets)


def _build_spanning_forests(
    candidates: DataFrame, skewed_members: DataFrame, context: _JoinContext
) -> DataFrame:
    """Find enough links to connect every component, in two passes.

    The first pass joins a few tiles for each cell of ``skewed_members``. Every large component it
    finds gets a ``family`` id and dedicated cells. The second pass runs the full join, excluding
    pairs within the same family, so it recovers any connections the first pass missed.
    """
    percent = context.percent
    cell_weight = context.sizing.cell_weight
    initial_forests = context.forests(
        skewed_members, _find_tree_pairs(skewed_members, percent), skewed_members
    )
    is_unassigned = col("family") == _NO_FAMILY
    regrouped = (
        candidates.join(
            _assign_families(skewed_members, initial_forests, cell_weight),
            "doc_id",
            "left",
        )
        .fillna({"family": _NO_FAMILY})
        .withColumn(
            "anchor", when(is_unassigned, col("anchor")).otherwise(col("family"))
        )
    )
    members = materialize(_in_cells(materialize(regrouped), cell_weight))
    pairs = _find_cross_family_pairs(members, percent)
    return initial_forests.unionByName(
        context.forests(members, pairs, members.filter(is_unassigned))
    )


def _assign_families(
    members: DataFrame, forests: DataFrame, cell_weight: int
) -> DataFrame:
    """Return (doc_id, family) for sets in components whose weight exceeds ``cell_weight``."""
    components = connected_components(forests, "doc_id", "root").select(
        col("node").alias("doc_id"), xxhash64("component_id").alias("family")
    )
    linked_sets = materialize(
        members.select("doc_id", "n_shingles").join(components, "doc_id")
    )
    large_families = (
        linked_sets.groupBy("family")
        .agg(F.sum(col("n_shingles") + _SET_OVERHEAD).alias("weight"))
        .filter(col("weight") > cell_weight)
    )
    family_members = skew_join(
        linked_sets,
        materialize(large_families),
        ["family"],
        "left_semi",
        like=linked_sets,
    )
    return family_members.select("doc_id", "family")


def _in_cells(candidates: DataFrame, cell_weight: int) -> DataFrame:
    """Assign each set to a cell, adding ``cell``, ``cell_weight`` and ``cell_sets``.

    Oversized anchors are salted across several ``cells``, with ``part`` as the zero-based salt.
    """
    weight = col("n_shingles") + _SET_OVERHEAD
    oversized_anchors = (
        candidates.groupBy("anchor")
        .agg(ceil(F.sum(weight) / cell_weight).alias("cells"))
        .filter(col("cells") > 1)
    )
    salt = pmod(xxhash64("doc_id"), coalesce("cells", lit(1)))
    cell_window = Window.partitionBy("cell")
    return (
        skew_join(
            candidates,
            materialize(oversized_anchors),
            ["anchor"],
            "left",
            like=candidates,
        )
        .withColumn("part", salt)
        .withColumn("cell", xxhash64("anchor", "part"))
        .withColumn("cell_weight", F.sum(weight).over(cell_window))
        .withColumn("cell_sets", count("*").over(cell_window))
    )


def _find_cell_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Return (host, cell, cell_weight) for pairs of distinct cells that may contain a match."""
    prefix_index = _build_prefix_index(members, percent)
    return _find_candidate_pairs(prefix_index, prefix_index, ["shingle"])


def _find_tree_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pair each cell, as host, with its parent in a per-anchor binary tree. Also pair the roots."""
    parent = xxhash64("anchor", shiftright("part", 1)).alias("cell")
    tree_edges = members.filter(col("part") > 0).select(
        col("cell").alias("host"), parent, "cell_weight"
    )
    return tree_edges.distinct().unionByName(
        _find_cell_pairs(members.filter(col("part") == 0), percent)
    )


def _find_cross_family_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Find pairs like ``_find_cell_pairs``, without ever generating those within one family."""
    prefix_index = materialize(_build_prefix_index(members, percent, "family"))
    shingle_families = prefix_index.select(
        "shingle", col("family").alias("other")
    ).distinct()
    needs_comparison = (col("family") != col("other")) | (col("family") == _NO_FAMILY)
    hosts = (
        prefix_index.join(shingle_families, "shingle")
        .filter(needs_comparison)
        .withColumn("family", col("other"))
    )
    return _find_candidate_pairs(hosts, prefix_index, ["shingle", "family"])


def _build_prefix_index(
    members: DataFrame, percent: int, *extra_keys: str
) -> DataFrame:
    """Return one row per cell and prefix shingle, with the set size bounds for a match.

    Starting at the first shingle a set shares with a match, enough shingles must remain to reach
    the required overlap. This bounds the size of a matching set at each prefix position.
    """
    remaining = col("n_shared") - col("place")
    max_match_size = floor(remaining * (100 + percent) / percent) - col("n_shingles")
    return (
        members.select("*", posexplode("prefix").alias("place", "shingle"))
        .groupBy("shingle", "cell", "cell_weight", *extra_keys)
        .agg(
            F.min("n_shingles").alias("smallest"),
            F.max(max_match_size).alias("largest_partner"),
        )
    )


def _find_candidate_pairs(
    hosts: DataFrame, guests: DataFrame, keys: list[str]
) -> DataFrame:
    join_conditions = [
        *(col(f"host.{key}") == col(f"guest.{key}") for key in keys),
        struct("host.cell_weight", "host.cell")
        > struct("guest.cell_weight", "guest.cell"),
        col("host.smallest") <= col("guest.largest_partner"),
        col("guest.smallest") <= col("host.largest_partner"),
    ]
    pairs = hosts.alias("host").join(guests.alias("guest"), join_conditions)
    host = col("host.cell").alias("host")
    return pairs.select(host, "guest.cell", "guest.cell_weight").distinct()


def _seats(
    members: DataFrame, pairs: DataFrame, unjoined: DataFrame, cell_weight: int
) -> DataFrame:
    """Assign sets to tiles, returning (host, bundle, doc_id, copies, is_host).

    Each host's guest cells are batched into bundles of about ``cell_weight``. The host cell's
    self-join runs in bundle 0.
    """
    cumulative_weight = F.sum("cell_weight").over(
        Window.partitionBy("host").orderBy("cell")
    )
    bundle = floor((cumulative_weight - col("cell_weight")) / cell_weight)
    cross_cell_tiles = pairs.withColumn("bundle", bundle).select(
        *_TILE_KEY, explode(array("host", "cell")).alias("cell")
    )
    self_join_tiles = unjoined.filter(col("cell_sets") > 1).select(
        col("cell").alias("host"), lit(0).alias("bundle"), "cell"
    )
    tiles = cross_cell_tiles.unionByName(self_join_tiles).distinct()
    return tiles.join(members.select("cell", "doc_id", "copies"), "cell").select(
        *_TILE_KEY, "doc_id", "copies", (col("cell") == col("host")).alias("is_host")
    )


def _join_tile(tile: pa.Table, width: int, percent: int) -> pa.Table:
    """Return (doc_id, root, links) for sets linked here. Other tiles cover guest-guest pairs."""
    doc_ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    is_host = tile["is_host"].to_numpy()
    should_count = ~is_host | (tile["bundle"][0].as_py() == 0)
    index = SkippingIndex(*shingle_sets(tile["text"].combine_chunks(), width))
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for host, matches in index.answers(is_host, percent):
        matches = matches[should_count[matches]]
        link_counts[host] += copies[matches].sum()
        link_counts[matches[~is_host[matches]]] += copies[host]
        is_matched_root = np.zeros(len(tile), bool)
        is_matched_root[roots[matches]] = True
        roots[is_matched_root[roots]] = roots[host]
    return pa.table(
        {"doc_id": doc_ids, "root": doc_ids[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _build_document_results(
    documents: DataFrame, sets: DataFrame, forests: DataFrame
) -> DataFrame:
    components = connected_components(forests, "doc_id", "root").withColumnRenamed(
        "node", "doc_id"
    )
    link_counts = forests.groupBy("doc_id").agg(F.sum("links").alias("links"))
    linked_sets = (
        skew_join(
            sets, link_counts.join(components, "doc_id"), ["doc_id"], "left", like=sets
        )
        .select(
            "digest",
            coalesce("component_id", "doc_id").alias("component_id"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        )
        .filter(col("n_links") > 0)
    )
    joined = skew_join(
        documents, materialize(linked_sets), ["digest"], "left", like=documents
    )
    return joined.select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
