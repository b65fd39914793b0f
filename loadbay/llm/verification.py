"""Exact similarity verification without materializing the candidate pairs.

Candidates are grouped into cells: documents that co-occur in a set of posting lists. Each cell is
split into tiles of bounded size, and a task compares the candidates within a tile.

When computing connected components, a task skips pairs that are already connected and returns only
edges that merge components. In a multi-tile cell each document is assigned to two tiles, which
connects a large cluster of near-duplicates at linear cost. Only the documents left outside the
cell's largest component (flagged ``stray``) are then compared against all other tiles, so no edge
between two components is missed. If a cell has many strays, those that provably have no such edge
are pruned first (see ``reach``).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.llm.corpus import join_by_id, settle
from loadbay.llm.reach import filter_cross_component_candidates
from loadbay.llm.segments import SegmentScheme
from loadbay.llm.words import group_sums, concat_ranges, group_offsets
from loadbay.operators.components import connected_components
from loadbay.operators.joins import join_on
from loadbay.session import shuffle_partitions

# Caps the number of documents per tile, even when the texts are very short.
_MAX_DOCS_PER_TILE = 400
# Small tiles connect a large cell just as well and parallelize better. The first pass uses up to
# _FINER times as many tiles, while keeping about _FEWEST_MEETING or more documents in each.
_FINER, _FEWEST_MEETING = 16, 32
# Each tile of strays costs one pass over its cell; pruning them costs about this many passes.
_STRAY_TILE_THRESHOLD = 4
_LINKS_PER_TASK = 1_000_000


class Candidates:
    """Similarity join candidates and their texts, which are fetched once.

    Args:
        members: One row per ``cell`` and ``doc_id``, with ``n_shingles`` and two bitmasks over the
            cell's posting lists: those the document ``probes`` and those it is ``listed`` in.
        docs: ``doc_id`` and ``text``.
    """

    def __init__(
        self,
        members: DataFrame,
        docs: DataFrame,
        scheme: SegmentScheme,
        tile_shingles: int,
    ) -> None:
        self._scheme = scheme
        self._tile_shingles = tile_shingles
        self._load = F.col("n_shingles") + tile_shingles // _MAX_DOCS_PER_TILE
        tiles = F.least(F.ceil(F.sum(self._load) / tile_shingles), F.count("*"))
        fine_tiles = F.least(_FINER * tiles, F.ceil(F.count("*") / _FEWEST_MEETING))
        first_tiles = F.when(tiles > 1, F.greatest(tiles, fine_tiles)).otherwise(1)
        cells = members.groupBy("cell").agg(
            tiles.alias("tiles"), first_tiles.alias("first_tiles")
        )
        self._members = settle(join_on(members, cells, "cell"))
        self._texts = settle(join_by_id(docs, self._members, "left_semi"))

    def all_links(self) -> DataFrame:
        """Return every similar pair as ids ``a`` < ``b`` with their ``similarity``."""
        singleton_columns = {
            "component": F.col("doc_id"),
            "stray": F.lit(True),
            "stray_tiles": F.col("tiles"),
        }
        members = self._members.withColumns(singleton_columns)
        return self._links(members, _stray_assignments(), only_new=False).distinct()

    def components(self) -> DataFrame:
        """Return each candidate's ``doc_id`` and ``component``, the component's minimum id."""
        nodes = self._texts.select("doc_id")
        members = self._members.withColumns(
            {"component": F.col("doc_id"), "stray": F.lit(True)}
        )
        initial_components = settle(
            _compute_components(
                nodes, self._links(members, _all_pairs_assignments(), only_new=True)
            )
        )
        multi_tile_members = self._members.filter("tiles > 1")
        if not multi_tile_members.count():
            return initial_components
        members = self._cells_with_strays(
            join_by_id(multi_tile_members, initial_components)
        )
        needs_pruning = F.col("stray_tiles") > _STRAY_TILE_THRESHOLD
        if members.filter(needs_pruning).count():
            candidates = filter_cross_component_candidates(
                members.filter(needs_pruning), self._texts, self._scheme
            )
            members = self._cells_with_strays(
                members.filter(~needs_pruning).union(candidates)
            )
        if not members.count():
            return initial_components
        edges = self._links(members, _stray_assignments(), only_new=True)
        return _compute_components(
            nodes, edges.select("a", "b").union(initial_components)
        )

    def _cells_with_strays(self, members: DataFrame) -> DataFrame:
        """Return the members of multi-component cells, with tile counts and a ``stray`` flag."""

        def count_tiles(load: Column) -> Column:
            return F.least(F.ceil(load / self._tile_shingles), F.sum("members"))

        members = settle(members.drop("tiles", "stray_tiles", "stray"))
        component_stats = members.groupBy("cell", "component").agg(
            F.sum(self._load).alias("load"), F.count("*").alias("members")
        )
        cells = component_stats.groupBy("cell").agg(
            F.max(F.struct("load", "component"))["component"].alias("largest"),
            count_tiles(F.sum("load")).alias("tiles"),
            count_tiles(F.sum("load") - F.max("load")).alias("stray_tiles"),
        )
        members = join_on(members, cells.filter("stray_tiles > 0"), "cell")
        return settle(
            members.withColumn("stray", F.expr("component != largest")).drop("largest")
        )

    def _links(
        self, members: DataFrame, assignments: Column, only_new: bool
    ) -> DataFrame:
        """Shuffle texts to their assigned tiles and find edges, bundling small tiles per task."""
        scheme, spark = self._scheme, members.sparkSession
        total_load = (
            members.agg(F.sum(self._load * F.size(assignments))).first()[0] or 0
        )
        n_bundles = max(
            4 * shuffle_partitions(spark), total_load // self._tile_shingles
        )
        return (
            join_by_id(self._texts, members)
            .select("*", F.inline(assignments))
            .withColumn("bundle", F.pmod(F.xxhash64("cell", "tile"), F.lit(n_bundles)))
            .groupBy("bundle")
            .applyInArrow(
                lambda bundle: _find_edges(scheme, bundle, only_new),
                "a long, b long, similarity double",
            )
        )


def _tile_assignment(tile: Column, asks: bool, answers: bool) -> Column:
    return F.struct(
        tile.alias("tile"), F.lit(asks).alias("asks"), F.lit(answers).alias("answers")
    )


def _all_pairs_assignments() -> Column:
    """Assign a document to up to two tiles, within which all pairs are compared."""
    tiles = (_hash_to_tile("first_tiles", seed) for seed in (0, 1))
    return F.array_distinct(
        F.array(*(_tile_assignment(tile, asks=True, answers=True) for tile in tiles))
    )


def _hash_to_tile(count: str, seed: int) -> Column:
    return F.pmod(F.xxhash64("cell", "doc_id", F.lit(seed)), F.col(count))


def _stray_assignments() -> Column:
    """Assign a document to a grid of stray tiles (rows) by tiles of all members (columns)."""

    def assign_tile(row: Column, column: Column, asks: bool) -> Column:
        return _tile_assignment(row * F.col("tiles") + column, asks, answers=not asks)

    def tile_range(count: str) -> Column:
        return F.sequence(F.lit(0), F.col(count) - 1)

    target_tiles = F.transform(
        tile_range("stray_tiles"),
        lambda row: assign_tile(row, _hash_to_tile("tiles", 0), False),
    )
    query_tiles = F.transform(
        tile_range("tiles"),
        lambda column: assign_tile(_hash_to_tile("stray_tiles", 1), column, True),
    )
    return F.when(F.col("stray"), F.concat(target_tiles, query_tiles)).otherwise(
        target_tiles
    )


def _find_edges(scheme: SegmentScheme, bundle: pa.Table, only_new: bool) -> pa.Table:
    """In each tile, compare query rows (``asks``) with their candidate targets (``answers``)."""
    bundle = bundle.sort_by(
        [(name, "ascending") for name in ("cell", "tile", "doc_id")]
    )
    cell, tile, doc_id, component, probes, listed, stray, asks, answers = (
        bundle[name].to_numpy()
        for name in "cell tile doc_id component probes listed stray asks answers".split()
    )
    component = component.copy()
    shingles, sizes = scheme.exact_sets(bundle["text"].combine_chunks())
    starts = group_offsets(sizes)
    shingle_to_query = np.full(shingles.max() + 1, -1)
    tile_boundaries = (
        np.flatnonzero((cell[1:] != cell[:-1]) | (tile[1:] != tile[:-1])) + 1
    )

    edges = [np.empty((4, 0), np.int64)]
    for rows in np.split(np.arange(len(bundle)), tile_boundaries):
        targets = rows[answers[rows]]
        for query in rows[asks[rows]]:
            candidates = targets[component[targets] != component[query]]
            if not len(candidates):
                continue
            shares_list = (
                probes[query] & listed[candidates] | listed[query] & probes[candidates]
            ) != 0
            # A pair of strays occurs twice, so compare it only when the query has the smaller id.
            is_canonical = ~stray[candidates] | (doc_id[candidates] > doc_id[query])
            max_overlap = np.minimum(sizes[candidates], sizes[query])
            passes_size_filter = scheme.are_similar(
                max_overlap, sizes[candidates] + sizes[query] - max_overlap
            )
            candidates = candidates[shares_list & is_canonical & passes_size_filter]

            shingle_to_query[shingles[starts[query] : starts[query] + sizes[query]]] = (
                query
            )
            candidate_shingles = shingles[
                concat_ranges(starts[candidates], sizes[candidates])
            ]
            overlaps = group_sums(
                shingle_to_query[candidate_shingles] == query, sizes[candidates]
            )
            union_sizes = sizes[candidates] + sizes[query] - overlaps
            matches = np.flatnonzero(scheme.are_similar(overlaps, union_sizes))
            if only_new and len(matches):
                matched_components, first_indices = np.unique(
                    component[candidates[matches]], return_index=True
                )
                component[rows[np.isin(component[rows], matched_components)]] = (
                    component[query]
                )
                matches = matches[first_indices]
            edges.append(
                np.array(
                    [np.full_like(candidates, query), candidates, overlaps, union_sizes]
                )[:, matches]
            )
    a, b, overlaps, union_sizes = np.concatenate(edges, axis=1)
    return pa.table(
        {"a": doc_id[a], "b": doc_id[b], "similarity": overlaps / union_sizes}
    )


def _compute_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute connected components, first compressing edges per partition to save iterations."""
    edges = settle(edges.select("a", "b"))
    coalesced = edges.coalesce(edges.count() // _LINKS_PER_TASK + 1)
    return connected_components(
        nodes, coalesced.mapInArrow(_compress_edges, edges.schema)
    )


def _compress_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Use union-find to link each node directly to the smallest node reachable in the partition."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent_node := parent.setdefault(node, node)) != node:
            parent[node] = parent[parent_node]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_numpy().tolist(), batch["b"].to_numpy().tolist()):
            low, high = sorted((find_root(a), find_root(b)))
            parent[high] = low
    nodes = list(parent)
    roots = [find_root(node) for node in nodes]
    yield pa.record_batch(
        {"a": pa.array(nodes, pa.int64()), "b": pa.array(roots, pa.int64())}
    )
