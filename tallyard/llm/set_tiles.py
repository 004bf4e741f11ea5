"""Exact Jaccard comparisons within tiles: bounded groups of host and guest sets (the join sides) that fit in a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, greatest, lit

from tallyard.llm.tasks import Batches, Columns, group_batches_by_key, map_batches

# Approximate shingle budget and maximum number of sets per chunk (one side of a tile).
SHINGLES_PER_PIECE = 1 << 18
SETS_PER_CHUNK = 512
_POSTING_LISTS_PER_BATCH = 4096


def estimate_set_load(size: Column) -> Column:
    """Estimate the chunk capacity used by a set of the given size, in shingles."""
    return greatest(size, lit(SHINGLES_PER_PIECE // SETS_PER_CHUNK))


def num_chunks_for_load(load: Column) -> Column:
    """Return the number of chunks needed for sets with the given total load."""
    return ceil(load / SHINGLES_PER_PIECE)


def find_links_in_tiles(tiled_df: DataFrame, percent: int) -> DataFrame:
    """Return similar host-guest pairs as nodes `a` and `b`, with their `intersection` and `union` sizes.

    `tiled_df` must have the columns `tile`, `is_host`, `is_guest`, `node` and `shingles`.
    """

    def find_links(batches: Batches) -> Iterator[Columns]:
        for tile, host_rows, guest_rows, *sizes in _find_similar_pairs(
            batches, percent
        ):
            yield tile["node"].take(host_rows), tile["node"].take(guest_rows), *sizes

    return map_batches(
        _partition_by_tile(tiled_df),
        find_links,
        "a long, b long, intersection long, union long",
    )


def find_star_edges_in_tiles(tiled_df: DataFrame, percent: int) -> DataFrame:
    """Return edges `(a, b)` with the same connectivity as `find_links_in_tiles`, at most one per node and tile."""

    def find_star_edges(batches: Batches) -> Iterator[Columns]:
        for tile, host_rows, guest_rows, *_ in _find_similar_pairs(batches, percent):
            nodes = tile["node"].to_numpy()
            yield _to_star_edges(nodes[host_rows], nodes[guest_rows])

    return map_batches(_partition_by_tile(tiled_df), find_star_edges, "a long, b long")


def count_matches_in_tiles(tiled_df: DataFrame, percent: int) -> DataFrame:
    """For each `node` and tile, sum the `copies` of its matching sets into `partners`.

    Two sets in the same `family` are compared twice, once with each as host, so only the host counts the match.
    """

    def count_matches(batches: Batches) -> Iterator[Columns]:
        for tile, host_rows, guest_rows, *_ in _find_similar_pairs(batches, percent):
            copies = tile["copies"].to_numpy()
            families = tile["family"].to_numpy()
            match_counts = np.zeros(len(tile), np.int64)
            np.add.at(match_counts, host_rows, copies[guest_rows])
            np.add.at(
                match_counts,
                guest_rows,
                copies[host_rows] * (families[host_rows] != families[guest_rows]),
            )
            yield tile["node"].filter(match_counts > 0), match_counts[match_counts > 0]

    return map_batches(
        _partition_by_tile(tiled_df, "copies", "family"),
        count_matches,
        "node long, partners long",
    )


def _partition_by_tile(tiled_df: DataFrame, *extra: str) -> DataFrame:
    projected_df = tiled_df.select(
        "tile", "is_host", "is_guest", "node", "shingles", *extra
    )
    return projected_df.repartition("tile").sortWithinPartitions("tile")


def _find_similar_pairs(batches: Batches, percent: int) -> Iterator[Columns]:
    """Yield (tile, host row indices, guest row indices, intersection sizes, union sizes) for each tile with matches."""
    for tile_batches in group_batches_by_key(batches, "tile"):
        tile = pa.concat_batches(list(tile_batches))
        nodes = tile["node"].to_numpy()
        sizes = tile["shingles"].value_lengths().to_numpy().astype(np.int64)
        host_rows, guest_rows = (
            np.flatnonzero(tile[flag].to_numpy(zero_copy_only=False))
            for flag in ("is_host", "is_guest")
        )
        intersections = _count_intersections(
            tile["shingles"].flatten().to_numpy(), sizes, host_rows, guest_rows
        )
        unions = sizes[host_rows, None] + sizes[guest_rows] - intersections
        host_idx, guest_idx = np.nonzero(
            (100 * intersections >= percent * unions)
            & (nodes[host_rows, None] != nodes[guest_rows])
        )
        if len(host_idx):
            yield tile, host_rows[host_idx], guest_rows[guest_idx], intersections[
                host_idx, guest_idx
            ], unions[host_idx, guest_idx]


def _count_intersections(
    shingles: np.ndarray,
    sizes: np.ndarray,
    host_rows: np.ndarray,
    guest_rows: np.ndarray,
) -> np.ndarray:
    """Count the shingles shared by each pair of distinct host and guest rows, processing posting lists in batches."""
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    same_as_prev = np.append(False, sorted_shingles[1:] == sorted_shingles[:-1])
    is_shared = same_as_prev | np.roll(same_as_prev, -1)
    list_ids = np.cumsum(~same_as_prev[is_shared]) - 1
    set_ids = set_ids[is_shared]

    intersections = np.zeros((len(host_rows), len(guest_rows)), np.int64)
    num_lists = list_ids[-1] + 1 if len(list_ids) else 0
    for start in range(0, num_lists, _POSTING_LISTS_PER_BATCH):
        postings = slice(
            *np.searchsorted(list_ids, [start, start + _POSTING_LISTS_PER_BATCH])
        )
        incidence = np.zeros(
            (len(sizes), min(_POSTING_LISTS_PER_BATCH, num_lists - start)), np.float32
        )
        incidence[set_ids[postings], list_ids[postings] - start] = 1
        intersections += (incidence[host_rows] @ incidence[guest_rows].T).astype(
            np.int64
        )
    return intersections


def _to_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]
