"""Connected components under a pairwise predicate within groups, without materialising all pairs.

Each task processes a tile of one or two blocks of a group, skips pairs that are already connected,
and emits at most one edge per member. Groups larger than one tile take two passes. The first
compares adjacent blocks, which connects most of a group of duplicates in linear time. The second
compares only members outside the group's largest component with all blocks, so no match is missed.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskmill.functions.sql import aggregate, with_columns, project
from riskmill.llm.arrays import get_parent_indices, runs, rebatch_by_group
from riskmill.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    labels_to_edges,
    merge_component_labels,
)
from riskmill.llm.frames import stored
from riskmill.workers import Batches, map_batches

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
TestFor = Callable[[pa.RecordBatch], PairPredicate]

_BLOCKS_PER_TILE = 2
_BOTH_SIDES = -1


def find_match_components(
    members: DataFrame, max_blocks: int, test_for: TestFor
) -> DataFrame:
    """Return the ``connected_components`` of all pairs that share a group and satisfy a predicate.

    ``members`` must contain ``grp``, ``node``, the number of ``blocks`` to split the group into (at
    most ``max_blocks``), and any columns the predicate reads. ``test_for(batch)`` returns the
    predicate, which takes two arrays of row indices and returns a boolean for each pair.
    """
    members = with_columns(members, block="pmod(xxhash64(node), blocks)")
    if max_blocks <= _BLOCKS_PER_TILE:
        return connected_components(
            _find_edges(_build_neighbour_tiles(members), test_for)
        )
    members = stored(members)
    initial_components = connected_components(
        _find_edges(_build_neighbour_tiles(members), test_for)
    )
    large_group_members = members.filter(f"blocks > {_BLOCKS_PER_TILE}").join(
        initial_components, "node", "left"
    )
    tiles = _build_cross_component_tiles(
        stored(with_columns(large_group_members, root="coalesce(root, node)"))
    )
    return connected_components(
        initial_components.unionByName(_find_edges(tiles, test_for))
    )


def _build_neighbour_tiles(members: DataFrame) -> DataFrame:
    tile_ids_expr = (
        "sequence(greatest(block - 1, 0), greatest(least(block, blocks - 2), 0))"
    )
    return with_columns(
        members, tile=f"explode({tile_ids_expr})", side=f"{_BOTH_SIDES}L"
    )


def _build_cross_component_tiles(members: DataFrame) -> DataFrame:
    """Build tiles pairing each member outside the largest component with the rest of its group."""
    component_sizes = aggregate(members, "grp", "blocks", "root", size="count(1)")
    group_stats = aggregate(
        component_sizes,
        "grp",
        largest="max_by(root, struct(size, root))",
        outer_blocks="ceil(max(blocks) * (sum(size) - max(size)) / sum(size))",
    )
    members = members.join(stored(group_stats.filter("outer_blocks > 0")), "grp")
    members = with_columns(
        members,
        block="IF(root = largest, outer_blocks + block, pmod(xxhash64(node), outer_blocks))",
        partners="IF(root = largest, outer_blocks, outer_blocks + blocks)",
    )
    paired = with_columns(members, partner="explode(sequence(0, partners - 1))")
    return project(
        paired,
        *(name for name in members.columns if name != "node"),
        node="root",
        tile="least(block, partner) * (outer_blocks + blocks) + greatest(block, partner)",
        side=f"IF(block = partner, {_BOTH_SIDES}, block)",
    ).drop("root", "largest", "outer_blocks", "partners")


def _find_edges(tiles: DataFrame, test_for: TestFor) -> DataFrame:
    partitioned_tiles = tiles.drop("block", "blocks").repartition("grp", "tile")
    sorted_tiles = partitioned_tiles.sortWithinPartitions("grp", "tile", "node")
    return map_batches(sorted_tiles, partial(_find_tile_edges, test_for), EDGE_SCHEMA)


def _find_tile_edges(test_for: TestFor, batches: Batches) -> Batches:
    for batch in rebatch_by_group(batches, "grp", "tile"):
        group, tile, node, side = (
            batch[key].to_numpy() for key in ("grp", "tile", "node", "side")
        )
        node_offsets = runs(group, tile, node)
        labels = np.repeat(node_offsets[:-1], np.diff(node_offsets))
        yield labels_to_edges(
            node,
            _merge_matching_pairs(labels, runs(group, tile), side, test_for(batch)),
        )


def _merge_matching_pairs(
    labels: np.ndarray,
    tile_offsets: np.ndarray,
    side: np.ndarray,
    predicate: PairPredicate,
) -> np.ndarray:
    """Merge the component labels of matching rows within each tile.

    Compares rows 1, 2, 3, ... apart in all tiles at once, skipping tiles once fully connected.
    """
    row_to_tile = get_parent_indices(tile_offsets)
    rows, distance = np.arange(len(labels)), 1
    while len(rows := rows[rows + distance < tile_offsets[row_to_tile[rows] + 1]]):
        right_rows = rows + distance
        is_comparable = (side[rows] != side[right_rows]) | (side[rows] == _BOTH_SIDES)
        candidates = rows[is_comparable & (labels[rows] != labels[right_rows])]
        if len(matches := candidates[predicate(candidates, candidates + distance)]):
            labels = merge_component_labels(labels, matches, matches + distance)
            is_disconnected = (
                np.maximum.reduceat(labels, tile_offsets[:-1]) > tile_offsets[:-1]
            )
            rows = rows[is_disconnected[row_to_tile[rows]]]
        distance += 1
    return labels
