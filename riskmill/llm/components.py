"""Distributed connected components for graphs of any size."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskmill.functions.sql import aggregate, project
from riskmill.llm.frames import stored, materialise_with_metrics
from riskmill.sources.scratch import leaves_only_its_result
from riskmill.workers import Batches, map_batches

EDGES_PER_TASK = 500_000
EDGE_SCHEMA = "node long, root long"


def merge_component_labels(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components along ``src``-``dst`` edges. A label is its component's lowest row index."""
    labels = labels.copy()
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def labels_to_edges(nodes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each node to the root given by its label, excluding self-loops."""
    has_parent = nodes[labels] != nodes
    return pa.record_batch(
        {"node": nodes[has_parent], "root": nodes[labels[has_parent]]}
    )


@leaves_only_its_result
def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in ``links`` to its ``root``, the smallest node in its component.

    Root nodes have no row of their own. Each iteration contracts the edges within every task into
    stars, then redirects each edge to its root's parent (the small-star and large-star steps of
    Kiveris et al., 2014), until only stars remain.
    """
    oriented_df = project(links, node="greatest(node, root)", root="least(node, root)")
    links, edge_metrics = materialise_with_metrics(
        oriented_df.filter("node != root").distinct(), links="count(1)"
    )
    while True:
        num_partitions = max(math.ceil(edge_metrics["links"] / links_per_task), 1)
        contract_partition = partial(_contract_edges, 2 * links_per_task)
        if num_partitions == 1:
            return stored(
                map_batches(links.coalesce(1), contract_partition, EDGE_SCHEMA)
            )
        stars_df = stored(
            map_batches(
                links.repartition(num_partitions, "node"),
                contract_partition,
                EDGE_SCHEMA,
            )
        )
        parents_df, parent_metrics = materialise_with_metrics(
            aggregate(
                stars_df, "node", parent="min(root)", roots="count(DISTINCT root)"
            ),
            forks="count_if(roots > 1)",
        )
        joined_df = stars_df.join(
            project(parents_df, "parent", root="node"), "root", "left"
        )
        redirected_df = project(
            joined_df, "node", root="coalesce(parent, root)", moved="parent IS NOT NULL"
        )
        links, edge_metrics = materialise_with_metrics(
            aggregate(redirected_df, "node", "root", moved="any(moved)"),
            links="count(1)",
            moved="count_if(moved)",
        )
        links = links.drop("moved")
        if not parent_metrics["forks"] and not edge_metrics["moved"]:
            return links


def build_group_edges(members_df: DataFrame) -> DataFrame:
    """Build one edge per row, connecting each ``node`` to the smallest node in its ``grp``."""
    members_df = stored(members_df)
    roots_df = stored(aggregate(members_df, "grp", root="min(node)"))
    return members_df.join(roots_df, "grp").select("node", "root")


def components_to_groups(components_df: DataFrame) -> DataFrame:
    """Convert ``connected_components`` output to (``node``, ``grp``) rows, including root nodes."""
    roots_df = project(components_df.select("root").distinct(), "root", node="root")
    return project(components_df.unionByName(roots_df), "node", grp="root")


def _contract_edges(links_at_once: int, batches: Batches) -> Batches:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered_batch.num_rows for buffered_batch in buffer) >= links_at_once:
            yield _build_star_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(pa.concat_batches(buffer))


def _build_star_edges(links: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.stack([links["node"].to_numpy(), links["root"].to_numpy()])
    nodes, (src, dst) = np.unique(endpoints, return_inverse=True)
    return labels_to_edges(
        nodes, merge_component_labels(np.arange(len(nodes)), src, dst)
    )
