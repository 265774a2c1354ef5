"""Connected components.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), whose iteration count is logarithmic in the longest path length. The small-star step
is extended so that each task contracts its local subgraph in bounded-size chunks. The same contraction
runs before the shuffle as a combiner, so the edges of a high-degree node don't all end up in one task.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import salted_lookup_join
from tallyhouse.session import work_folder
from tallyhouse.sources.folders import write_table

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_CHUNK = 500_000


def build_shared_key_edges(
    memberships: DataFrame, node_col: str, key: str
) -> DataFrame:
    """Build edges connecting nodes that share a `key`, using one star per key instead of all pairs."""
    hubs = memberships.groupBy(key).agg(
        F.min(node_col).alias("parent"), F.max(node_col).alias("last")
    )
    shared_keys = hubs.filter(F.col("parent") != F.col("last"))
    return salted_lookup_join(
        memberships, shared_keys, [key], spread_by=node_col, how="inner"
    ).select(node_col, "parent")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `component`, identified by the component's smallest node.

    Component roots (the smallest nodes) and isolated nodes have no row in the result.
    """
    endpoint_cols = edges.columns
    parent_edges = edges.select(
        F.greatest(*endpoint_cols).alias("child"),
        F.least(*endpoint_cols).alias("parent"),
    )
    while True:
        by_child = (
            _contract_edges(parent_edges)
            .repartition("child")
            .sortWithinPartitions("child")
        )
        # Write to storage because a checkpoint keeps the plan's size estimate, which every iteration would square.
        parent_edges = write_table(
            _contract_edges(by_child), work_folder(edges.sparkSession, "links")
        )
        if _is_star_forest(parent_edges):
            return parent_edges.toDF("node", "component")
        parent_edges = _skip_to_grandparents(parent_edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("degree") > 1)).isEmpty()


def _skip_to_grandparents(edges: DataFrame) -> DataFrame:
    grandparents = edges.groupBy(F.col("child").alias("parent")).agg(
        F.min("parent").alias("grandparent")
    )
    joined = salted_lookup_join(edges, grandparents, ["parent"], spread_by="child")
    return joined.select("child", F.coalesce("grandparent", "parent").alias("parent"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    return edges.mapInArrow(_contract_chunks, edges.schema)


def _contract_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= EDGES_PER_CHUNK:
            # In sorted input the largest child may continue in the next chunk, so carry its edge forward.
            stars = _contract_to_stars(pa.Table.from_batches(chunk))
            yield stars[:-1]
            chunk = [stars[-1:]]
    if chunk:
        yield _contract_to_stars(pa.Table.from_batches(chunk))


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Replace `edges` with one edge from each non-root node to the smallest node in its local component."""
    nodes = (
        pa.chunked_array(edges["child"].chunks + edges["parent"].chunks).unique().sort()
    )
    child, parent = (
        pc.index_in(edges[endpoint], nodes).to_numpy()
        for endpoint in ("child", "parent")
    )
    root = np.arange(len(nodes))
    while (child != parent).any():
        np.minimum.at(root, np.maximum(child, parent), np.minimum(child, parent))
        while (root[root] != root).any():
            root = root[root]
        child, parent = root[child], root[parent]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {"child": nodes.take(non_roots), "parent": nodes.take(root[non_roots])}
    )
