"""Connected components of a graph whose nodes are 64-bit integers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.llm import skew, tasks
from tickmark.sources import scratch

EDGE_SCHEMA = "node long, parent long"


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its component's root (minimum node id) as `parent`.

    Every input edge must satisfy `parent` < `node`. Iterations alternate pointer jumping with
    partition-local edge contraction until every component is a star. (Kiveris et al., "Connected
    components in MapReduce and beyond", 2014.) Any change reduces either the edge count or the sum
    of the endpoints, so these two metrics detect convergence.
    """
    previous_metrics = None
    while True:
        edges, metrics = scratch.materialize_with_metrics(
            scratch.table,
            edges,
            edges="count(*)",
            ends="sum(cast(node as decimal(28)) + parent)",
        )
        if metrics == previous_metrics or metrics["edges"] == 0:
            return edges
        previous_metrics = metrics
        by_node = (
            _jump_pointers(edges)
            .repartition("node")
            .sortWithinPartitions("node", "parent")
        )
        edges = tasks.map_partitions(by_node, _contract_batches, EDGE_SCHEMA)


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star, with one edge from every other node to its minimum node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]


def _jump_pointers(edges: DataFrame) -> DataFrame:
    internal_nodes = (
        edges.selectExpr("stack(2, node, parent, parent, null) as (parent, above)")
        .groupBy("parent")
        .agg(F.min("above").alias("above"), F.count_if(F.isnull("above")).alias("uses"))
        .filter("above is not null and uses > 0")
    )
    joined = skew.salted_join(edges, internal_nodes, "parent", ["node"], "left")
    return joined.select("node", F.coalesce("above", "parent").alias("parent"))


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
    """Contract each batch, carrying its last edge forward because that node may span batches."""
    node = parent = np.empty(0, np.int64)
    for batch in batches:
        node, parent = contract_to_stars(
            np.concatenate([node[-1:], batch["node"].to_numpy()]),
            np.concatenate([parent[-1:], batch["parent"].to_numpy()]),
        )
        yield node[:-1], parent[:-1]
    yield node[-1:], parent[-1:]
