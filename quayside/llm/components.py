"""Iterative connected components over an edge list, without collecting a component into one task.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Edges always point
from the larger ``node`` to the smaller ``root``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack

from quayside.llm.joins import skew_aware_join
from quayside.runtime import materialize

EDGES_SCHEMA = "node bigint, root bigint"
LINKS_PER_SLICE = 1_000_000


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Replace the edges with one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = root != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[root[is_non_root]]}
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each slice of sorted edges into stars. Slices that split a node share an edge to stay connected."""
    buffer = [np.empty((2, 0), np.int64)]
    n_buffered = 0
    for batch in batches:
        if n_buffered >= LINKS_PER_SLICE:
            yield to_star_edges(*np.hstack(buffer))
            last_edge = buffer[-1][:, -1:]
            buffer = [last_edge[:, last_edge[0] == batch["node"][0].as_py()]]
            n_buffered = 0
        buffer.append(np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()]))
        n_buffered += len(batch)
    yield to_star_edges(*np.hstack(buffer))


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own."""
    while True:
        edges = materialize(
            edges.repartition("node")
            .sortWithinPartitions("node", "root")
            .mapInArrow(_contract_edges, EDGES_SCHEMA)
        )
        endpoints = edges.select(
            stack(lit(2), "node", "root", "root", lit(None)).alias("root", "parent")
        )
        nodes = materialize(
            endpoints.groupBy("root").agg(
                F.min("parent").alias("parent"), count("*").alias("degree")
            )
        )
        if nodes.filter(col("parent").isNotNull() & (col("degree") > 1)).isEmpty():
            return edges
        with_parents = skew_aware_join(
            edges,
            nodes.filter(col("degree") > 1),
            ["root"],
            spread=["node"],
            weight="degree",
        )
        edges = with_parents.select("node", coalesce("parent", "root").alias("root"))
