"""Iterative sparse matrix-vector multiplication, implemented as joins and aggregations."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, count

from quayside import runtime
from quayside.runtime import cached, materialize

Step = Callable[[DataFrame], DataFrame]

# Edges are partitioned across all cores, provided the edge count per task stays within these bounds.
_MIN_LINKS_PER_TASK = 10_000
_MAX_LINKS_PER_TASK = 2_000_000

_STEPS_PER_CHECKPOINT = 5


@contextmanager
def propagation(edges: DataFrame, agg_expr: Column) -> Iterator[Step]:
    """Cache materialized ``edges`` (``source``, ``target``, ...) and yield a propagation step function.

    The step takes a ``value`` per ``node``, joins it to the node's outgoing edges, and returns
    ``agg_expr`` per target as the new value. With few enough sources, the edges are partitioned by
    target and the values are broadcast, which avoids a shuffle. Otherwise the edges are partitioned
    by source, and only partial aggregates are shuffled.
    """
    n_edges, n_sources = edges.agg(count("*"), approx_count_distinct("source")).first()
    use_broadcast = n_sources <= runtime.MAX_BROADCAST_ROWS
    n_cores = edges.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        1,
        min(n_cores, n_edges // _MIN_LINKS_PER_TASK),
        math.ceil(n_edges / _MAX_LINKS_PER_TASK),
    )

    with cached(
        edges.repartition(n_partitions, "target" if use_broadcast else "source")
    ) as cached_edges:

        def step(values: DataFrame) -> DataFrame:
            source_values = values.toDF("source", "value")
            joined = cached_edges.join(
                broadcast(source_values) if use_broadcast else source_values, "source"
            )
            return joined.groupBy("target").agg(agg_expr).toDF("node", "value")

        yield step


def iterate_with_checkpoints(
    values: DataFrame, step: Step, iterations: int
) -> DataFrame:
    """Apply ``step`` repeatedly, checkpointing periodically to truncate lineage. The result is materialized."""
    for remaining in reversed(range(iterations)):
        values = step(values)
        if remaining and remaining % _STEPS_PER_CHECKPOINT == 0:
            values = materialize(values)
    return materialize(values)
