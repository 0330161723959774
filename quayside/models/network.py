"""PageRank over the graph of trade flows between municipalities and partner countries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, isnull, lit, substr, when

from quayside.model import EXPORTS
from quayside.models.links import iterate_with_checkpoints, propagation
from quayside.operators.markets import sum_positive_fob
from quayside.runtime import broadcast_if_small, materialize

# A node ID is a one-letter type prefix followed by the code. The pool is a virtual node.
_MUNICIPALITY, _COUNTRY, _POOL = "m", "c", "p"


def _build_trade_edges(municipal: DataFrame) -> DataFrame:
    """Return ``fob_usd`` per ``source`` and ``target``, with edges directed from exporter to importer."""
    municipality_node = concat(lit(_MUNICIPALITY), "municipality_code")
    country_node = concat(lit(_COUNTRY), "country_code")
    is_export = col("flow") == EXPORTS
    return sum_positive_fob(
        municipal, "flow", "municipality_code", "country_code"
    ).select(
        when(is_export, municipality_node).otherwise(country_node).alias("source"),
        when(is_export, country_node).otherwise(municipality_node).alias("target"),
        "fob_usd",
    )


def _build_nodes(edges: DataFrame) -> DataFrame:
    """Return every ``node`` with its total outgoing value, which is null for dangling nodes."""
    sources = edges.select(col("source").alias("node"), "fob_usd")
    targets = edges.select(col("target").alias("node"))
    endpoints = sources.unionByName(targets, allowMissingColumns=True)
    return endpoints.groupBy("node").agg(F.sum("fob_usd").alias("sent_usd"))


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, n_nodes: int, damping: float
) -> DataFrame:
    """Build the transition edges, each of which contributes ``base + weight * value`` to its target.

    Dangling nodes distribute their score uniformly, which would require a global sum in every iteration.
    Instead, a virtual pool node receives a copy of every contribution to a dangling node, so its
    value always equals their total score, and it has an edge to every node.
    """
    node_lookup = broadcast_if_small(nodes, n_nodes)
    share = col("fob_usd") / col("sent_usd")
    trade_edges = edges.join(node_lookup.toDF("source", "sent_usd"), "source").select(
        "source", "target", (damping * share).alias("weight"), lit(0.0).alias("base")
    )
    pool_out_edges = nodes.select(
        lit(_POOL), "node", lit(damping / n_nodes), lit((1 - damping) / n_nodes)
    )
    transitions = trade_edges.union(pool_out_edges).join(
        node_lookup.toDF("target", "sent_usd"), "target"
    )

    is_dangling = isnull("sent_usd")
    by_source = transitions.filter(is_dangling | (col("source") == _POOL)).groupBy(
        "source"
    )

    def sum_dangling(column: str) -> Column:
        return F.sum(when(is_dangling, col(column)).otherwise(0.0)).alias(column)

    pool_in_edges = by_source.agg(
        lit(_POOL).alias("target"), sum_dangling("weight"), sum_dangling("base")
    )
    return transitions.drop("sent_usd").unionByName(pool_in_edges)


def compute_pagerank(
    municipal: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the value-weighted PageRank ``score`` of each municipality and country. Scores sum to 1."""
    edges = materialize(_build_trade_edges(municipal))
    nodes = materialize(_build_nodes(edges))
    n_nodes = max(nodes.count(), 1)
    transitions = materialize(_build_transitions(edges, nodes, n_nodes, damping))

    initial_scores = nodes.select("node", lit(1 / n_nodes).alias("value")).union(
        nodes.agg(lit(_POOL), count_if(isnull("sent_usd")) / n_nodes)
    )
    with propagation(
        transitions, F.sum(col("base") + col("weight") * col("value"))
    ) as step:
        scores = iterate_with_checkpoints(initial_scores, step, iterations)

    node = col("node")
    return scores.filter(node != _POOL).select(
        when(node.startswith(_COUNTRY), "country")
        .otherwise("municipality")
        .alias("kind"),
        substr(node, lit(2)).alias("code"),
        col("value").alias("score"),
    )
