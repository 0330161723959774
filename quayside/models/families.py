"""Cluster product headings into families by the municipalities that specialize in exporting them."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from quayside.operators.markets import compute_export_shares
from quayside.runtime import broadcast_if_small, materialize

HEADINGS_PER_TILE = 192
MUNICIPALITIES_PER_SLICE = 8192


def compute_specializations(municipal: DataFrame) -> DataFrame:
    """Flag whether a heading's share of a municipality's exports is at least its national share."""
    is_specialized = (col("local_share") >= col("national_share")).alias(
        "is_specialized"
    )
    return compute_export_shares(municipal, "municipality_code").select(
        "hs4_code", "municipality_code", is_specialized
    )


def find_nearest_headings(specializations: DataFrame, n_headings: int) -> DataFrame:
    """Find each heading's nearest neighbor by exact Jaccard similarity, breaking ties by lowest code.

    A self-join on municipality would be quadratic for municipalities with many headings. Instead,
    headings are hashed into tiles, and intersection sizes for each pair of tiles are computed by a
    matrix multiplication that emits only the best match per heading. Its input is bounded by the tile
    size and the number of municipalities. Headings that overlap no other heading are omitted.
    """
    slice_size = MUNICIPALITIES_PER_SLICE

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_best_matches(headings: pa.Table) -> pa.Table:
        headings = headings.sort_by("hs4_code")
        codes = headings["hs4_code"]
        municipalities = headings["municipalities"].combine_chunks()
        row_idx = municipalities.value_parent_indices().to_numpy()
        slice_ids, col_idx = np.divmod(
            municipalities.flatten().dictionary_encode().indices.to_numpy(), slice_size
        )
        intersections = np.zeros((len(codes), len(codes)))
        for slice_id in range(slice_ids.max() + 1):
            mask = slice_ids == slice_id
            incidence = np.zeros(
                (len(codes), col_idx[mask].max() + 1), dtype=np.float32
            )
            incidence[row_idx[mask], col_idx[mask]] = 1
            intersections += incidence @ incidence.T
        set_sizes = intersections.diagonal()
        jaccard = intersections / (
            set_sizes[:, None] + set_sizes[None, :] - intersections
        )
        np.fill_diagonal(jaccard, 0)
        nearest_codes = codes.take(jaccard.argmax(axis=1))
        return pa.table(
            {
                "hs4_code": codes,
                "nearest_code": nearest_codes,
                "similarity": jaccard.max(axis=1),
            }
        )

    n_tiles = max(2, math.ceil(n_headings / HEADINGS_PER_TILE))
    n_partitions = min(
        math.comb(n_tiles, 2),
        2 * specializations.sparkSession.sparkContext.defaultParallelism,
    )
    tile_id = pmod(xxhash64("hs4_code"), n_tiles).cast("int")
    other_tile_ids = array_remove(sequence(lit(0), lit(n_tiles - 1)), tile_id)
    candidates = (
        specializations.groupBy("hs4_code")
        .agg(collect_list("municipality_code").alias("municipalities"))
        .withColumn("other", explode(other_tile_ids))
        .withColumn(
            "tiles", least(tile_id, "other") * n_tiles + greatest(tile_id, "other")
        )
        .repartition(n_partitions, "tiles")
        .groupBy("tiles")
        .applyInArrow(
            find_best_matches, "hs4_code string, nearest_code string, similarity double"
        )
    )
    best_match = F.min(struct(-col("similarity"), "nearest_code", "similarity")).alias(
        "best"
    )
    matches = (
        candidates.filter(col("similarity") > 0).groupBy("hs4_code").agg(best_match)
    )
    return matches.select("hs4_code", "best.nearest_code", "best.similarity")


def _with_roots(neighbors: DataFrame, n_headings: int) -> DataFrame:
    """Add a ``root`` column that identifies each connected component of the nearest-neighbor graph.

    Similarity never decreases along a path and ties are broken by lowest code, so every path ends in
    a pair of mutual nearest neighbors. The lower code of that pair is the root. Pointer jumping doubles
    the distance covered in each iteration, so the iteration count is logarithmic in the path length.
    """

    def with_next_pointer(df: DataFrame) -> DataFrame:
        """Add ``next``, the pointer of the heading that each row currently points to."""
        lookup = df.select(
            col("hs4_code").alias("reached"), struct("reached", "at_root").alias("next")
        )
        return df.drop("next").join(broadcast_if_small(lookup, n_headings), "reached")

    initial_pointer = {
        "reached": coalesce("nearest_code", "hs4_code"),
        "at_root": lit(False),
    }
    is_mutual = col("next.reached") == col("hs4_code")
    lower_if_mutual = when(is_mutual, least("hs4_code", "reached")).otherwise(
        col("reached")
    )
    pointers = with_next_pointer(materialize(neighbors.withColumns(initial_pointer)))
    pointers = pointers.withColumns({"reached": lower_if_mutual, "at_root": is_mutual})

    pointer_jump = {"reached": col("next.reached"), "at_root": col("next.at_root")}
    for _ in range(n_headings.bit_length()):
        pointers = materialize(with_next_pointer(pointers).withColumns(pointer_jump))
        if pointers.filter(~col("at_root")).isEmpty():
            break
    return pointers.select(*neighbors.columns, col("reached").alias("root"))


def cluster_heading_families(municipal: DataFrame) -> DataFrame:
    """Return each exported heading with its nearest neighbor and its family (connected component)."""
    exports = materialize(compute_specializations(municipal))
    headings = exports.select("hs4_code").distinct()
    n_headings = headings.count()
    neighbors = headings.join(
        find_nearest_headings(exports.filter("is_specialized"), n_headings),
        "hs4_code",
        "left",
    )
    family_window = Window.partitionBy("root")
    return _with_roots(neighbors, n_headings).select(
        *neighbors.columns,
        F.min("hs4_code").over(family_window).alias("family_code"),
        count("*").over(family_window).alias("family_size"),
    )
