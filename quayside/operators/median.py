"""Exact per-group medians, computed without shuffling a large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, floor, lit, log, when

from quayside.runtime import broadcast_if_small, materialize

# The first histogram uses log-scale buckets, each about 6% wide regardless of magnitude.
_BUCKETS_PER_LOG_UNIT = 16

# Bucket limit per group for later histograms: one bucket per value if they fit, otherwise equal-width buckets.
MAX_BUCKETS = 100_000


def _find_median_bucket(
    rows: DataFrame, group: Sequence[str], value_col: str, bucket: Column
) -> DataFrame:
    """Return the ``low`` and ``high`` bounds of each group's median bucket and the median's ``rank`` within it.

    The input ``rank`` column is the median's position within ``rows``, or null to use the group's midpoint.
    """
    histogram = rows.groupBy(*group, "rank", bucket.alias("bucket")).agg(
        count("*").alias("size"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    )
    cumulative_window = Window.partitionBy(*group).orderBy("bucket")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_rank = coalesce("rank", ceil(col("n_values") / 2))
    preceding_count = F.sum("size").over(cumulative_window) - col("size")
    return (
        histogram.withColumn("n_values", F.sum("size").over(total_window))
        .withColumn("rank", median_rank - preceding_count)
        .filter(col("rank").between(1, col("size")))
        .drop("bucket")
    )


def compute_exact_medians(
    rows: DataFrame, group: Sequence[str], value_col: str, min_rows: int = 1
) -> DataFrame:
    """Compute the lower ``median`` of a positive column for each non-null group with at least ``min_rows`` rows.

    Each pass builds a histogram of the remaining rows and narrows every group to the bucket containing
    its median. Groups of a few million rows converge in two passes, and each additional pass
    handles ``MAX_BUCKETS`` times as many rows. The result is materialized eagerly.
    """
    group = list(group)
    values = rows.select(*group, value_col)
    initial_buckets = _find_median_bucket(
        values.withColumn("rank", lit(None).cast("long")),
        group,
        value_col,
        floor(log(value_col) * _BUCKETS_PER_LOG_UNIT),
    )
    median_buckets = materialize(initial_buckets.filter(col("n_values") >= min_rows))

    is_converged = col("low") == col("high")
    bucket_index = floor(
        (col(value_col) - col("low")) / (col("high") - col("low")) * MAX_BUCKETS
    )
    refined_bucket = when(col("size") <= MAX_BUCKETS, col(value_col)).otherwise(
        bucket_index
    )

    converged = median_buckets.filter(is_converged)
    while n_pending := median_buckets.filter(~is_converged).count():
        pending = broadcast_if_small(median_buckets.filter(~is_converged), n_pending)
        candidates = values.join(pending, group).filter(
            col(value_col).between(col("low"), col("high"))
        )
        median_buckets = materialize(
            _find_median_bucket(candidates, group, value_col, refined_bucket)
        )
        converged = converged.unionByName(median_buckets.filter(is_converged))
    return converged.select(*group, col("low").alias("median"))
