"""Fast estimates from samples and from compact summaries that are partially aggregated before the shuffle.

A *market* is a pair of product and partner country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    rand,
    xxhash64,
)

from quayside.functions.measures import (
    has_price,
    price_per_kg,
    record_count,
    sum_measures,
)
from quayside.functions.periods import period
from quayside.operators.dimensions import Dimensions

MARKET_KEY = ["product_code", "country_code"]

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The rank error of an approximate quantile is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 400


def market_sketches(lines: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of markets (8 KB) and ``n_records`` per flow and month."""
    sketch = hll_sketch_agg(xxhash64(*MARKET_KEY), _HLL_LG_CONFIG_K).alias("sketch")
    return (
        lines.dropna(subset=MARKET_KEY)
        .groupBy("flow", "year", "month")
        .agg(sketch, record_count())
    )


def _sketch_merge_aggs() -> list[Column]:
    return [
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_markets"),
        *sum_measures("n_records"),
    ]


def estimate_distinct_markets(sketches: DataFrame) -> DataFrame:
    """Estimate each flow's distinct markets per month, per year (month 0) and overall (year and month 0)."""
    grouping_sets = [["flow", "year", "month"], ["flow", "year"], ["flow"]]
    estimates = sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        *_sketch_merge_aggs()
    )
    return estimates.fillna(0, subset=["year", "month"])


def estimate_distinct_markets_between(
    sketches: DataFrame, period_start: int, period_end: int
) -> DataFrame:
    """Estimate each flow's distinct markets over an inclusive range of months, without rescanning the facts."""
    return (
        sketches.filter(period().between(period_start, period_end))
        .groupBy("flow")
        .agg(*_sketch_merge_aggs())
    )


def estimate_price_quantiles(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of price per kg for each flow and heading."""
    priced = dimensions.attach(lines.filter(has_price()), "hs4_code").filter(
        isnotnull("hs4_code")
    )
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    prices = percentile_approx(
        "price", list(quantiles.values()), _QUANTILE_ACCURACY
    ).alias("prices")
    return (
        priced.withColumn("price", price_per_kg())
        .groupBy("hs4_code", "flow")
        .agg(record_count(), prices)
        .select(
            "flow",
            "hs4_code",
            "n_records",
            *[get("prices", i).alias(name) for i, name in enumerate(quantiles)],
        )
    )


def find_frequent_markets(lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the markets that account for more than ``min_share`` of their flow's records.

    Market cardinality is bounded by the code tables, so per-market counts stay small and merge
    in parallel, and ``est_records`` is exact. The flow totals, one row per flow, reuse the same
    shuffle.
    """
    counts = (
        lines.dropna(subset=MARKET_KEY)
        .groupBy("flow", *MARKET_KEY)
        .agg(count("*").alias("est_records"))
    )
    totals = counts.groupBy("flow").agg(F.sum("est_records").alias("flow_records"))
    is_frequent = col("est_records") > col("flow_records") * min_share
    return counts.join(broadcast(totals), "flow").filter(is_frequent)


def weighted_sample(
    lines: DataFrame,
    certainty_threshold_usd: float = 5_000_000,
    min_probability: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Sample records in proportion to value, adding an inverse-probability ``weight`` for unbiased sums.

    Records worth ``certainty_threshold_usd`` or more are always included, which keeps the heavy tail from
    dominating the sampling error.
    """
    uncapped_probability = greatest(
        F.abs("fob_usd") / certainty_threshold_usd, lit(min_probability)
    )
    probability = least(uncapped_probability, lit(1.0))
    sampled = lines.filter(isnotnull("fob_usd")).filter(rand(seed) < probability)
    return sampled.withColumn("weight", 1 / probability)


def estimate_yearly_totals(sample: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimate FOB value per flow and year from a :func:`weighted_sample`, alongside the exact record count."""
    counts = (
        lines.filter(isnotnull("fob_usd")).groupBy("flow", "year").agg(record_count())
    )
    estimates = sample.groupBy("flow", "year").agg(
        count("*").alias("n_sampled"),
        F.sum(col("weight") * col("fob_usd")).alias("est_fob_usd"),
    )
    return counts.join(estimates, ["flow", "year"], "left").fillna(
        0, ["n_sampled", "est_fob_usd"]
    )
