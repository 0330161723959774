"""K-means segmentation of export markets by their mix of product sections."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    map_from_entries,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from quayside.functions.literals import create_empty_df
from quayside.model import EXPORTS
from quayside.operators.dimensions import Dimensions
from quayside.operators.markets import sum_positive_fob
from quayside.runtime import materialize

_SCHEMA = "country_code string, fob_usd double, segment int, distance double"


def build_country_profiles(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return total exports to each country and a ``profile`` vector of shares across the ~20 sections."""
    section_codes = (
        dimensions["hs"].agg(sort_array(collect_set("section_code"))).scalar()
    )
    exports = facts.filter(col("flow") == EXPORTS)
    section_totals = sum_positive_fob(
        dimensions.attach(exports, "section_code"), "country_code", "section_code"
    )
    baskets = section_totals.groupBy("country_code").agg(
        F.sum("fob_usd").alias("fob_usd"),
        map_from_entries(collect_list(struct("section_code", "fob_usd"))).alias(
            "basket"
        ),
    )
    profile = transform(
        "sections", lambda s: zeroifnull(try_element_at("basket", s) / col("fob_usd"))
    )
    return baskets.withColumn("sections", section_codes).select(
        "country_code", "fob_usd", profile.alias("profile")
    )


def segment_countries(
    facts: DataFrame, dimensions: Dimensions, n_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return each country's 1-based k-means ``segment`` and its ``distance`` from the centroid."""
    profiles = materialize(build_country_profiles(facts, dimensions))
    if profiles.isEmpty():
        return create_empty_df(facts.sparkSession, _SCHEMA)

    # Unlike the default solver, the row solver handles fewer distinct profiles than segments.
    kmeans = KMeans(
        k=n_segments,
        seed=seed,
        maxIter=100,
        tol=0.0,
        solver="row",
        featuresCol="profile",
    )
    assignments = (
        kmeans.fit(profiles)
        .transform(profiles)
        .withColumn("segment", col("prediction") + 1)
    )

    section_shares = assignments.select(
        "*", posexplode("profile").alias("section", "fraction")
    )
    centroid = avg("fraction").over(Window.partitionBy("segment", "section"))
    return (
        section_shares.withColumn("offset", col("fraction") - centroid)
        .groupBy("country_code", "fob_usd", "segment")
        .agg(sqrt(F.sum(col("offset") * col("offset"))).alias("distance"))
    )
