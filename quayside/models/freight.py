"""Impute missing import freight, which would otherwise exclude records from CIF totals.

Log freight per dollar is modelled as an intercept, plus a transport mode effect, a partner country
effect, and a slope times log kilograms per dollar. A single pass aggregates the training rows into
sufficient statistics per mode and country, and the model is fitted on those.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    equal_null,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    regr_sxx,
    regr_sxy,
    try_divide,
    zeroifnull,
)

from quayside.model import IMPORTS
from quayside.runtime import broadcast_if_small, materialize

_FACTORS = ("mode_code", "country_code")

# Pseudo-count that shrinks each code's effect towards 0, as if it had this many extra zero-residual records.
_SHRINKAGE_RECORDS = 3

# Freight is declared in whole dollars, so 0 represents any amount under 50 cents.
_MIN_FREIGHT_USD = 0.25


class FreightErrors(NamedTuple):
    """Mean absolute errors of ln(1 + freight). The baseline applies a flat rate per dollar."""

    n_scored: int
    model: float | None
    baseline: float | None


def filter_estimable_imports(facts: DataFrame) -> DataFrame:
    """Return the imports with a positive FOB value, for which freight can be estimated."""
    return facts.filter((col("flow") == IMPORTS) & (col("fob_usd") > 0))


def _bulkiness() -> Column:
    """Return log kilograms per dollar, or null if the weight is missing or not positive."""
    return log("net_kg") - log("fob_usd")


def _weighted_mean(value_col: str, weight_col: str) -> Column:
    return try_divide(F.sum(col(value_col) * col(weight_col)), F.sum(weight_col))


@dataclass(frozen=True)
class FreightModel:
    """Log-linear freight model. Without training data, ``level`` and ``flat_rate`` are None and estimates are 0."""

    level: float | None
    slope: float
    usual_bulk: float
    flat_rate: float | None
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, imports: DataFrame) -> FreightModel:
        """Fit on the records from :func:`filter_estimable_imports` that have declared freight."""
        log_rate = log(greatest("freight_usd", lit(_MIN_FREIGHT_USD))) - log("fob_usd")
        stats = materialize(
            imports.filter(col("freight_usd") >= 0)
            .withColumns({"bulk": _bulkiness(), "log_rate": log_rate})
            .groupBy(*_FACTORS)
            .agg(
                count("*").alias("n"),
                count("bulk").alias("n_weighed"),
                avg("log_rate").alias("log_rate"),
                avg("bulk").alias("bulk"),
                regr_sxx("log_rate", "bulk").alias("sxx"),
                regr_sxy("log_rate", "bulk").alias("sxy"),
                F.sum("freight_usd").alias("freight_usd"),
                F.sum("fob_usd").alias("fob_usd"),
            )
        )
        n_groups, intercept, slope, mean_bulk, flat_rate = stats.agg(
            count("*"),
            _weighted_mean("log_rate", "n"),
            zeroifnull(F.sum("sxy") / (F.sum("sxx") + _SHRINKAGE_RECORDS)),
            zeroifnull(_weighted_mean("bulk", "n_weighed")),
            try_divide(F.sum("freight_usd"), F.sum("fob_usd")),
        ).first()

        fitted = lit(intercept) * col("n") + slope * zeroifnull(
            col("bulk") - mean_bulk
        ) * col("n_weighed")
        stats = stats.withColumn("residual", col("log_rate") * col("n") - fitted)
        effects = {}
        for factor in _FACTORS:
            code_window = Window.partitionBy(factor)
            effect = F.sum("residual").over(code_window) / (
                F.sum("n").over(code_window) + _SHRINKAGE_RECORDS
            )
            stats = stats.withColumn("effect", effect)
            code_effects = stats.groupBy(col(factor).alias("code")).agg(
                F.max("effect").alias("effect")
            )
            effects[factor] = broadcast_if_small(code_effects, n_groups)
            stats = stats.withColumn(
                "residual", col("residual") - col("effect") * col("n")
            )
        return cls(intercept, slope, mean_bulk, flat_rate, effects)

    def predict(self, imports: DataFrame) -> DataFrame:
        """Add ``predicted_usd``. Unseen codes and missing weights contribute no adjustment."""
        log_rate = lit(self.level) + self.slope * zeroifnull(
            _bulkiness() - self.usual_bulk
        )
        scored = imports.withColumn("log_rate", log_rate)
        for factor, effects in self.effects.items():
            joined = scored.join(effects, equal_null(factor, "code"), "left")
            scored = joined.withColumn(
                "log_rate", col("log_rate") + zeroifnull("effect")
            )
            scored = scored.drop("code", "effect")
        estimate = zeroifnull(exp("log_rate") * col("fob_usd"))
        return scored.select(
            *imports.columns,
            least(estimate, lit(sys.float_info.max)).alias("predicted_usd"),
        )

    def errors(self, predictions: DataFrame) -> FreightErrors:
        """Evaluate predictions on the records that have declared freight."""

        def log_mae(estimate: Column) -> Column:
            return avg(F.abs(log1p(estimate) - log1p("freight_usd")))

        baseline = col("fob_usd") * lit(self.flat_rate)
        labelled = predictions.filter(col("freight_usd") >= 0)
        return FreightErrors(
            *labelled.agg(
                count("*"), log_mae(col("predicted_usd")), log_mae(baseline)
            ).first()
        )
