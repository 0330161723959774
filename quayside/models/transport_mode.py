"""Predict a record's transport mode from its customs office, product, country and price per kilogram.

The model is naive Bayes, so training is a single count of records per feature value and mode, and
prediction is one lookup join per feature.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    floor,
    get,
    lit,
    log,
    when,
    zeroifnull,
)

from quayside.functions.measures import sum_measures
from quayside.operators.members import aggregate_by_code
from quayside.runtime import broadcast_if_small, materialize

_FEATURES = ("customs_code", "product_code", "country_code", "price_band")

# Smoothing pseudo-count added to each feature value, distributed across modes according to the priors.
_SMOOTHING_RECORDS = 20


class ModeAccuracy(NamedTuple):
    """Classification accuracy. The baseline always predicts the most frequent mode."""

    n_scored: int
    model: float | None
    baseline: float | None


def _with_features(facts: DataFrame) -> DataFrame:
    price_band = floor(log("fob_usd") - log("net_kg"))
    return facts.withColumn("price_band", price_band.cast("string"))


@dataclass(frozen=True)
class ModeModel:
    """Naive Bayes classifier for transport mode.

    ``priors`` is sorted by descending probability; ``evidence`` has a log ratio per mode in that order.
    """

    priors: dict[str, float]
    evidence: DataFrame
    n_values: int

    @classmethod
    def fit(cls, labelled: DataFrame) -> ModeModel:
        """Fit on records labelled with a known mode. There are only about a dozen modes."""
        counts = materialize(
            aggregate_by_code(_with_features(labelled), _FEATURES, (), by=["mode_code"])
        )
        mode_counts = counts.groupBy("mode_code").agg(
            *sum_measures("n_records"), count("*").alias("n_values")
        )
        modes = sorted(
            mode_counts.collect(), key=lambda mode: (-mode.n_records, mode.mode_code)
        )
        total = sum(mode.n_records for mode in modes)
        priors = {mode.mode_code: mode.n_records / total for mode in modes}

        def log_ratio(mode: str, prior: float) -> Column:
            n_observed = F.sum(
                when(col("mode_code") == mode, col("n_records")).otherwise(0)
            )
            posterior = (n_observed + _SMOOTHING_RECORDS * prior) / (
                F.sum("n_records") + _SMOOTHING_RECORDS
            )
            return log(posterior / prior)

        log_ratios = array(*[log_ratio(mode, prior) for mode, prior in priors.items()])
        evidence = counts.groupBy("fact_column", "code").agg(
            log_ratios.cast("array<double>").alias("ratios")
        )
        return cls(priors, materialize(evidence), sum(mode.n_values for mode in modes))

    def predict(self, facts: DataFrame) -> DataFrame:
        """Add ``predicted_mode``, null only if no mode was learned. Unseen feature values are ignored."""
        features = _with_features(facts)
        for feature in _FEATURES:
            feature_evidence = self.evidence.filter(
                col("fact_column") == feature
            ).select("code", "ratios")
            lookup = feature_evidence.toDF(feature, f"{feature}_ratios")
            features = features.join(
                broadcast_if_small(lookup, self.n_values), feature, "left"
            )

        def log_score(mode_index: int, prior: float) -> Column:
            terms = [
                zeroifnull(get(f"{feature}_ratios", mode_index))
                for feature in _FEATURES
            ]
            return sum(terms, lit(math.log(prior)))

        scores = array(
            *[log_score(i, prior) for i, prior in enumerate(self.priors.values())]
        )
        best_index = array_position("scores", array_max("scores")).cast("int") - 1
        predicted_mode = get(lit(list(self.priors)).cast("array<string>"), best_index)
        scored = features.withColumn("scores", scores.cast("array<double>"))
        return scored.select(*facts.columns, predicted_mode.alias("predicted_mode"))

    def accuracy(self, labelled_predictions: DataFrame) -> ModeAccuracy:
        """Evaluate predictions for records whose mode is known."""

        def match_rate(prediction: Column) -> Column:
            return avg((prediction == col("mode_code")).cast("int"))

        most_frequent = lit(next(iter(self.priors), None))
        metrics = labelled_predictions.agg(
            count("*"), match_rate(col("predicted_mode")), match_rate(most_frequent)
        )
        return ModeAccuracy(*metrics.first())
