"""Skew-aware join that uses broadcasting or key salting to keep partitions balanced."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quayside.runtime import materialize

MAX_BROADCAST_KEYS = 50_000
MAX_HOT_KEYS = 50_000
MIN_ROWS_PER_SALT = 1_000


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread: Sequence[str],
    weight: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table of fixed-width rows, distributing hot keys across tasks.

    A small lookup table is broadcast. Otherwise, keys whose row count exceeds a threshold are
    salted by a hash of the ``spread`` columns, and their lookup rows are replicated for each salt.
    The threshold scales with the input so that fewer than ``MAX_HOT_KEYS`` keys can exceed it.
    If ``weight`` names a lookup column with each key's row count, ``rows`` is not counted again.
    """
    keys, lookup = list(keys), materialize(lookup)
    if lookup.count() <= MAX_BROADCAST_KEYS:
        return rows.join(broadcast(lookup), keys, how)

    if weight is None:
        rows = materialize(rows)
        key_counts = materialize(rows.groupBy(*keys).count())
    else:
        key_counts = lookup.select(*keys, col(weight).alias("count"))
    n_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    rows_per_salt = max(MIN_ROWS_PER_SALT, math.ceil(n_rows / MAX_HOT_KEYS))
    hot_keys = key_counts.filter(col("count") > rows_per_salt).select(
        *keys, ceil(col("count") / rows_per_salt).alias("n_salts")
    )

    n_salts = coalesce("n_salts", lit(1))
    salted = rows.join(broadcast(hot_keys), keys, "left").withColumn(
        "salt", pmod(xxhash64(*spread), n_salts)
    )
    replicated = lookup.join(broadcast(hot_keys), keys, "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("n_salts")
        .join(replicated.drop("n_salts"), [*keys, "salt"], how)
        .drop("salt")
    )
