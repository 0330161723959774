"""Helpers for normalizing document tables and applying operators' per-row decisions to them.

Ids may be null or duplicated, so rows are identified by a composite key of id and text hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit, struct, xxhash64

from quayside import runtime
from quayside.llm.joins import skew_aware_join
from quayside.runtime import materialize

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
ROW_KEY = ("doc_id", "text_key")


def texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null texts become empty strings."""
    return docs.select(col("doc_id").cast("long"), _text(docs).alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return :func:`texts` with a ``text_key`` hash that distinguishes rows sharing an id."""
    return texts(docs).withColumn("text_key", xxhash64("text"))


def _text(docs: DataFrame) -> Column:
    return coalesce(docs["text"].cast("string"), lit(""))


def join_decisions(
    docs: DataFrame,
    decisions: DataFrame,
    how: str,
    n_values: int | None = None,
    *,
    keyed: bool = False,
) -> DataFrame:
    """Join documents to materialized, distinct per-row ``decisions`` without sorting the texts.

    ``decisions`` is broadcast if small. If it has array columns, pass their total length as ``n_values``.
    Set ``keyed`` if ``docs`` has a ``text_key`` column instead of ``text``.
    """
    n_values = decisions.count() if n_values is None else n_values
    renamed = decisions.withColumnsRenamed(
        {"doc_id": "decided_id", "text_key": "decided_key"}
    )
    renamed = renamed.hint(
        "broadcast" if n_values <= runtime.MAX_BROADCAST_ROWS else "shuffle_hash"
    )
    text_key = docs["text_key"] if keyed else xxhash64(_text(docs))
    return docs.join(
        renamed,
        docs["doc_id"].eqNullSafe(renamed["decided_id"])
        & (text_key == renamed["decided_key"]),
        how,
    )


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on the row key, preserving all columns."""
    return join_decisions(
        docs, materialize(rejected.select(*ROW_KEY).distinct()), "left_anti"
    )


def keep_one_per_group(
    docs: DataFrame, members: DataFrame, group_col: str
) -> DataFrame:
    """Return the rows of ``docs`` that ``members`` flags as ``kept``, at most one per ``group_col`` value.

    A group can only have several flagged rows if ids are duplicated or null. Such ties are resolved
    by keeping one row with the lowest ``text_key``.
    """
    members = materialize(members.select(*ROW_KEY, group_col, "kept"))
    kept_members = members.filter("kept")
    group_stats = kept_members.groupBy(group_col).agg(
        count("*").alias("n_marked"), F.min("text_key").alias("winner")
    )
    tied_groups = materialize(group_stats.filter(col("n_marked") > 1))
    dropped_keys = members.filter(~col("kept")).select(*ROW_KEY)
    if tied_groups.isEmpty():
        return drop_rejected(docs, dropped_keys)
    tied_members = skew_aware_join(
        kept_members,
        tied_groups,
        [group_col],
        spread=ROW_KEY,
        weight="n_marked",
        how="inner",
    )
    winner_keys = materialize(
        tied_members.filter(col("text_key") == col("winner"))
        .select(*ROW_KEY)
        .distinct()
    )
    grouped_winners = join_decisions(docs, winner_keys, "left_semi").groupBy(
        docs["doc_id"], xxhash64(_text(docs))
    )
    untied_docs = drop_rejected(docs, dropped_keys.union(tied_members.select(*ROW_KEY)))
    return untied_docs.union(
        grouped_winners.agg(first(struct("*")).alias("row")).select("row.*")
    )
