"""Near-duplicate detection with SimHash fingerprints (Charikar 2002; Manku, Jain and Das Sarma 2007).

By the pigeonhole principle, fingerprints within Hamming distance ``r`` match exactly on at least one of
any ``r + 1`` disjoint bit masks, so only fingerprints that share such a *bucket* are compared. The same
holds for a bucket's unmasked bits, so oversized buckets can be split recursively without missing a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
)
from xxhash import xxh64_intdigest

from quayside.llm.batches import slice_batches
from quayside.llm.bit_slices import find_close_pairs
from quayside.llm.components import EDGES_SCHEMA, find_component_roots, to_star_edges
from quayside.llm.corpus import ROW_KEY, select_keyed_texts, keep_one_per_group
from quayside.llm.joins import skew_aware_join
from quayside.runtime import materialize

HASH_SEED = 42
SHINGLES_PER_SLICE = 65_536
MAX_BUCKET = 2_048
MEMBERS_PER_SLICE = 8_192
BUCKET_KEY = ("mask", "bits")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of UTF-8 text as a signed integer: the bitwise majority of its shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, SHINGLES_PER_SLICE), np.uint64)):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(chunk)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key`` and SimHash ``fingerprint``.

    Text is split on ASCII whitespace and only A-Z is lowercased. Text with fewer than ``shingle_words``
    words forms a single shingle, and text with no words has fingerprint 0.
    """

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            values = pa.array(
                [
                    fingerprint(text, shingle_words)
                    for text in batch["text"].to_pylist()
                ],
                pa.int64(),
            )
            yield batch.drop_columns("text").append_column("fingerprint", values)

    texts_df = select_keyed_texts(docs).select(*ROW_KEY, col("text").cast("binary"))
    return texts_df.mapInArrow(
        add_fingerprints, "doc_id bigint, text_key bigint, fingerprint bigint"
    )


def refine_mask(mask: int, radius: int) -> list[int]:
    """Split the unset bits of ``mask`` into ``radius + 1`` disjoint sets and return ``mask`` extended by each."""
    unset_bits = [
        1 << bit if bit < 63 else -(1 << bit)
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[i :: radius + 1]) for i in range(radius + 1)]


def build_candidate_buckets(
    distinct_df: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Build buckets of at most ``max_bucket`` distinct fingerprints, so that every pair within ``radius`` shares one.

    Splitting terminates because a bucket with ``b`` unmasked bits holds at most ``2 ** b`` fingerprints.
    """

    @arrow_udf("array<bigint>")
    def refine_masks_udf(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        refined_masks = [
            refine_mask(mask, radius) for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(refined_masks, pa.list_(pa.int64())).take(encoded.indices)

    def assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
        exploded_df = df.select("fingerprint", explode(masks).alias("mask"))
        return exploded_df.withColumn(
            "bits", col("fingerprint").bitwiseAND(col("mask"))
        )

    completed_dfs, bucketed_df = [], assign_buckets(
        distinct_df, lit(refine_mask(0, radius)).cast("array<bigint>")
    )
    while True:
        oversized_df = materialize(
            bucketed_df.groupBy(*BUCKET_KEY).count().filter(col("count") > max_bucket)
        )
        if oversized_df.isEmpty():
            break
        joined_df = skew_aware_join(
            bucketed_df,
            oversized_df,
            BUCKET_KEY,
            spread=["fingerprint"],
            weight="count",
        )
        completed_dfs.append(joined_df.filter(col("count").isNull()))
        pending_df = materialize(
            joined_df.filter(col("count").isNotNull()).select("fingerprint", "mask")
        )
        bucketed_df = assign_buckets(pending_df, refine_masks_udf("mask")).distinct()
    members = collect_list("fingerprint").alias("members")
    member_dfs = (
        df.groupBy(*BUCKET_KEY).agg(members).select("members")
        for df in [*completed_dfs, bucketed_df]
    )
    return reduce(DataFrame.union, member_dfs).filter(size("members") > 1)


def build_similarity_edges(
    distinct_df: DataFrame, radius: int, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Build edges with the same connected components as all pairs within ``radius``, at most one per bucket member."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "members", MEMBERS_PER_SLICE):
            values = batch["members"].flatten().to_numpy()
            sizes = batch["members"].value_lengths().to_numpy()
            left_idx, right_idx = find_close_pairs(
                values.view(np.uint64), np.repeat(np.cumsum(sizes), sizes), radius
            )
            yield to_star_edges(values[left_idx], values[right_idx])

    if not 0 <= radius < max_bucket.bit_length():
        raise ValueError(
            "the radius must not be negative, and max_bucket must be at least 2 ** radius"
        )
    return build_candidate_buckets(distinct_df, radius, max_bucket).mapInArrow(
        find_edges, EDGES_SCHEMA
    )


def group_fingerprints(
    fingerprints_df: DataFrame, radius: int = 2, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Add the smallest id (``component_id``) and fingerprint (``root``) of each row's near-duplicate component."""
    fingerprints_df = materialize(fingerprints_df.select(*ROW_KEY, "fingerprint"))
    counts_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n_rows")
    )
    distinct_df = materialize(counts_df)
    roots_df = find_component_roots(
        build_similarity_edges(distinct_df, radius, max_bucket)
    ).withColumnRenamed("node", "fingerprint")
    root_or_self = coalesce("root", "fingerprint")
    with_root_df = materialize(
        distinct_df.join(roots_df, "fingerprint", "left").withColumn(
            "root", root_or_self
        )
    )

    # Most groups are singletons, so only multi-row groups are joined back to the input rows.
    components_df = with_root_df.groupBy("root").agg(
        F.min("first_id").alias("smallest_id"), count("*").alias("n_prints")
    )
    duplicates_df = (
        skew_aware_join(
            with_root_df,
            components_df.filter(col("n_prints") > 1),
            ["root"],
            spread=["fingerprint"],
            weight="n_prints",
        )
        .filter((col("n_rows") > 1) | col("n_prints").isNotNull())
        .select(
            "fingerprint",
            "root",
            "n_rows",
            coalesce("smallest_id", "first_id").alias("smallest_id"),
        )
    )
    labelled_df = skew_aware_join(
        fingerprints_df, duplicates_df, ["fingerprint"], spread=ROW_KEY, weight="n_rows"
    )
    component_id = coalesce("smallest_id", "doc_id").alias("component_id")
    return labelled_df.select(
        *fingerprints_df.columns, component_id, root_or_self.alias("root")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key``, ``fingerprint``, ``component_id`` and ``root``.

    Grouping is exact: buckets are never truncated. Identical fingerprints are deduplicated before comparison.

    Null, empty and whitespace-only texts have fingerprint 0 and are matched like any other. Long texts
    are not truncated. Duplicate rows get identical results. ``component_id`` is null only if all ids in
    the component are null, and ``root`` distinguishes groups that share an id. Other columns are
    ignored, and empty input returns an empty result.
    """
    return group_fingerprints(compute_fingerprints(docs, shingle_words), radius)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group found by :func:`near_duplicate_groups`."""
    groups_df = near_duplicate_groups(docs, shingle_words, radius)
    return keep_one_per_group(
        docs,
        groups_df.withColumn("kept", col("doc_id").eqNullSafe(col("component_id"))),
        "root",
    )
