"""Queries that run each operator on a full table in a data directory, hashing large output columns."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    when,
)

from quayside.filesystem import new_scratch_path
from quayside.llm.bpe import BytePairCodec
from quayside.llm.decontamination import measure_contamination
from quayside.llm.exact_dedup import DigestIndex
from quayside.llm.licenses import fit_license_model, scan_licenses
from quayside.llm.line_dedup import drop_repeated_lines
from quayside.llm.quality import QualityModel, fit_quality_model, grade_documents
from quayside.llm.sharding import assign_shards, write_shards
from quayside.llm.simhash import near_duplicate_groups
from quayside.llm.web_archive import read_packages, write_packages

N_SHARDS = 16
VOCABULARY_FILE = "word_bpe_49k.json"
TOXIC, JUNK, CLEAN = range(3)

# Equivalent reference queries in DuckDB SQL.
LINE_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
shared AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed
    WHERE length(line_key) >= 40 GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5),
judged AS (SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN shared USING (line_key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

EXACT_DEDUP_SQL = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM normalized WINDOW equal AS (PARTITION BY text)
"""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_word_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the word-level BPE codec from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return BytePairCodec(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Combine the quality and toxicity labels into an ordinal ``grade``: toxic < junk < clean, or null if undetermined.

    Toxic terms lower the score cumulatively, so toxic must be the lowest grade, the only one with no lower bound.
    """
    is_good = col("quality") == 1
    is_toxic = col("toxic") == 1
    grade = (
        when(is_toxic, TOXIC)
        .when(~is_toxic & ~is_good, JUNK)
        .when(~is_toxic & is_good, CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    return fit_quality_model(
        table(spark, data_dir, "documents"),
        labels_to_grades(table(spark, data_dir, "labels")),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped boilerplate line counts, and a hash of the remaining text."""
    cleaned_df = drop_repeated_lines(table(spark, data_dir, "documents"))
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, and hashes of its token ids and decoded text."""
    encoded_df = load_word_codec(spark, tokenizer_dir).encode(
        table(spark, data_dir, "documents"), decode=True
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups_df.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def ring_sharding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to shards balanced by row count, and return each document's shard and slot."""
    assigned_df = assign_shards(table(spark, data_dir, "documents"), N_SHARDS)
    written_df = write_shards(
        assigned_df, output_dir or new_scratch_path(spark, "shards")
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return written_df.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WACZ packages, with duplicate payloads as revisit records, and read the records back."""
    packages_df = write_packages(
        table(spark, data_dir, "pages"),
        output_dir or new_scratch_path(spark, "web-archive"),
    )
    return read_packages(packages_df).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def exact_dedup(
    spark: SparkSession, data_dir: str, index: str | None = None
) -> DataFrame:
    """Add the documents to the digest ``index`` (a new one by default) and return the retained id for each."""
    digest_index = DigestIndex(spark, index or new_scratch_path(spark, "digest-index"))
    return digest_index.add(table(spark, data_dir, "documents")).drop("text_key")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents, then predict each document's expected grade and probability of being clean."""
    return grade_documents(
        table(spark, data_dir, "documents"),
        train_quality_model(spark, data_dir),
        min_grade=CLEAN,
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, overlapping token count and matching benchmark items."""
    return measure_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families detected in each document and the matching paragraphs."""
    return scan_licenses(table(spark, data_dir, "documents"), fit_license_model())
