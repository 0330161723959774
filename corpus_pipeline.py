"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
Stages process texts of any length without truncation, read only ``doc_id`` and ``text``, and return
empty output for empty input. All but the last stage only filter rows and preserve every input column,
regardless of column names or null values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from quayside.filesystem import new_scratch_path
from quayside.llm.decontamination import decontaminate
from quayside.llm.exact_dedup import DigestIndex
from quayside.llm.quality import filter_by_quality
from quayside.llm.queries import CLEAN, train_quality_model, table, load_word_codec
from quayside.llm.simhash import drop_near_duplicates
from quayside.sources.parquet import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier rates more likely clean than junk or toxic.

    The classifier is trained on the labelled documents in ``sf_dir``. Null and blank texts are dropped,
    and ties are kept. Duplicate rows get the same prediction regardless of id.
    """
    return filter_by_quality(docs, train_quality_model(spark, sf_dir), min_grade=CLEAN)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id.

    Null texts are treated as empty and null ids sort last. Exactly one of any duplicate or tied rows is kept.
    """
    return DigestIndex(spark, new_scratch_path(spark, "digest-index")).deduplicate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Documents are linked if their SimHash fingerprints (3-word shingles) are within Hamming distance 2.
    Null and blank texts have fingerprint 0, and null ids sort last. Exactly one of any duplicate or
    tied rows is kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark table in ``sf_dir``.

    Null and empty texts are kept. Each row is checked independently, even if its id is null or duplicated.
    """
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and the SHA-256 hash of the decoded text.

    Null and empty texts produce no tokens. Rows with null ids and duplicate rows are preserved.
    """
    encoded = load_word_codec(spark).encode(docs, decode=True)
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id", n_tokens, "ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result under ``out`` as the next stage's input."""
    docs = table(spark, sf_dir, "documents")
    out = out or new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{out}/{name}")
        docs = read_table(spark, f"{out}/{name}", result.schema)
    return docs
