"""Line-level deduplication: remove long boilerplate lines that appear in many documents."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from quayside.llm.corpus import (
    ROW_KEY,
    ASCII_WHITESPACE,
    join_decisions,
    select_keyed_texts,
    texts,
)
from quayside.llm.joins import skew_aware_join
from quayside.runtime import materialize

# Use two independent 64-bit hashes, since a single hash would have collisions across a trillion lines.
LINE_HASH_COLUMNS = ("hash_high", "hash_low")


def _lower_ascii(line: Column) -> Column:
    is_ascii = octet_length(line) == length(line)
    return when(is_ascii, lower(line)).otherwise(
        translate(line, ascii_uppercase, ascii_lowercase)
    )


def hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the position and hashes of each normalized line with at least ``min_chars`` code points."""
    lines = select_keyed_texts(docs).select(
        *ROW_KEY, posexplode(split("text", "\n")).alias("position", "line")
    )
    stripped = btrim("line", lit(ASCII_WHITESPACE))
    keys = lines.filter(length(stripped) >= min_chars).select(
        *ROW_KEY, "position", _lower_ascii(stripped).alias("key")
    )
    hashes = (
        xxhash64(lit(seed), "key").alias(name)
        for seed, name in enumerate(LINE_HASH_COLUMNS)
    )
    return keys.select(*ROW_KEY, "position", *hashes)


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Drop repeated lines and return each row's ``doc_id``, cleaned ``text``, original ``n_lines`` and ``n_dropped``.

    Text is split on line feeds, and lines are compared after trimming ASCII whitespace and
    lowercasing A-Z. A normalized line with at least ``min_chars`` code points that appears in at
    least ``min_documents`` documents is removed from all but the document with the largest id.
    Only hashes are shuffled to find duplicates; the positions to drop are then joined to the texts.

    Null or empty text counts as one empty line, and texts are never truncated. Rows with the same
    id and text count as one document and get identical results. Rows tied for the largest id all
    keep the line, and null ids rank lowest. Other columns are ignored, and empty input returns an
    empty result.
    """
    lines = materialize(hash_lines(docs, min_chars))
    counts_per_doc = lines.groupBy(*LINE_HASH_COLUMNS, *ROW_KEY).count()
    repeated_lines = (
        counts_per_doc.groupBy(*LINE_HASH_COLUMNS)
        .agg(
            count("*").alias("n_documents"),
            F.sum("count").alias("n_uses"),
            F.max("doc_id").alias("keeper"),
        )
        .filter(col("n_documents") >= min_documents)
    )
    drop_positions = materialize(
        skew_aware_join(
            lines,
            repeated_lines,
            LINE_HASH_COLUMNS,
            spread=[*ROW_KEY, "position"],
            weight="n_uses",
            how="inner",
        )
        .filter(~col("doc_id").eqNullSafe(col("keeper")))
        .groupBy(*ROW_KEY)
        .agg(collect_set("position").alias("dropped"))
    )
    n_positions = drop_positions.agg(F.sum(size("dropped"))).first()[0] or 0
    split_docs = join_decisions(
        texts(docs), drop_positions, "left", n_positions
    ).select(
        "doc_id",
        split("text", "\n").alias("lines"),
        coalesce("dropped", array()).alias("dropped"),
    )
    keep_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return split_docs.select(
        "doc_id",
        concat_ws(
            "\n", transform(keep_positions, lambda position: get("lines", position))
        ).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
    )
