"""Byte-pair encoding and decoding of whole documents, using a tree merge for long ones.

A long text is recursively split into short leaves, which are encoded in parallel and then merged
pairwise. Tokens near a split point may be wrong, so a window around each boundary is re-encoded
and expanded until it exactly matches the tokens on both sides.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from quayside.llm.batches import slice_batches
from quayside.llm.corpus import texts

LEAF_CHARS = 32_768
INITIAL_WINDOW_CHARS = 64
# Must exceed any split pattern's lookahead, so that matching tokens imply matching word boundaries.
MIN_MATCHING_TOKENS = 8
MAX_REMEMBERED_WORDS = 750_000
WORDS_PER_CALL = 256
SEPARATOR = "`"


class ArrowTokenizer:
    """Per-task tokenizer wrapper that operates on Arrow arrays."""

    def __init__(self, tokenizer_json: str):
        # Spark allocates one core per task, so the library must not start its own threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokens = pa.array(
            map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size())),
            pa.string(),
        )
        a_ids, b_ids, spaced_ids = (
            self.encode_one(text).tolist() for text in ("a", "b", " a \t\n\x0b\x0c\rb ")
        )
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.drops_white_space = spaced_ids == a_ids + b_ids and all(
            token.split() == [token] for token in added_tokens
        )
        self.separator = self.encode_one(SEPARATOR)
        self.words, self.word_ids = pa.array([], pa.string()), self._encode_each([])

    def encode_one(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )

    def _encode_each(self, strings: Sequence[str]) -> pa.ListArray:
        return pa.array(map(self.encode_one, strings), pa.list_(pa.int32()))

    def _encode_words(self, words: Sequence[str]) -> pa.ListArray:
        """Encode separator-delimited words in one call, or individually if the separator token is ambiguous."""
        ids = self.encode_one(f" {SEPARATOR} ".join([*words, ""]))
        ends = np.flatnonzero(np.isin(ids, self.separator))
        if len(ends) != len(words):
            return self._encode_each(words)
        offsets = np.append(0, ends - np.arange(len(ends)))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), np.delete(ids, ends)
        )

    def encode(self, strings: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, caching them per word if whitespace only acts as a delimiter."""
        if not self.drops_white_space:
            return self._encode_each(strings.to_pylist())
        word_lists = pc.ascii_split_whitespace(strings.cast(pa.string()))
        # Put cached words first so they keep their dictionary indices and new words are appended.
        n_cached = min(len(self.words), MAX_REMEMBERED_WORDS)
        dict_array = pa.concat_arrays(
            [self.words[:n_cached], word_lists.flatten()]
        ).dictionary_encode()
        new_words = dict_array.dictionary[n_cached:].to_numpy(zero_copy_only=False)
        word_batches = (
            new_words[start : start + WORDS_PER_CALL]
            for start in range(0, len(new_words), WORDS_PER_CALL)
        )
        self.words = dict_array.dictionary
        self.word_ids = pa.concat_arrays(
            [self.word_ids[:n_cached], *map(self._encode_words, word_batches)]
        )
        ids_per_word = self.word_ids.take(dict_array.indices[n_cached:])
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_lists.offsets), ids_per_word.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, keeping special tokens and skipping null or unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self.tokens))
        ends = np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
        offsets = pa.array(
            np.append(0, ends - np.searchsorted(np.flatnonzero(~in_vocab), ends)),
            pa.int32(),
        )
        if self.tokenizer.decoder is None:
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, self.tokens.take(flat_ids[in_vocab])),
                " ",
            )
        id_lists = pa.ListArray.from_arrays(offsets, flat_ids[in_vocab]).to_pylist()
        return pa.array(
            self.tokenizer.decode_batch(id_lists, skip_special_tokens=False),
            pa.string(),
        )


class Part(NamedTuple):
    """A text segment and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def _find_split_point(text: str, position: int, step: int) -> int:
    """Return the nearest index in direction ``step`` that is not before a combining mark, as marks get reordered."""
    while 0 < position < len(text) and unicodedata.category(text[position]).startswith(
        "M"
    ):
        position += step
    return max(position, 0)


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively split a text in half, ignoring word boundaries, until every leaf is short enough."""
    middle = _find_split_point(text, len(text) // 2, 1)
    if len(text) <= leaf_chars or middle == len(text):
        return [text]
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    """Return the length of the common prefix of two id sequences."""
    length = min(len(first), len(second))
    return int(np.append(first[:length] != second[:length], True).argmax())


def merge_encodings(
    left: Part, right: Part, encode_fn: Callable[[str], np.ndarray]
) -> Part:
    """Merge two adjacent parts into the encoding of their concatenated text.

    Each half of the boundary window is also encoded separately, to align the window with each part
    without character offsets: the left half shares a prefix with the window and a suffix with the
    left part. Where the prefix and suffix overlap, all three have the same tokens at the same position.
    """
    window_chars = INITIAL_WINDOW_CHARS
    while True:
        tail_text = left.text[
            _find_split_point(left.text, len(left.text) - window_chars, -1) :
        ]
        head_text = right.text[: _find_split_point(right.text, window_chars, 1)]
        tail_ids = encode_fn(tail_text)
        head_ids = encode_fn(head_text)
        window_ids = encode_fn(tail_text + head_text)
        prefix_len = _common_prefix_length(tail_ids, window_ids)
        suffix_len = _common_prefix_length(
            head_ids[::-1], window_ids[prefix_len:][::-1]
        )
        n_stale_left = len(tail_ids) - prefix_len
        n_stale_right = len(head_ids) - suffix_len
        left_matches = (
            tail_text == left.text
            or _common_prefix_length(tail_ids[::-1], left.ids[::-1])
            >= n_stale_left + MIN_MATCHING_TOKENS
        )
        right_matches = (
            head_text == right.text
            or _common_prefix_length(head_ids, right.ids)
            >= n_stale_right + MIN_MATCHING_TOKENS
        )
        if left_matches and right_matches:
            boundary_ids = window_ids[prefix_len : len(window_ids) - suffix_len]
            ids = np.concatenate(
                [
                    left.ids[: len(left.ids) - n_stale_left],
                    boundary_ids,
                    right.ids[n_stale_right:],
                ]
            )
            return Part(left.text + right.text, ids)
        window_chars *= 2


def encode_and_merge(
    leaves: Sequence[Part], encode_fn: Callable[[str], np.ndarray]
) -> Part:
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    return merge_encodings(
        encode_and_merge(leaves[:middle], encode_fn),
        encode_and_merge(leaves[middle:], encode_fn),
        encode_fn,
    )


class BytePairCodec:
    """Encode and decode with a ``tokenizers`` vocabulary file, producing the same ids as that library.

    Special tokens are not added, but are recognized when they appear in a text. Truncation and
    padding are disabled. The file is read on the driver and broadcast to the executors.
    """

    def __init__(
        self, spark: SparkSession, path: str | os.PathLike, leaf_chars: int = LEAF_CHARS
    ):
        if leaf_chars < 1:
            raise ValueError("leaf_chars must be positive")
        self.definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )
        self.leaf_chars = leaf_chars

    def encode(self, docs: DataFrame, *, decode: bool = False) -> DataFrame:
        """Return ``doc_id`` and token ``ids`` per row. ``decode`` adds the ``decoded`` text in the same pass.

        Texts that fit in one leaf are encoded without a shuffle. Longer ones are shuffled, and no
        task holds more than one long document's leaves at a time.

        A null or empty text yields no tokens. Rows with a null or duplicate ``doc_id`` and duplicate
        rows are all preserved. Other columns are ignored, and empty input gives an empty result.
        """
        tokenizer_json = self.definition
        leaf_chars = self.leaf_chars

        def build_output(
            tokenizer: ArrowTokenizer, passthrough: pa.RecordBatch, ids: pa.ListArray
        ) -> pa.RecordBatch:
            encoded = passthrough.append_column("ids", ids)
            return (
                encoded.append_column("decoded", tokenizer.decode(ids))
                if decode
                else encoded
            )

        def encode_short_docs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tokenizer, batch in _with_tokenizer(
                tokenizer_json.value, slice_batches(batches, "text")
            ):
                yield build_output(
                    tokenizer, batch.select(["doc_id"]), tokenizer.encode(batch["text"])
                )

        def split_long_docs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text"):
                leaves = pa.array(
                    [
                        split_into_leaves(text, leaf_chars)
                        for text in batch["text"].to_pylist()
                    ]
                )
                yield batch.drop_columns("text").append_column("leaves", leaves)

        def encode_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tokenizer, batch in _with_tokenizer(
                tokenizer_json.value, slice_batches(batches, "text")
            ):
                yield batch.append_column("ids", tokenizer.encode(batch["text"]))

        def merge_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tokenizer, batch in _with_tokenizer(
                tokenizer_json.value, slice_batches(batches, "leaves", 64)
            ):
                parts_per_doc = (
                    [
                        Part(leaf["text"].as_py(), leaf["ids"].values.to_numpy())
                        for leaf in leaves
                    ]
                    for leaves in batch["leaves"]
                )
                ids = pa.array(
                    [
                        encode_and_merge(parts, tokenizer.encode_one).ids
                        for parts in parts_per_doc
                    ],
                    pa.list_(pa.int32()),
                )
                yield build_output(tokenizer, batch.select(["count", "doc_id"]), ids)

        schema = "doc_id bigint, ids array<int>" + (
            ", decoded string" if decode else ""
        )
        rows = texts(docs)
        is_long = octet_length("text") > leaf_chars
        # Duplicate rows are encoded once, and the result is replicated ``count`` times.
        leaves = (
            rows.filter(is_long)
            .withColumn("digest", sha2("text", 256))
            .mapInArrow(
                split_long_docs, "doc_id bigint, digest string, leaves array<string>"
            )
            .select("doc_id", "digest", posexplode("leaves").alias("leaf", "text"))
            .groupBy("doc_id", "digest", "leaf", "text")
            .count()
        )
        merged = (
            leaves.mapInArrow(encode_leaves, f"{leaves.schema.toDDL()}, ids array<int>")
            .groupBy("count", "doc_id", "digest")
            .agg(
                sort_array(collect_list(struct("leaf", "text", "ids"))).alias("leaves")
            )
            .mapInArrow(merge_leaves, f"count bigint, {schema}")
            .withColumn("count", explode(sequence(lit(1), "count")))
        )
        return (
            rows.filter(~is_long)
            .mapInArrow(encode_short_docs, schema)
            .unionByName(merged.drop("count"))
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the ``decoded`` text of its ``ids``. A null list decodes to an empty string."""
        tokenizer_json = self.definition

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tokenizer, batch in _with_tokenizer(
                tokenizer_json.value, slice_batches(batches, "ids")
            ):
                yield batch.select(["doc_id"]).append_column(
                    "decoded", tokenizer.decode(batch["ids"])
                )

        rows = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
        return rows.mapInArrow(decode_batches, "doc_id bigint, decoded string")


def _with_tokenizer(
    tokenizer_json: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[ArrowTokenizer, pa.RecordBatch]]:
    """Yield each batch with a shared tokenizer, built lazily so that empty partitions skip the cost."""
    tokenizer = None
    for batch in batches:
        tokenizer = tokenizer or ArrowTokenizer(tokenizer_json)
        yield tokenizer, batch
