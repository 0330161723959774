"""Test that tree-merged chunk encodings match the tokenizer library's token IDs for any chunk boundaries."""

import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm import bpe
from quayside.llm.bpe import (
    BytePairCodec,
    Part,
    ArrowTokenizer,
    merge_encodings,
    split_into_leaves,
    encode_and_merge,
)
from tests.tables import assert_rows

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
PIECES = [
    *(
        "the",
        "ing",
        "a",
        "ab",
        "ΑΣ",
        "İ",
        "ß",
        "7",
        "'",
        "'re",
        "'ll",
        "s",
        "!",
        "`",
        "<|endoftext|>",
        "<|start",
    ),
    *(" ", "\n", "\t", "\xa0", "\x1c", "\x00", "\u2028"),
    *("é", "\u0301", "\u0323", "\u1100", "\u1161", "\u11a8", "漢", "😀"),
]
RUNS = st.tuples(st.sampled_from(PIECES), st.sampled_from([1, 1, 1, 2, 3, 50, 301]))
TEXTS = st.lists(RUNS, max_size=40).map(
    lambda runs: "".join(piece * n for piece, n in runs)
)


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def vocabulary_of(name):
    return ArrowTokenizer(get_tokenizer_path(name).read_text(encoding="utf-8"))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=80, deadline=None, derandomize=True, database=None)
@given(text=TEXTS, leaf_chars=st.integers(20, 400))
@example(text="a" + "\u0301" * 900 + "\u0323", leaf_chars=100)
@example(text="x" + "a" * 4097, leaf_chars=333)
@example(text="it's <|endoftext|>!'re", leaf_chars=1)
def test_merged_leaves_match_full_text_encoding(name, text, leaf_chars):
    arrow_tokenizer = vocabulary_of(name)
    leaves = split_into_leaves(text, leaf_chars)
    parts = [
        Part(leaf, ids.values.to_numpy())
        for leaf, ids in zip(leaves, arrow_tokenizer.encode(pa.array(leaves)))
    ]
    merged = encode_and_merge(parts, arrow_tokenizer.encode_one)
    assert merged.text == text
    assert (
        merged.ids.tolist()
        == arrow_tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_reencodes_words_when_cache_limit_is_exceeded(monkeypatch):
    monkeypatch.setattr(bpe, "MAX_REMEMBERED_WORDS", 2)
    arrow_tokenizer = vocabulary_of(TOKENIZER_FILES[0])
    for text in ("one two three four", "four ` five one", ""):
        assert arrow_tokenizer.encode(pa.array([text])).to_pylist() == [
            arrow_tokenizer.encode_one(text).tolist()
        ]
    assert len(arrow_tokenizer.words) <= 3


def test_merge_inside_long_word_reencodes_only_a_small_window():
    encode = vocabulary_of(TOKENIZER_FILES[0]).encode_one
    input_lengths = []
    left = "thequickbrownfoxjumps" * 300 + "ov"
    right = "erthelazydogandruns" * 300

    def encode_spy(text):
        input_lengths.append(len(text))
        return encode(text)

    merged = merge_encodings(
        Part(left, encode(left)), Part(right, encode(right)), encode_spy
    )
    assert (
        merged.ids.tolist() == encode(left + right).tolist()
        and max(input_lengths) <= 256
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_tokenizer_on_edge_cases(spark, table, name):
    long_text = "It's Ünïcode\n" * 20_000 + "unsplit" * 3_000
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "A <|endoftext|> b"),
        (4, long_text),
        (4, long_text),
        (4, long_text + "!"),
        (None, " " * 5000),
    ]
    reference = Tokenizer.from_file(str(get_tokenizer_path(name)))
    codec = BytePairCodec(spark, get_tokenizer_path(name), leaf_chars=2000)
    ids = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    expected = [
        (row[0], row_ids, reference.decode(row_ids, skip_special_tokens=False))
        for row, row_ids in zip(rows, ids)
    ]
    assert_rows(codec.encode(table(rows), decode=True), expected)

    encoded_df = table(
        [(1, ids[3]), (2, None), (None, [None, -1, 10**6, ids[3][0]])],
        "doc_id bigint, ids array<int>",
    )
    assert_rows(
        codec.decode(encoded_df),
        [(1, expected[3][2]), (2, ""), (None, reference.decode(ids[3][:1]))],
    )


def test_empty_input_returns_no_rows(spark, table):
    assert_rows(
        BytePairCodec(spark, get_tokenizer_path(TOKENIZER_FILES[0])).encode(table([])),
        [],
    )
