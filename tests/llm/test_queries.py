"""Check each query on a realistic corpus against SQL or a reference implementation."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter

import duckdb
import pytest
from tokenizers import Tokenizer

from quayside.llm import queries
from tests.llm import by_hand
from tests.tables import assert_rows, read_rows, collect_tuples


@pytest.fixture
def texts(corpus_dir):
    return {
        row["doc_id"]: row["text"] or "" for row in read_rows(corpus_dir, "documents")
    }


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.line_dedup, queries.LINE_DEDUP_SQL),
        (queries.exact_dedup, queries.EXACT_DEDUP_SQL),
    ],
    ids=["lines", "texts"],
)
def test_deduplication_matches_reference_sql(spark, corpus_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql).to_arrow_table()
    result_df = query(spark, corpus_dir)
    assert result_df.columns == expected.column_names
    assert_rows(result_df, collect_tuples(expected))


def test_bpe_matches_tokenizers_library(spark, corpus_dir, texts):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.VOCABULARY_FILE}"
    )
    encoded = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encoded.items()
    ]
    assert_rows(queries.bpe_round_trip(spark, corpus_dir), expected)


def test_near_duplicates_match_brute_force(spark, corpus_dir, texts):
    fingerprints = {doc_id: by_hand.simhash(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in by_hand.component_ids(fingerprints).items()
    ]
    assert_rows(queries.simhash_near_dedup(spark, corpus_dir), expected)


def test_shards_are_complete_and_balanced(spark, corpus_dir, texts):
    sharded_df = queries.ring_sharding(spark, corpus_dir)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_rows(sharded_df.drop("shard", "slot"), expected)
    assert_rows(
        sharded_df.select("slot", "shard"), [divmod(i, 16) for i in range(len(texts))]
    )


def test_warc_round_trip_preserves_all_pages(spark, corpus_dir):
    first_id_by_payload, expected = {}, []
    for page in sorted(
        read_rows(corpus_dir, "pages"), key=lambda page: page["page_id"]
    ):
        payload = (page["html"] or "").encode()
        record_fields = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        expected.append(
            (
                page["page_id"],
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
        first_id_by_payload.setdefault(payload, page["page_id"])
    assert_rows(queries.warc_round_trip(spark, corpus_dir), expected)


def test_flags_only_documents_overlapping_benchmark(spark, corpus_dir, texts):
    def extract_ngrams(text):
        words = by_hand.tokens(text)
        return set(zip(*(words[start:] for start in range(11))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in read_rows(corpus_dir, "benchmark"))
    )
    expected = {
        doc_id: not benchmark_ngrams.isdisjoint(extract_ngrams(text))
        for doc_id, text in texts.items()
    }
    assert Counter(expected.values())[True] > 5
    assert_rows(
        queries.benchmark_decontamination(spark, corpus_dir).select(
            "doc_id", "contaminated"
        ),
        expected.items(),
    )


def test_license_scan_detects_only_license_notices(spark, corpus_dir, texts):
    markers = {
        "Apache": "Apache L",
        "CC-BY-NC": "BY-NC",
        "GPL": "General Public",
        "MIT": "MIT Lic",
        "proprietary": "rights res",
    }
    expected = [
        (doc_id, [family for family, marker in markers.items() if marker in text])
        for doc_id, text in texts.items()
    ]
    assert_rows(
        queries.license_scan(spark, corpus_dir).select("doc_id", "families"), expected
    )


@pytest.mark.parametrize(
    "query",
    [queries.line_dedup, queries.exact_dedup, queries.benchmark_decontamination],
)
def test_native_query_plans_have_no_python_udfs_or_nested_loop_joins(
    spark, corpus_dir, plan_of, monkeypatch, query
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(plan_of(df)) or original_checkpoint(df),
    )
    plans.append(plan_of(query(spark, corpus_dir)))
    assert len(plans) > 1 and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans)
    )
