from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from quayside.llm.exact_dedup import DigestIndex, text_digest
from tests.tables import assert_rows

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "it's an index"), n_buckets=3)


def test_handles_edge_case_rows(table, index, join_plan):
    long_text = "word " * 400_000
    rows = [
        (3, "a \t b"),
        (2, "a\nb"),
        (4, " a b"),
        (5, "a\xa0b"),
        (6, None),
        (7, ""),
        (None, "a b"),
        (None, "alone"),
    ]
    rows += [(8, long_text + "x"), (9, long_text + "y"), (1, "twice"), (1, "twice")]
    result_df = index.add(table(rows))
    expected = [
        (3, 2, 3, False),
        (2, 2, 3, True),
        (None, 2, 3, False),
        (6, 6, 2, True),
        (7, 6, 2, False),
    ]
    expected += [(n, n, 1, True) for n in (4, 5, 8, 9, None)] + [(1, 1, 2, True)] * 2
    assert_rows(result_df.select(*RESULT_COLUMNS), expected)
    assert (
        result_df.filter("doc_id = 3").first().text_sha256 == sha256(b"a b").hexdigest()
    )


def test_incremental_batches_deduplicate_against_stored_index_idempotently(
    spark, table, index, tmp_path
):
    index.add(table([(10 + n, f"text {n}") for n in range(30)]))
    reopened_index = DigestIndex(spark, str(tmp_path / "it's an index"))
    for _ in range(2):
        result_df = reopened_index.add(table([(1, "text  0"), (2, "new"), (3, "new")]))
        assert_rows(
            result_df.select(*RESULT_COLUMNS),
            [(1, 10, 1, False), (2, 2, 2, True), (3, 2, 2, False)],
        )
    file_digests = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert (
        reopened_index.n_buckets == 3
        and sum(map(len, file_digests)) == 31
        and all(digests == sorted(digests) for digests in file_digests)
    )


def test_sort_merge_join_does_not_shuffle_index(table, index, plan_of):
    docs_df = table([(1, "a")])
    index.add(docs_df)
    plan = plan_of(
        index.unseen(docs_df.select(text_digest(col("text")).alias("digest")))
    )
    assert (
        "SortMergeJoin" in plan
        and "LeftAnti" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


@pytest.mark.parametrize("n_buckets", [None, 5])
def test_compaction_writes_one_sorted_file_per_bucket_and_preserves_results(
    table, index, tmp_path, n_buckets
):
    for start_id in (0, 40):
        index.add(table([(n, f"text {n}") for n in range(start_id, start_id + 50)]))
    compacted_index = index.compact(str(tmp_path / "compacted"), n_buckets)
    file_digests = [
        pq.read_table(path)["digest"].to_pylist()
        for path in (tmp_path / "compacted").rglob("*.parquet")
    ]
    assert (
        len(file_digests) == (n_buckets or 3)
        and sum(map(len, file_digests)) == 90
        and all(digests == sorted(digests) for digests in file_digests)
    )
    next_batch_df = table([(100 + n, f"text {n}") for n in range(91)])
    assert_rows(
        compacted_index.add(next_batch_df).select("keep_id"),
        [(n,) for n in (*range(90), 190)],
    )
    with pytest.raises(FileExistsError):
        index.compact(str(tmp_path / "compacted"))


def test_keeps_one_unmodified_row_per_text_despite_duplicate_ids(
    table, index, join_plan
):
    docs_df = table(
        [
            (1, "a b"),
            (1, "a b"),
            (1, "a  b"),
            (2, "a b"),
            (2, "c"),
            (None, "d"),
            (None, "d"),
            (3, None),
            (3, ""),
        ]
    )
    deduplicated_df = index.deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "digest"),
        [(n, "extra") for n in (1, 2, 3, None)],
    )


def test_empty_input_returns_no_rows(table, index):
    assert_rows(index.deduplicate(table([])), [])
