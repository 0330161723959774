from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from quayside.llm.sharding import (
    Quota,
    assign_shards,
    allocate_quotas,
    build_hash_ring,
    write_shards,
)
from tests.tables import assert_rows, collect_tuples


def assert_balanced(assigned_df, n_shards):
    assignments = collect_tuples(assigned_df.select("shard", "slot"))
    sizes = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(n_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_overflow_skips_full_shards_and_wraps_around_ring():
    quotas = allocate_quotas({0: 2, 3: 4}, owners=[0, 2, 1, 2], capacity=[2, 2, 2])
    assert list(quotas) == [
        Quota(0, 0, 2, 0, 0),
        Quota(3, 0, 2, 2, 0),
        Quota(3, 2, 2, 1, 0),
    ]


def test_rows_skip_only_full_shards(spark):
    ring_positions, owners = zip(*build_hash_ring(5, 4))
    assigned_df = assign_shards(
        spark.range(2000).toDF("doc_id"), 5, virtual_nodes=4, slack=0.1
    )
    rows = collect_tuples(assigned_df.select(xxhash64("doc_id"), "shard"))
    loads = Counter(shard for _, shard in rows)
    skipped_shards = set()
    for position, shard in rows:
        probe_order = (owners * 2)[bisect_left(ring_positions, position) :]
        skipped_shards.update(probe_order[: probe_order.index(shard)])
    assert skipped_shards and {loads[shard] for shard in skipped_shards} == {
        max(loads.values())
    } == {440}


def test_adding_shard_reassigns_bounded_fraction_of_rows(spark):
    docs_df = spark.range(20_000).toDF("doc_id")
    before_df, after_df = (assign_shards(docs_df, n_shards) for n_shards in (16, 17))
    assert_balanced(after_df, 17)
    assert (
        len(
            set(collect_tuples(before_df.drop("slot")))
            - set(collect_tuples(after_df.drop("slot")))
        )
        < 2 * 20_000 / 17
    )
    assert_rows(assign_shards(docs_df.repartition(5), 16), collect_tuples(before_df))


def test_writes_edge_case_rows_and_hot_key_intact_to_balanced_shards(table, tmp_path):
    rows = [(n, "copy") for n in range(200)] + [
        (None, None),
        (None, ""),
        (1, "copy"),
        (2, "é" * 1_000_000),
    ]
    sharded_df = write_shards(
        assign_shards(table(rows), 7, key="text"), str(tmp_path / "shards")
    )
    assert_balanced(sharded_df, 7)
    assert_rows(
        sharded_df.select("doc_id", "text", "arc"), [(*row, "extra") for row in rows]
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 7


@pytest.mark.parametrize("n_rows", [0, 3])
def test_handles_fewer_rows_than_shards(table, tmp_path, n_rows):
    sharded_df = write_shards(
        assign_shards(table([(n, "") for n in range(n_rows)]), 16),
        str(tmp_path / "shards"),
    )
    assert_rows(
        sharded_df.select("shard", "slot"), [(shard, 0) for shard in range(n_rows)]
    )
