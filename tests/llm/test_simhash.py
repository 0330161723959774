import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from quayside.llm import components, simhash
from quayside.llm.bit_slices import find_close_pairs
from tests.llm import by_hand
from tests.tables import assert_rows


def generate_clustered_fingerprints(n, seed, bits=range(64)):
    """Generate unsigned fingerprints, deriving each from an earlier one by flipping up to five of ``bits``."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64)]
    while len(fingerprints) < n:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(6)))
        )
    return fingerprints


def signed(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_comparison_finds_pairs_within_hamming_radius_per_bucket(radius):
    bucket_sizes = [1, 63, 64, 2, 65, 200, 1]
    fingerprints = generate_clustered_fingerprints(sum(bucket_sizes), radius)
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    expected = [
        (i, j)
        for i, end in enumerate(bucket_ends)
        for j in range(i + 1, end)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert (
        expected
        and list(
            zip(
                *find_close_pairs(
                    np.array(fingerprints, np.uint64), bucket_ends, radius
                )
            )
        )
        == expected
    )


def test_long_chain_and_star_each_form_one_connected_component(
    table, monkeypatch, configure
):
    monkeypatch.setattr(components, "LINKS_PER_SLICE", 16)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "8")
    chain = random.Random(0).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (999, node) for node in range(500, 600)
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 500) for node in [*range(501, 600), 999]
    ]
    assert_rows(
        components.find_component_roots(
            table(edges, components.EDGES_SCHEMA).select("node", "root")
        ),
        expected,
    )


def test_splitting_oversized_buckets_preserves_components(table, join_plan):
    fingerprints = dict(
        enumerate(
            generate_clustered_fingerprints(
                500, seed=1, bits=[bit for bit in range(64) if bit % 3 != 1]
            )
        )
    )
    fingerprints_df = table(
        [(n, 0, signed(value)) for n, value in fingerprints.items()],
        "doc_id long, text_key long, fingerprint long",
    )
    grouped_df = simhash.group_fingerprints(fingerprints_df, radius=2, max_bucket=32)
    assert_rows(
        grouped_df.select("doc_id", "component_id"),
        by_hand.component_ids(fingerprints).items(),
    )


def test_buckets_do_not_exceed_max_size(spark):
    fingerprints_df = spark.range(512).toDF("fingerprint")
    assert (
        simhash.build_candidate_buckets(fingerprints_df, radius=2, max_bucket=32)
        .agg(F.max(size("members")))
        .first()[0]
        <= 32
    )


def test_handles_edge_case_rows(table):
    long_text = " ".join(f"w{n}" for n in range(70_000))
    rows = [
        (5, None),
        (6, ""),
        (7, " \n"),
        (8, "One\tÉ"),
        (9, "one É"),
        (10, "one é"),
        (11, "a b c a b c\xa0d"),
        (None, "alone"),
    ]
    rows += [
        (2, long_text),
        (3, long_text + " more"),
        (None, long_text),
        (3, "other text of that id"),
        (9, "one É"),
    ]
    component_ids = [5, 5, 5, 8, 8, 10, 11, None, 2, 2, 2, 3, 8]
    expected = [
        (doc_id, signed(by_hand.simhash(text)), component_id)
        for (doc_id, text), component_id in zip(rows, component_ids)
    ]
    assert_rows(
        simhash.near_duplicate_groups(table(rows)).select(
            "doc_id", "fingerprint", "component_id"
        ),
        expected,
    )

    deduplicated_df = simhash.drop_near_duplicates(
        table(rows + [(8, "ONE É"), (10, "one é")])
    )
    assert_rows(
        deduplicated_df.select("doc_id", "fingerprint"),
        [(doc_id, "extra") for doc_id in set(component_ids)],
    )


def test_empty_input_returns_no_rows(table):
    assert_rows(simhash.near_duplicate_groups(table([])), [])
