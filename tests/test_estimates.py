"""Tests that approximate aggregations stay within their stated error bounds."""

import math
import random

import pytest

from quayside.operators import estimates, median
from quayside.plans import analysis
from quayside.plans.sql import with_shared_tables
from tests.tables import record, run_sql, collect_tuples


def index_by_key(rows, key_length):
    rows = collect_tuples(rows)
    by_key = {row[:key_length]: row[key_length:] for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def pair_with_exact(result, data_dir, query, key_length):
    actual = index_by_key(result, key_length)
    exact = index_by_key(run_sql(data_dir, with_shared_tables(query)), key_length)
    assert actual.keys() == exact.keys()
    return [(actual[key], exact[key]) for key in exact]


def test_approx_distinct_markets_is_within_three_percent(spark, data_dir):
    query = """
        SELECT flow, coalesce(year, 0), coalesce(month, 0), count(DISTINCT (product_code, country_code)), count(*)
        FROM lines WHERE product_code IS NOT NULL AND country_code IS NOT NULL GROUP BY flow, ROLLUP (year, month)
    """
    result = analysis.approx_distinct_markets(spark, data_dir)
    for (estimate, n_records), (exact, exact_records) in pair_with_exact(
        result, data_dir, query, 3
    ):
        assert abs(estimate - exact) <= 0.03 * exact
        assert n_records == exact_records


def test_stored_sketches_merge_across_month_range(spark, folders, tmp_path):
    analysis.approx_distinct_markets(
        spark, folders["realistic"], out=str(tmp_path / "sketches")
    )
    result = estimates.estimate_distinct_markets_between(
        spark.read.parquet(str(tmp_path / "sketches")), 202411, 202502
    )
    query = """
        SELECT flow, count(DISTINCT product_code || '/' || country_code) FROM lines
        WHERE year * 100 + month BETWEEN 202411 AND 202502 GROUP BY flow
    """
    for (estimate, _), (exact,) in pair_with_exact(
        result, folders["realistic"], query, 1
    ):
        assert estimate == pytest.approx(exact, rel=0.03)


def test_approx_price_quantiles_are_observed_prices_within_rank_error(spark, data_dir):
    query = """
        SELECT flow, hs4_code, list_sort(list(fob_usd / net_kg)) FROM named_lines
        WHERE fob_usd > 0 AND net_kg > 0 AND hs4_code IS NOT NULL GROUP BY ALL
    """
    result = analysis.approx_price_quantiles(spark, data_dir)
    for (n, *quantiles), (prices,) in pair_with_exact(result, data_dir, query, 2):
        assert n == len(prices)
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            ranks = [
                rank for rank, price in enumerate(prices, start=1) if price == estimate
            ]
            assert min(abs(rank - probability * n) for rank in ranks) <= 0.005 * n + 1


def test_sampled_kpis_are_within_sampling_error(spark, data_dir):
    query = """
        SELECT flow, year, count(*), sum(p), sum(fob_usd), sum(fob_usd * fob_usd * (1 - p) / p)
        FROM (SELECT *, least(greatest(abs(fob_usd) / 5e6, 0.01), 1) AS p FROM lines WHERE fob_usd IS NOT NULL)
        GROUP BY ALL
    """
    for actual, exact in pair_with_exact(
        analysis.sampled_kpis(spark, data_dir), data_dir, query, 2
    ):
        (n_records, n_sampled, estimate), (n, expected_size, total, variance) = (
            actual,
            exact,
        )
        assert n_records == n
        assert abs(n_sampled - expected_size) <= 5 * math.sqrt(expected_size) + 3
        assert abs(estimate - total) <= 5 * math.sqrt(variance) + 1e7


def test_weighted_sample_draws_duplicates_independently_and_always_keeps_large_values(
    publish,
):
    rows = [record(vl_fob=1e6)] * 2000 + [record(vl_fob=-6e6)] * 50 + [record()] * 500
    counts_by_weight = dict(
        collect_tuples(
            estimates.weighted_sample(publish(trade_lines=rows).lines)
            .groupBy("weight")
            .count()
        )
    )
    assert counts_by_weight == {1.0: 50, 5.0: pytest.approx(400, abs=90)}


@pytest.mark.parametrize("max_buckets", [4, median.MAX_BUCKETS])
def test_medians_are_exact_for_skewed_and_clustered_values(
    spark, monkeypatch, max_buckets
):
    monkeypatch.setattr(median, "MAX_BUCKETS", max_buckets)
    rng = random.Random(0)
    groups = {
        "spread": [rng.lognormvariate(0, 30) for _ in range(400)],
        "crowded": [1 + rng.random() * 1e-9 for _ in range(501)],
        "all equal": [2.5] * 300,
        "neighbours": [1.5, math.nextafter(1.5, 2)] * 20,
        "pair": [3.0, 7.0],
        "too small": [1.0],
    }
    df = spark.createDataFrame(
        [(name, x) for name in groups for x in groups[name]], "name string, x double"
    )
    expected = [
        (name, sorted(values)[(len(values) - 1) // 2])
        for name, values in groups.items()
        if len(values) > 1
    ]
    assert sorted(
        collect_tuples(median.compute_exact_medians(df, ["name"], "x", min_rows=2))
    ) == sorted(expected)
