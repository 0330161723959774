"""Compare iterative algorithms and fitted models with single-machine reference implementations."""

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside import runtime
from quayside.models import families
from quayside.models.freight import FreightModel, filter_estimable_imports
from quayside.models.transport_mode import ModeModel
from quayside.plans import fitted
from quayside.plans.sql import with_shared_tables
from quayside.sources.published import PublishedTables
from tests.by_hand import group_rows
from tests.tables import (
    assert_matches_sql,
    assert_rows,
    read_rows,
    record,
    run_sql,
    collect_tuples,
)


def sum_fob_by(rows, *key_columns):
    valid_rows = [
        row
        for row in rows
        if (row["vl_fob"] or 0) > 0
        and all(row[column] is not None for column in key_columns)
    ]
    return {
        key: sum(row["vl_fob"] for row in group)
        for key, group in group_rows(valid_rows, *key_columns).items()
    }


def marginal_totals(cells, axis):
    totals = Counter()
    for key, value in cells.items():
        totals[key[axis]] += value
    return totals


def page_rank(rows):
    edges = {}
    for (flow, municipality, country), value in sum_fob_by(
        rows, "flow", "co_mun", "co_pais"
    ).items():
        endpoints = ("municipality", municipality), ("country", country)
        edges[endpoints if flow == "exp" else endpoints[::-1]] = value
    nodes = {node for edge in edges for node in edge}
    out_weights = marginal_totals(edges, 0)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (source, target), value in edges.items():
            contributions[target] += scores[source] * value / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [(*node, score) for node, score in scores.items()]


def proportional_fit(rows):
    rows_by_flow_year = group_rows(rows, "flow", "co_ano")
    prior, actual = (
        sum_fob_by(rows_by_flow_year["exp", year], "sh4", "co_pais")
        for year in (2024, 2025)
    )
    targets = marginal_totals(actual, 0), marginal_totals(actual, 1)
    cells = {
        key: value
        for key, value in prior.items()
        if key[0] in targets[0] and key[1] in targets[1]
    }
    for axis in (0, 1) * 20:
        totals = marginal_totals(cells, axis)
        cells = {
            key: value * targets[axis][key[axis]] / totals[key[axis]]
            for key, value in cells.items()
        }
    return [(*key, value, actual.get(key, 0.0)) for key, value in cells.items()]


def all_pairs_families(rows):
    cells = sum_fob_by([row for row in rows if row["flow"] == "exp"], "sh4", "co_mun")
    heading_totals = marginal_totals(cells, 0)
    municipality_totals = marginal_totals(cells, 1)
    total = sum(cells.values())
    specialists = defaultdict(set)
    for (heading, municipality), value in cells.items():
        if Fraction(value) * Fraction(total) >= Fraction(
            heading_totals[heading]
        ) * Fraction(municipality_totals[municipality]):
            specialists[heading].add(municipality)

    nearest = {}
    components = {heading: {heading} for heading in heading_totals}
    for heading in heading_totals:
        left = specialists[heading]
        candidates = [
            (-len(left & right) / len(left | right), code)
            for code, right in specialists.items()
            if left & right
        ]
        neg_similarity, code = min(
            (candidate for candidate in candidates if candidate[1] != heading),
            default=(None, None),
        )
        nearest[heading] = code, neg_similarity and -neg_similarity
        merged = components[heading] | components.get(code, set())
        components.update(dict.fromkeys(merged, merged))
    return [
        (heading, *nearest[heading], min(members), len(members))
        for heading, members in components.items()
    ]


def solve_exactly(matrix, rhs):
    """Solve a linear system by Gauss-Jordan elimination over fractions. ``matrix`` must be positive definite."""
    augmented = np.hstack([matrix, rhs]).astype(object) * Fraction(1)
    for pivot in range(len(augmented)):
        pivot_row = augmented[pivot] / augmented[pivot, pivot]
        augmented -= np.outer(augmented[:, pivot], pivot_row)
        augmented[pivot] = pivot_row
    return augmented[:, len(augmented) :]


def least_squares_forecasts(rows):
    for (flow,), flow_rows in group_rows(rows, "flow").items():
        months = [row["co_ano"] * 12 + row["co_mes"] - 1 for row in flow_rows]
        first_month, n_history = min(months), max(months) - min(months) + 1
        if n_history < 24:
            continue
        timeline = np.arange(first_month, first_month + n_history + 12)
        x_train, x_future = np.split(
            np.column_stack([np.eye(12, dtype=int)[timeline % 12], timeline]),
            [n_history],
        )
        weights = x_future @ solve_exactly(x_train.T @ x_train, x_train.T)
        for (heading,), series in group_rows(
            [row for row in flow_rows if row["sh4"] is not None], "sh4"
        ).items():
            forecast = sum(
                weights[:, row["co_ano"] * 12 + row["co_mes"] - 1 - first_month]
                * Fraction(row["vl_fob"] or 0)
                for row in series
            )
            for index, value in zip(
                timeline[n_history:].tolist(), map(float, forecast), strict=True
            ):
                yield flow, heading, index // 12, index % 12 + 1, (
                    value if value >= 0.001 else 0.0
                ), n_history


@pytest.mark.parametrize(
    ("plan", "directly"),
    [
        (fitted.trade_network_rank, page_rank),
        (fitted.expected_market_flows, proportional_fit),
        (fitted.heading_families, all_pairs_families),
        (fitted.forecast_monthly_trade, least_squares_forecasts),
    ],
)
def test_plan_matches_reference_implementation(spark, data_dir, plan, directly):
    assert_rows(plan(spark, data_dir), directly(read_rows(data_dir, "trade_municipal")))


def test_page_rank_redistributes_dangling_node_scores(spark, publish):
    rows = [
        record(co_mun=municipality, co_pais=country, vl_fob=5.0)
        for municipality, country in ["11", "12", "22"]
    ]
    rows.append(record("imp", co_mun="", co_pais="1", vl_fob=3.0))
    scores = fitted.trade_network_rank(spark, publish(trade_municipal=rows).folder)
    assert_rows(scores, page_rank(rows))
    assert scores.agg(F.sum("score")).first()[0] == pytest.approx(1)


@pytest.mark.parametrize(
    ("plan", "directly"),
    [
        (fitted.trade_network_rank, page_rank),
        (fitted.expected_market_flows, proportional_fit),
    ],
)
def test_iterative_plan_matches_reference_without_broadcasts(
    spark, folders, monkeypatch, plan, directly
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    assert_rows(
        plan(spark, folders["awkward"]),
        directly(read_rows(folders["awkward"], "trade_municipal")),
    )


def test_long_chain_across_tiles_forms_one_family(spark, publish, monkeypatch):
    monkeypatch.setattr(families, "HEADINGS_PER_TILE", 8)
    monkeypatch.setattr(families, "MUNICIPALITIES_PER_SLICE", 50)
    rows = [
        record(sh4=f"{heading:04}", co_mun=f"{edge}-{i}", vl_fob=1.0)
        for edge in range(1, 30)
        for i in range(edge)
        for heading in (edge, edge + 1)
    ]
    rows += [
        record(sh4=f"{h:04}", co_mun=f"own-{h}-{i}", vl_fob=1.0)
        for h in range(32)
        for i in range(60)
    ]
    result = fitted.heading_families(spark, publish(trade_municipal=rows).folder)
    assert_rows(result, all_pairs_families(rows))
    assert_rows(
        result.select("family_code", "family_size").distinct(),
        [("0000", 1), ("0001", 30), ("0031", 1)],
    )


def test_forecast_skips_flows_with_under_two_years_of_history(spark, publish):
    rows = [record(flow, 2024, 1, sh4="0101", vl_fob=10.0) for flow in ("exp", "imp")]
    rows += [record("exp", 2025, 12), record("imp", 2025, 11)]
    forecasts = fitted.forecast_monthly_trade(
        spark, publish(trade_municipal=rows).folder
    )
    assert_rows(forecasts.groupBy("flow", "n_history").count(), [("exp", 24, 12)])


def test_segments_are_a_k_means_solution(spark, data_dir):
    query = """
        SELECT country_code, section_code, sum(fob_usd) AS usd FROM named_lines
        WHERE flow = 'exp' AND fob_usd > 0 AND country_code IS NOT NULL AND section_code IS NOT NULL GROUP BY ALL
    """
    exports = run_sql(data_dir, with_shared_tables(query)).to_pandas()
    values = exports.pivot(
        index="country_code", columns="section_code", values="usd"
    ).fillna(0)
    actual = (
        fitted.segment_countries(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("country_code")
        .sort_index()
    )
    assert list(actual.index) == list(values.index)
    if actual.empty:
        return

    profiles = values.div(values.sum(axis=1), axis=0)
    centroids = profiles.groupby(actual.segment).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assigned_distances = distances[
        np.arange(len(actual)), centroids.index.get_indexer(actual.segment)
    ]
    assert set(actual.segment) <= set(range(1, 7))
    np.testing.assert_allclose(actual.fob_usd, values.sum(axis=1))
    np.testing.assert_allclose(actual.distance, assigned_distances, atol=1e-9)
    np.testing.assert_allclose(assigned_distances, distances.min(axis=1), atol=1e-6)
    assert (assigned_distances**2).sum() <= 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


def test_segment_count_is_capped_by_distinct_profiles(spark, publish):
    tables = publish(
        trade_lines=[
            record(co_pais=str(country), co_ncm="AB"[country % 2], vl_fob=9)
            for country in range(10)
        ],
        products=[{"co_ncm": code, "co_sh6": code} for code in "AB"],
        hs_codes=[{"co_sh6": code, "co_ncm_secrom": code} for code in "AB"],
    )
    sizes = (
        fitted.segment_countries(spark, tables.folder)
        .groupBy("segment", "distance")
        .count()
    )
    assert_rows(sizes, [(1, 0.0, 5), (2, 0.0, 5)])


def test_freight_is_imputed_for_missing_values_and_holdout_year(spark, data_dir):
    query = """
        SELECT year, month, product_code, country_code, mode_code, net_kg, fob_usd, freight_usd FROM lines
        WHERE flow = 'imp' AND fob_usd > 0 AND (year = 2026 OR freight_usd IS NULL)
    """
    predictions = fitted.impute_freight(spark, data_dir)
    assert_matches_sql(
        predictions.drop("predicted_usd"), data_dir, with_shared_tables(query)
    )
    assert all(
        0 <= estimate < float("inf")
        for (estimate,) in collect_tuples(predictions.select("predicted_usd"))
    )


def test_freight_model_beats_flat_rate_baseline_without_label_leakage(spark, folders):
    imports = filter_estimable_imports(
        PublishedTables(spark, folders["realistic"]).lines
    )
    model = FreightModel.fit(imports.where("year < 2026"))
    holdout = imports.where("year = 2026")
    errors = model.errors(model.predict(holdout))
    scored = model.predict(holdout).where("freight_usd >= 0").toArrow().to_pandas()
    assert errors.n_scored == len(scored) > 100
    assert errors.model == pytest.approx(
        abs(np.log1p(scored.predicted_usd) - np.log1p(scored.freight_usd)).mean()
    )
    assert errors.model < 0.4 * errors.baseline

    unlabelled_predictions = model.predict(holdout.drop("freight_usd"))
    assert_rows(
        unlabelled_predictions,
        collect_tuples(model.predict(holdout).drop("freight_usd")),
    )


def test_mode_is_inferred_for_unknown_codes_and_holdout_year(spark, data_dir):
    valid_modes_sql = "SELECT entry_code FROM entries WHERE list_name = 'mode'"
    query = f"""
        SELECT flow, year, month, product_code, country_code, customs_code, net_kg, fob_usd, mode_code FROM lines
        WHERE year = 2026 OR NOT coalesce(mode_code IN ({valid_modes_sql}), false)
    """
    training_modes_sql = f"SELECT DISTINCT mode_code FROM lines WHERE year < 2026 AND mode_code IN ({valid_modes_sql})"
    predictions = fitted.infer_transport_mode(spark, data_dir)
    assert_matches_sql(
        predictions.drop("predicted_mode"), data_dir, with_shared_tables(query)
    )
    predicted_modes = collect_tuples(predictions.select("predicted_mode").distinct())
    assert set(predicted_modes) <= set(
        collect_tuples(run_sql(data_dir, with_shared_tables(training_modes_sql)))
    )


def test_mode_model_beats_majority_class_baseline_without_label_leakage(spark, folders):
    tables = PublishedTables(spark, folders["realistic"])
    labelled = tables.dimensions.flag_listed(tables.lines, "mode", "listed").where(
        "listed"
    )
    model = ModeModel.fit(labelled.where("year < 2026"))
    holdout = labelled.where("year = 2026")
    accuracy = model.accuracy(model.predict(holdout))
    assert accuracy.n_scored > 100
    assert accuracy.model > accuracy.baseline + 0.35

    unlabelled_predictions = model.predict(holdout.drop("mode_code"))
    assert_rows(
        unlabelled_predictions, collect_tuples(model.predict(holdout).drop("mode_code"))
    )
