import os

import numpy as np
from pyspark.sql.functions import avg, col

from quayside.llm import queries
from quayside.llm.linear import SparseBinaryMatrix
from quayside.llm.quality import (
    N_FEATURES,
    evidence,
    features,
    fit_examples,
    fit_quality_model,
    grade_documents,
    filter_by_quality,
)
from tests.tables import assert_rows, collect_tuples

RATING_SCHEMA = "doc_id bigint, grade double"


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2, -1.5, 1])
    thresholds = np.array([-1, 0.5, 2.5])
    feature_matrix = rng.random((20_000, 3)) < 0.5
    grades = np.searchsorted(
        thresholds, feature_matrix @ weights + rng.logistic(size=20_000)
    )
    model = fit_examples(
        SparseBinaryMatrix(*np.nonzero(feature_matrix), 20_000, N_FEATURES),
        10.0 * grades,
        l1=1,
    )
    assert model.grades.tolist() == [0, 10, 20, 30]
    assert np.allclose(model.weights, weights, atol=0.1) and np.allclose(
        model.thresholds, thresholds, atol=0.1
    )


def test_evidence_measures_mutual_information_between_feature_and_grade():
    informative, independent, constant = range(3)
    feature_indices = [
        [informative, independent, constant],
        [informative, constant],
        [independent, constant],
        [constant],
    ]
    assert np.allclose(
        evidence(SparseBinaryMatrix.of(feature_indices, 4), np.array([0, 0, 1, 1])),
        [4 * np.log(2), 0, 0, 0],
    )


def test_l2_penalty_gives_weight_to_weaker_correlated_feature():
    strong, correlated = range(2)
    feature_indices = [[strong, correlated]] * 12 + [[strong]] * 8 + [[]] * 80
    examples = SparseBinaryMatrix.of(feature_indices, N_FEATURES)
    ratings = np.repeat([0.0, 1.0], [20, 80])
    lasso, elastic_net = (fit_examples(examples, ratings, l1=1, l2=l2) for l2 in (0, 1))
    assert lasso.features.tolist() == [strong]
    assert (
        elastic_net.features.tolist() == [strong, correlated]
        and (elastic_net.weights < 0).all()
    )


def test_features_distinguish_stem_variants_from_repeated_word():
    walked, walker, repeated, both = (
        set(features(text))
        for text in (b"walked a", b"walker a", b"walked walked a", b"walked walker a")
    )
    n_shared_stems = len(["walk", "walke"])
    assert (
        len(both - walked - walker) == n_shared_stems
        and not (both - walked - walker) & repeated
    )


def test_toxic_ranks_below_junk_and_inconclusive_labels_have_null_grade(table):
    flags = [(0, 1), (1, 1), (None, 1), (0, 0), (1, 0), (0, None), (1, None), (None, 0)]
    labels_df = table(
        [(n, *pair) for n, pair in enumerate(flags)],
        "doc_id bigint, quality int, toxic int",
    )
    assert_rows(
        queries.labels_to_grades(labels_df),
        enumerate([0, 0, 0, 1, 2, None, None, None]),
    )


def test_small_training_set_filters_most_toxic_documents(spark):
    docs_df, labels_df = (
        queries.table(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1", name)
        for name in ("documents", "labels")
    )
    train_df, held_out_df = (
        queries.labels_to_grades(labels_df).filter(f"doc_id % 8 {op} 0")
        for op in ("=", "!=")
    )
    graded_df = grade_documents(
        docs_df.join(held_out_df, "doc_id"),
        fit_quality_model(docs_df, train_df),
        queries.CLEAN,
    )
    keep_rates = dict(
        collect_tuples(
            graded_df.join(held_out_df, "doc_id")
            .groupBy("grade")
            .agg(avg(col("keep").cast("int")))
        )
    )
    assert (
        keep_rates[queries.JUNK] < 0.02
        and keep_rates[queries.TOXIC] < 0.15
        and keep_rates[queries.CLEAN] > 0.99
    )


def test_drops_junk_and_toxic_and_keeps_clean_documents_in_held_out_set(spark):
    docs_df, labels_df = (
        queries.table(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1", name)
        for name in ("documents", "labels")
    )
    train_df, held_out_df = (
        queries.labels_to_grades(labels_df).filter(f"doc_id % 4 {op} 0")
        for op in ("!=", "=")
    )
    graded_df = grade_documents(
        docs_df.join(held_out_df, "doc_id"),
        fit_quality_model(docs_df, train_df),
        queries.CLEAN,
    )
    means_df = (
        graded_df.join(held_out_df, "doc_id")
        .groupBy("grade")
        .agg(avg(col("keep").cast("int")), avg("expected_grade"))
    )
    _, keep_rates, mean_grades = zip(*sorted(collect_tuples(means_df)))
    assert (
        keep_rates[queries.JUNK] < 0.02
        and keep_rates[queries.TOXIC] < 0.04
        and keep_rates[queries.CLEAN] > 0.99
    )
    assert np.allclose(mean_grades, [0, 1, 2], atol=0.3)


def test_handles_edge_case_rows(table):
    train_rows = [
        (n, "plain good prose" if n % 2 else "$$$ BUY $$$") for n in range(60)
    ]
    ratings = [(n, 1 + 4 * (n % 2)) for n in range(60)] + [
        (None, 1),
        (1, None),
        (1, 5),
        (999, 3),
        (60, 3),
    ]
    model = fit_quality_model(
        table([*train_rows, (60, None), (None, "x"), train_rows[0]]),
        table(ratings, RATING_SCHEMA),
        max_examples=50,
    )
    assert model.grades.tolist() == [1, 5]

    clean_rows = [
        (None, "plain good prose"),
        (1, "good prose, plain"),
        (1, "good prose, plain"),
    ]
    docs_df = table([*clean_rows, (1, "$$$ BUY " * 200_000), (2, None), (3, " \n")])
    assert_rows(
        filter_by_quality(docs_df, model, 5).select("doc_id", "text", "grade"),
        [(*row, "extra") for row in clean_rows],
    )
    assert_rows(
        grade_documents(docs_df, model, 5).filter("doc_id > 1"),
        [(2, 1.0, 0.0, False), (3, 1.0, 0.0, False)],
    )
    assert_rows(grade_documents(table([]), model, 5), [])


def test_model_without_ratings_rejects_only_blank_texts(table):
    model = fit_quality_model(table([]), table([], RATING_SCHEMA))
    assert_rows(
        grade_documents(table([(1, "any"), (2, "")]), model, 2),
        [(1, None, 1.0, True), (2, None, 0.0, False)],
    )
