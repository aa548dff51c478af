"""Tests for fitted models against a reference optimiser and held-out data."""

from collections import Counter

import numpy as np
import pytest

from tests.support import (
    as_code,
    is_ill,
    read_rows,
    make_record,
    records,
    to_tuples,
    read_valid_rows,
)
from wavemart.health.questionnaire import ALL_SYMPTOMS
from wavemart.plans import breakdowns, models
from wavemart.sources import files


def deduplicate_november_rows(folder, predicate):
    rows = (
        row
        for row in read_valid_rows(folder)
        if row["ano_mes"] == "202011" and predicate(row)
    )
    return {row["record_no"]: row for row in rows}


def override_november_answers(folder_of, folder, **overrides):
    rows = read_rows(folder, "survey_raw")
    updated_rows = [
        row | overrides if row["ano_mes"] == "202011" else row for row in rows
    ]
    return folder_of(survey_raw=updated_rows)


@pytest.mark.parametrize("data", ["messy", "sample"])
def test_care_odds_ratios_match_newton_raphson_solution(spark, request, data):
    folder = request.getfixturevalue(data)
    binary_features = {
        "feminino": ("a003", 2),
        "rural": ("v1022", 2),
        "plano_saude": ("b011", 1),
    }
    binary_features |= {
        name: (name, 1) for name in ("b0011", "b0012", "b0013", "b0014", "b00111")
    }
    rows = list(filter(is_ill, read_valid_rows(folder)))
    x = np.array(
        [
            [1, min(as_code(row["a002"]), 100) / 100]
            + [
                as_code(row[question]) == answer
                for question, answer in binary_features.values()
            ]
            for row in rows
        ]
    )
    y = np.array([as_code(row["b002"]) == 1 for row in rows])
    ridge = 0.001 * np.diag([0] + [1] * 9)
    beta = np.zeros(10)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) / len(y) + ridge
        beta -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + ridge @ beta)

    actual = models.care_seeking_model(spark, folder).collect()
    expected = dict(zip(["intercept", "idade", *binary_features], np.exp(beta)))
    assert {row.feature: row.odds_ratio for row in actual} == pytest.approx(
        expected, rel=1e-3
    )
    assert {row.training_rows for row in actual} == {len(rows)}


def test_care_model_is_empty_for_single_class_training_data(spark, folder_of):
    folder = folder_of(
        survey_raw=records((5, {"b0011": "1", "b002": "1"}), (5, {"b002": "2"}))
    )
    assert models.care_seeking_model(spark, folder).count() == 0


def test_risk_scores_meet_auc_and_calibration_targets_on_held_out_month(
    spark, tables, out
):
    scores = models.hospitalisation_risk_scores(
        spark, str(tables / "sf0.1"), out
    ).toPandas()
    positive_scores = scores.risk[scores.internado].to_numpy()
    negative_scores = scores.risk[~scores.internado].to_numpy()
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.78
    assert scores.risk.mean() == pytest.approx(scores.internado.mean(), rel=0.25)
    assert files.read_receipt(spark, f"{out}/{models.RISK_TABLE}")[
        "auc"
    ] == pytest.approx(auc)


def test_risk_model_scores_each_ill_record_once_without_label_leakage(
    spark, messy, folder_of
):
    ill_records = deduplicate_november_rows(messy, is_ill)
    scores = sorted(to_tuples(models.hospitalisation_risk_scores(spark, messy)))
    assert [row[:2] for row in scores] == [
        (n, as_code(ill_records[n]["b006"]) == 1) for n in sorted(ill_records)
    ]
    assert all(0 < risk < 1 for _, _, risk in scores)
    modified_folder = override_november_answers(folder_of, messy, b006="1")
    rescored = sorted(
        to_tuples(models.hospitalisation_risk_scores(spark, modified_folder))
    )
    risks = [risk for _, _, risk in rescored]
    assert risks == pytest.approx([risk for _, _, risk in scores], rel=1e-5)


def test_models_return_default_predictions_without_training_data(spark, folder_of):
    folder = folder_of(survey_raw=[make_record(1, b0011="1", c001="1", a003=None)])
    assert to_tuples(models.hospitalisation_risk_scores(spark, folder)) == [
        (1, False, 0.5)
    ]
    assert to_tuples(models.impute_earnings(spark, folder)) == [
        (1, None, True, 1.0, 1.0)
    ]


def test_imputes_earnings_from_single_training_row(spark, folder_of):
    rows = [
        make_record(1, "202010", c001="1", c01012="1200"),
        make_record(2, c001="1", a002="20", uf="12"),
    ]
    imputed_row = models.impute_earnings(spark, folder_of(survey_raw=rows)).first()
    assert imputed_row.earnings == pytest.approx(1200)


def test_imputation_outperforms_mean_baseline_on_held_out_month(spark, sample, out):
    training_earnings = {
        row["record_no"]: as_code(row["c01012"]) or 0
        for row in read_valid_rows(sample)
        if row["ano_mes"] < "202011" and as_code(row["c001"]) == 1
    }
    mean_log = np.log(
        [amount for amount in training_earnings.values() if amount > 0]
    ).mean()
    labelled = (
        models.impute_earnings(spark, sample, out).toPandas().dropna(subset="reported")
    )
    log_rmse = np.sqrt(np.mean(np.log(labelled.reported / labelled.predicted) ** 2))
    assert log_rmse <= 0.85 * np.sqrt(
        np.mean((np.log(labelled.reported) - mean_log) ** 2)
    )
    metrics = files.read_receipt(spark, f"{out}/{models.EARNINGS_TABLE}")
    assert metrics["log_rmse"] == pytest.approx(log_rmse)


def test_imputes_only_unreported_earnings_and_excludes_november_from_training(
    spark, messy, folder_of
):
    workers = deduplicate_november_rows(messy, lambda row: as_code(row["c001"]) == 1)
    result_rows = sorted(models.impute_earnings(spark, messy).collect())
    assert [row.record_no for row in result_rows] == sorted(workers)
    for row in result_rows:
        reported = max(as_code(workers[row.record_no]["c01012"]) or 0, 0) or None
        assert (row.reported, row.imputed) == (reported, reported is None)
        assert row.predicted > 0 and row.earnings == (reported or row.predicted)
    modified_folder = override_november_answers(folder_of, messy, c01012="7")
    predicted = [
        row.predicted
        for row in sorted(models.impute_earnings(spark, modified_folder).collect())
    ]
    assert predicted == pytest.approx([row.predicted for row in result_rows], rel=1e-6)


@pytest.mark.parametrize("data, share_left", [("messy", 0.9), ("sample", 0.8)])
def test_clusters_cover_all_patterns_and_reduce_inertia(
    spark, request, data, share_left
):
    folder = request.getfixturevalue(data)
    pattern_counts = Counter(
        "".join("1" if as_code(row[name]) == 1 else "0" for name in ALL_SYMPTOMS)
        for row in read_valid_rows(folder)
    )
    del pattern_counts["0" * 13]
    assignments = sorted(to_tuples(breakdowns.symptom_clusters(spark, folder)))
    assert [row[:2] for row in assignments] == sorted(pattern_counts.items())
    assert assignments == sorted(to_tuples(breakdowns.symptom_clusters(spark, folder)))

    def compute_inertia(rows):
        points = np.array([list(map(int, pattern)) for pattern, _, _ in rows])
        weights = np.array([count for _, count, _ in rows])
        return weights @ (
            (points - np.average(points, axis=0, weights=weights)) ** 2
        ).sum(axis=1)

    clusters = [
        [row for row in assignments if row[2] == cluster_id]
        for cluster_id in (1, 2, 3, 4)
    ]
    assert all(clusters) and sum(map(len, clusters)) == len(assignments)
    assert sum(map(compute_inertia, clusters)) <= share_left * compute_inertia(
        assignments
    )


@pytest.mark.parametrize("patterns", [1, 3, 4])
def test_assigns_one_cluster_per_pattern_for_at_most_k_patterns(
    spark, folder_of, patterns
):
    groups = [
        (100 // (i + 1), {name: "1"}) for i, name in enumerate(ALL_SYMPTOMS[:patterns])
    ]
    clusters_df = breakdowns.symptom_clusters(
        spark, folder_of(survey_raw=records(*groups))
    )
    assert [
        row.cluster for row in clusters_df.orderBy("qtd", ascending=False).collect()
    ] == list(range(1, patterns + 1))
