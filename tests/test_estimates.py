"""Check estimators that have no SQL definition against Python references and ground truth."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import (
    DEFAULT_ROWS,
    as_code,
    get_age_band,
    is_ill,
    read_rows,
    make_record,
    get_region,
    to_tuples,
    read_valid_rows,
)
from wavemart.health.questionnaire import AGE_BANDS
from wavemart.operators.bounded import create_local_table
from wavemart.operators.distribution import gini, with_ranks
from wavemart.plans import earnings, estimates


def test_ranks_count_rows_with_lower_values_across_blocks(spark):
    rng = random.Random(2)
    values = [0.0, -3.5, 1e9, 1e-9, *(rng.uniform(990, 1100) for _ in range(200))]
    rows = [
        (group, value, rng.randint(1, 5)) for group in ("a", None) for value in values
    ]
    ranked_df = with_ranks(
        create_local_table(spark, rows, "g string, v double, rows bigint"), ["g"], "v"
    )
    assert len(ranked_df.collect()) == len(rows)
    for row in ranked_df.collect():
        value_counts = [
            (value, count) for group, value, count in rows if group == row.g
        ]
        assert row.below == sum(count for value, count in value_counts if value < row.v)
        assert row.size == sum(count for _, count in value_counts)


def test_gini_is_exact_for_trillions_of_rows(spark):
    rows = [("same", 900, 10**12), ("two", 1_000, 10**12), ("two", 3_000, 10**12)]
    actual = gini(
        create_local_table(spark, rows, "g string, v int, rows bigint"), ["g"], "v"
    ).collect()
    assert {row.g: row.gini for row in actual} == {
        "same": 0.0,
        "two": pytest.approx(0.25, 1e-12),
    }


@pytest.mark.parametrize("data", ["messy", "sample"])
def test_approximate_deciles_are_within_one_percent_rank_error(spark, request, data):
    folder = request.getfixturevalue(data)
    groups = defaultdict(list)
    for row in read_valid_rows(folder):
        if as_code(row["c001"]) == 1 and (as_code(row["c01012"]) or 0) > 0:
            groups[row["ano_mes"], get_region(row)].append(as_code(row["c01012"]))
    actual = earnings.approx_earnings_quantiles(spark, folder).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, percentile) for key in groups for percentile in range(10, 100, 10)
    )
    for row in actual:
        values = groups[row.ano_mes, row.regiao]
        target_rank = row.percentile * len(values) / 100
        tolerance = 0.01 * len(values) + 1
        assert row.workers == len(values) and row.earnings in values
        assert sum(value < row.earnings for value in values) <= target_rank + tolerance
        assert sum(value <= row.earnings for value in values) >= target_rank - tolerance


@pytest.mark.parametrize("data", ["messy", "sample"])
def test_raking_matches_twenty_reference_iterations(spark, request, data):
    folder = request.getfixturevalue(data)
    population = {
        (row["uf"], row["sexo"], row["faixa_etaria"]): row["habitantes"]
        for row in read_rows(folder, "population")
        if row["habitantes"] > 0
    }
    sizes_by_month = defaultdict(Counter)
    for row in read_valid_rows(folder):
        cell = (as_code(row["uf"]), as_code(row["a003"]), get_age_band(row))
        if cell in population:
            sizes_by_month[row["ano_mes"]][cell] += 1

    expected = {}
    for month, sizes in sizes_by_month.items():
        levels = [{cell[margin] for cell in sizes} for margin in range(3)]
        covered_cells = [
            cell for cell in population if all(map(set.__contains__, levels, cell))
        ]
        weights = dict.fromkeys(sizes, 1.0)
        for margin in [0, 1, 2] * 20:
            for level in levels[margin]:
                cells = [cell for cell in sizes if cell[margin] == level]
                target = sum(
                    population[cell] for cell in covered_cells if cell[margin] == level
                )
                factor = target / sum(weights[cell] * sizes[cell] for cell in cells)
                weights.update({cell: weights[cell] * factor for cell in cells})
        expected |= {(month, *cell, sizes[cell]): weights[cell] for cell in sizes}
    actual = to_tuples(estimates.raked_weights(spark, folder))
    assert len(actual) == len(expected)
    assert {row[:5]: row[5] for row in actual} == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("data", ["messy", "sample"])
def test_bootstrap_errors_are_deterministic_and_match_linearisation(
    spark, request, data
):
    folder = request.getfixturevalue(data)
    groups = defaultdict(lambda: defaultdict(list))
    for row in read_valid_rows(folder):
        if row["upa"] is not None:
            groups[row["ano_mes"], get_region(row)][row["upa"]].append(is_ill(row))
    actual = estimates.bootstrap_rate_errors(spark, folder).collect()
    assert sorted(actual) == sorted(
        estimates.bootstrap_rate_errors(spark, folder).collect()
    )
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for row in actual:
        units = groups[row.ano_mes, row.regiao].values()
        sample_size = sum(map(len, units))
        rate = sum(map(sum, units)) / sample_size
        assert (row.units, row.pct_sintomaticos) == (
            len(units),
            pytest.approx(100 * rate),
        )
        assert 0 <= row.ci_low <= row.ci_high <= 100
        if len(units) >= 30:
            assert row.ci_low <= row.pct_sintomaticos <= row.ci_high
            assert row.std_error == pytest.approx(
                bootstrap_standard_error(units), rel=0.25
            )
        if len(units) >= 30 and max(map(len, units)) < 0.45 * sample_size:
            linearised_error = (
                100 * math.hypot(*(sum(u) - rate * len(u) for u in units)) / sample_size
            )
            assert row.std_error == pytest.approx(linearised_error, rel=0.25)


def bootstrap_standard_error(units):
    """Return the standard deviation of the percentage over 5,000 resamples of the sampling units."""
    case_counts, sizes = np.array([(sum(unit), len(unit)) for unit in units]).T
    indices = np.random.default_rng(0).integers(len(sizes), size=(5000, len(sizes)))
    return np.std(100 * case_counts[indices].sum(axis=1) / sizes[indices].sum(axis=1))


def test_bootstrap_errors_match_reference_with_skewed_unit_sizes(spark, folder_of):
    small_units = ([True] * (unit % 4) + [False] * 3 for unit in range(39))
    units = [[i % 10 == 0 for i in range(1000)], *small_units]
    answers = [
        (str(upa), "1" if symptomatic else "2")
        for upa, unit in enumerate(units)
        for symptomatic in unit
    ]
    rows = [
        make_record(record_no, upa=upa, b0011=code)
        for record_no, (upa, code) in enumerate(answers)
    ]
    actual = estimates.bootstrap_rate_errors(spark, folder_of(survey_raw=rows)).first()
    assert actual.std_error == pytest.approx(bootstrap_standard_error(units), rel=0.25)
    assert actual.ci_low <= actual.pct_sintomaticos <= actual.ci_high


def test_small_area_estimates_outperform_direct_rates_and_cover_true_rates(
    spark, folder_of
):
    rng = random.Random(4)
    cells = [tuple(row.values())[:3] for row in DEFAULT_ROWS["population"]]
    state_effect = {uf: rng.lognormvariate(0, 0.3) for uf, _, _ in cells}
    age_by_band = dict(zip(AGE_BANDS.labels, (5, *AGE_BANDS.edges)))
    true_rates, rows = {}, []
    for month, base_rate in {"202009": 0.05, "202010": 0.04, "202011": 0.06}.items():
        for uf, sex, band in cells:
            rate = (
                base_rate
                * state_effect[uf]
                * (1 + age_by_band[band] / 50)
                * rng.lognormvariate(0, 0.1)
            )
            true_rates[month, uf, sex, band] = 100 * rate
            for _ in range(
                0 if (month, uf) == ("202010", 14) else rng.choice([0, 3, 10, 40])
            ):
                answers = {
                    "a002": str(age_by_band[band]),
                    "b0011": "1" if rng.random() < rate else "2",
                }
                rows.append(
                    make_record(len(rows), month, uf=str(uf), a003=str(sex), **answers)
                )

    actual = estimates.small_area_estimates(spark, folder_of(survey_raw=rows)).collect()
    assert len(actual) == 2 * len(true_rates)
    assert all(
        0 <= row.ci_low <= row.pct_estimate <= row.ci_high <= 100 for row in actual
    )
    assert all(
        row.pct_estimate < 0.1 for row in actual if row.indicador == "internados"
    )

    symptom_cells = [
        (row, true_rates[row.ano_mes, row.uf, row.sexo, row.faixa_etaria])
        for row in actual
        if row.indicador == "sintomaticos"
    ]
    sampled_cells = [(row, rate) for row, rate in symptom_cells if row.total_pessoas]
    error = math.hypot(*(row.pct_estimate - rate for row, rate in sampled_cells))
    assert error < 0.25 * math.hypot(
        *(row.pct_direct - rate for row, rate in sampled_cells)
    )
    overall_rate = 100 * sum(row["b0011"] == "1" for row in rows) / len(rows)
    assert error < 0.6 * math.hypot(*(overall_rate - rate for _, rate in sampled_cells))
    assert sum(
        row.ci_low <= rate <= row.ci_high for row, rate in symptom_cells
    ) >= 0.93 * len(symptom_cells)
    assert all(
        row.pct_direct is None for row, _ in symptom_cells if not row.total_pessoas
    )
