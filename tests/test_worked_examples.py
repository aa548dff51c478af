"""Test each analysis job on a small dataset against hand-calculated expected results."""

from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    BYTE_ORDER_MARK,
    make_delivery_tables,
    make_record,
    records,
    to_tuples,
    update,
)
from wavemart.plans import (
    breakdowns,
    deliveries,
    earnings,
    estimates,
    households,
    income,
    layers,
    publishing,
    quality,
    questions,
    reports,
    vintages,
)

SEP, OCT, NOV = "202009", "202010", "202011"
SYMPTOMATIC_ANSWERS = {"b0011": "1"}


@pytest.fixture
def result(spark, folder_of):
    """Run a job on raw rows and return sorted tuples, dropping ano_mes if it is always November."""

    def run_job(job, raw=(), where="TRUE", **tables):
        df = job(spark, folder_of(survey_raw=raw, **tables)).filter(where)
        if "ano_mes" in df.columns and df.filter(f"ano_mes <> '{NOV}'").isEmpty():
            df = df.drop("ano_mes")
        rounded_rows = (
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in to_tuples(df)
        )
        return sorted(
            rounded_rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_job


def make_household_member(household_id, person_id="1", **answers):
    return {"upa": "1", "v1008": str(household_id), "a001": person_id, **answers}


def make_single_records(*answers):
    return records(*((1, overrides) for overrides in answers))


def test_design_standard_errors(result):
    # Scores of 1/16 and -3/16 are 1/8 from their mean, so the variance is 2 * 2/64 = 1/16.
    # A stratum with a single sampling unit contributes no variance.
    raw = make_single_records(
        {"estrato": "A", "upa": "1", "v1032": "1", **SYMPTOMATIC_ANSWERS},
        {"estrato": "A", "upa": "2", "v1032": "1.0"},
        {"estrato": "B", "upa": "1", "v1032": "2", **SYMPTOMATIC_ANSWERS},
        {"estrato": "B", "upa": "2", "v1032": "0", **SYMPTOMATIC_ANSWERS},
    )
    actual = result(
        estimates.design_standard_errors, raw, "indicador IN ('febre', 'auxilio')"
    )
    assert actual == [("auxilio", 3, 0.0, 0.0), ("febre", 3, 75.0, 25.0)]


def test_weighted_estimates_and_weighting_effects(result):
    raw = make_single_records(
        {"v1032": "3", **SYMPTOMATIC_ANSWERS},
        {"v1032": " 1.0", "c001": "1"},
        {"v1032": "x", **SYMPTOMATIC_ANSWERS},
    )
    assert result(estimates.weighted_estimates, raw) == [
        (35, 2, 4.0, 3.0, 75.0, 25.0, 0.0)
    ]
    # The effective sample size is 4**2 / (9 + 1).
    assert result(estimates.weighting_effects, raw, "indicador = 'sintomaticos'") == [
        ("Sudeste", 2, 1.6, "sintomaticos", 50.0, 75.0, -25.0)
    ]


def test_age_standardised_rates(result):
    population_by_band = {"0-17": 100, "40-49": 300, "70+": 999}
    population = [
        {"uf": 11, "sexo": 1, "faixa_etaria": band, "habitantes": size}
        for band, size in population_by_band.items()
    ]
    raw = records(
        (3, {"a002": "10", **SYMPTOMATIC_ANSWERS}),
        (1, SYMPTOMATIC_ANSWERS),
        (1, {}),
        (1, {"uf": "99"}),
    )
    # Standardised rate: (100 * 100 + 300 * 50) / 400
    assert result(estimates.age_standardised_rates, raw, population=population) == [
        (35, 5, 2, 80.0, 62.5)
    ]


def test_state_monthly_change_and_significance(result):
    october = {"ano_mes": OCT}
    raw = records(
        (2, october | SYMPTOMATIC_ANSWERS),
        (6, october),
        (6, SYMPTOMATIC_ANSWERS),
        (2, {}),
        (1, {"uf": "12", **SYMPTOMATIC_ANSWERS}),
    )
    assert result(reports.state_monthly_change, raw, "indicador = 'sintomaticos'") == [
        (12, NOV, "sintomaticos", 100.0, None, None, None),
        (35, OCT, "sintomaticos", 25.0, None, None, None),
        (35, NOV, "sintomaticos", 75.0, OCT, 50.0, 200.0),
    ]
    # z-score: 0.5 / sqrt(0.25 * (1/8 + 1/8))
    assert result(reports.state_change_significance, raw) == [
        (35, 8, 2, 8, 6, 2.0, True)
    ]


def test_panel_retention(result):
    visits = [
        (1, SEP),
        (1, OCT),
        (1, NOV),
        (2, SEP),
        (2, NOV),
        (3, SEP),
        (3, SEP),
        (4, OCT),
    ]
    raw = make_single_records(
        *(
            make_household_member(household_id, ano_mes=month, a002="x")
            for household_id, month in visits
        )
    )
    assert result(households.panel_retention, raw) == [
        (SEP, SEP, 3, 3, 100.0),
        (SEP, OCT, 1, 1, 33.33),
        (SEP, NOV, 2, 1, 66.67),
        (OCT, OCT, 1, 1, 100.0),
    ]


def test_panel_transitions_use_latest_interview_and_span_missing_months(result):
    september = [
        make_household_member(1, ano_mes=SEP),
        make_household_member(2, ano_mes=SEP),
    ]
    raw = make_single_records(
        *september,
        make_household_member(1),
        make_household_member(1, **SYMPTOMATIC_ANSWERS),
        make_household_member(2),
        make_household_member(3),
    )
    assert result(households.panel_transitions, raw, "indicador = 'sintomaticos'") == [
        ("sintomaticos", SEP, NOV, False, False, 1, 50.0),
        ("sintomaticos", SEP, NOV, False, True, 1, 50.0),
    ]


def test_household_symptom_spread(result):
    raw = records(
        (1, make_household_member(1, **SYMPTOMATIC_ANSWERS)),
        (3, make_household_member(2, **SYMPTOMATIC_ANSWERS)),
        (5, make_household_member(2)),
        (6, make_household_member(3)),
    )
    # The only large household with a case has two secondary cases among its seven other members.
    assert result(households.household_symptom_spread, raw + raw[:1]) == [
        (1, 1, 1, 0, None),
        (6, 2, 1, 1, 28.57),
    ]


def test_aid_by_income_decile(result):
    raw = make_single_records(
        make_household_member(1, e001="1"),
        make_household_member(2, c01012="-5", d0021="1"),
        make_household_member(3, c01012="1000"),
        make_household_member(3, "2", e001="1"),
        make_household_member(4, c01012="2000"),
    )
    assert result(earnings.aid_by_income_decile, raw) == [
        (1, 2, 0.0, 50.0, 50.0),
        (6, 1, 500.0, 100.0, 0.0),
        (8, 1, 2000.0, 0.0, 0.0),
    ]


def test_household_income_counts_shared_sources_once_and_uses_latest_interview(result):
    raw = make_single_records(
        make_household_member(1, c01012="9999", uf="12"),
        make_household_member(1, c01012="100", d0013="600"),
        make_household_member(1, "2", c01012="100", d0013="500"),
        make_household_member(2, c01012="200", d0023="200"),
        make_household_member(3, d0013="-1"),
    )
    assert result(income.household_income_mart, raw, "amount > 0") == [
        ("Sudeste", "c01012", 3, 2, 0, 400, 33.33),
        ("Sudeste", "d0013", 3, 1, 1, 600, 50.0),
        ("Sudeste", "d0023", 3, 1, 0, 200, 16.67),
    ]


def test_lost_work_hours(result):
    hours = [("40", "0"), ("40", "50"), ("20", "15"), ("40", None), ("200", "10")]
    raw = make_single_records(
        *({"c008": usual, "c009": worked} for usual, worked in hours)
    )
    assert result(earnings.lost_work_hours, raw) == [
        ("Não informado", False, 3, 1, 100, 45, 45.0)
    ]


def test_weekly_trend_four_week_window_spans_months(result):
    weeks = [
        (1, {"ano_mes": OCT, "v1012": "4", **SYMPTOMATIC_ANSWERS}),
        (1, {"v1012": "5", **SYMPTOMATIC_ANSWERS}),
    ]
    weeks += [(week, {"v1012": str(week)}) for week in (1, 2, 3, 4)]
    actual = result(breakdowns.weekly_symptom_trend, records(*weeks))
    assert [row[1:] for row in actual] == [
        (OCT, 4, 1, 1, 100.0, 100.0),
        (NOV, 1, 1, 0, 0.0, 50.0),
        (NOV, 2, 2, 0, 0.0, 25.0),
        (NOV, 3, 3, 0, 0.0, 14.29),
        (NOV, 4, 4, 0, 0.0, 0.0),
    ]


def test_symptoms_by_background(result):
    raw = make_single_records(
        {"a004": "1", "v1022": "2", **SYMPTOMATIC_ANSWERS}, {"a004": "9", "v1022": "2"}
    )
    assert result(breakdowns.symptoms_by_background, raw) == [
        ("cor_raca", "Branca", 1, 1, 100.0),
        ("cor_raca", "Ignorado", 1, 0, 0.0),
        ("escolaridade", "Não informado", 2, 1, 50.0),
        ("tipo_area", "Rural", 2, 1, 50.0),
    ]


def test_indicator_cube(result):
    raw = make_single_records(
        {"b006": "1", **SYMPTOMATIC_ANSWERS}, {"a003": "2", "c001": "1"}
    )
    assert len(result(breakdowns.indicator_cube, raw)) == 8 * 3
    by_sex_filter = "ano_mes IS NOT NULL AND regiao IS NULL AND faixa_etaria IS NULL"
    assert [
        row[2:] for row in result(breakdowns.indicator_cube, raw, by_sex_filter)
    ] == [
        (None, 2, 1, 1, 1, 0, 50.0),
        ("Feminino", 1, 0, 0, 1, 0, 0.0),
        ("Masculino", 1, 1, 1, 0, 0, 100.0),
    ]


def test_conditional_rates_exclude_answers_outside_denominator(result):
    raw = make_single_records(
        {"b002": "1", **SYMPTOMATIC_ANSWERS},
        SYMPTOMATIC_ANSWERS,
        SYMPTOMATIC_ANSWERS,
        {"b006": "1", "c011a": "1"},
    )
    assert [row[1:] for row in result(breakdowns.conditional_rates, raw)] == [
        ("internado_entre_sintomaticos", 3, 0, 0.0),
        ("procurou_entre_sintomaticos", 3, 1, 33.33),
        ("remoto_entre_ocupados", 0, 0, None),
        ("trabalhou_entre_sintomaticos", 3, 0, 0.0),
    ]


def test_hospitalisation_by_chronic_disease(result):
    three_diseases = {"b0101": "1", "b0102": "1", "b0106": "1", **SYMPTOMATIC_ANSWERS}
    raw = make_single_records(
        three_diseases | {"b006": "1"},
        three_diseases | {"b0106": "2", "b002": "1"},
        SYMPTOMATIC_ANSWERS,
        {"b0101": "1"},
    )
    assert result(breakdowns.hospitalisation_by_chronic_disease, raw) == [
        ("40-49", 0, 1, 0, 0, 0.0, 0.0),
        ("40-49", 2, 2, 1, 1, 50.0, 50.0),
    ]


def test_symptom_combinations_require_one_percent_support_among_symptomatic(result):
    symptom_pair = {"b00110": "1", "b006": "1", **SYMPTOMATIC_ANSWERS}
    raw = records(
        (197, SYMPTOMATIC_ANSWERS), (2, symptom_pair), (1, {"b0015": "1"}), (50, {})
    )
    assert result(breakdowns.symptom_combinations, raw) == [
        ("b0011", 1, 199, 2, 99.5, 1.01),
        ("b0011+b00110", 2, 2, 2, 1.0, 100.0),
        ("b00110", 1, 2, 2, 1.0, 100.0),
    ]


def test_positivity_counts_a_person_with_any_positive_result(result):
    outcomes = [
        {"b009b": "2", "b009d": "1", **SYMPTOMATIC_ANSWERS},
        {"b009f": "2"},
        {"b009b": "4"},
    ]
    raw = make_single_records(
        *({"b008": "1"} | outcome for outcome in outcomes), SYMPTOMATIC_ANSWERS
    )
    assert result(breakdowns.positivity_by_region, raw) == [
        ("Sudeste", 4, 3, 2, 1, 75.0, 50.0, 50.0)
    ]


def test_care_places(result):
    sought_care = {"b002": "1", "b0041": "1"}
    raw = make_single_records(
        sought_care | {"b0043": "1"},
        sought_care,
        sought_care | {"b011": "1"},
        {"b0043": "1"},
    )
    assert result(breakdowns.care_places, raw, "qtd > 0") == [
        (False, "Hospital público", 2, 1, 50.0),
        (False, "Posto de saúde", 2, 2, 100.0),
        (True, "Posto de saúde", 1, 1, 100.0),
    ]


def test_rejection_audit_and_column_profile_for_age(result):
    raw = make_single_records(
        *({"a002": age} for age in (None, " ", "34.0", "-1", "-0", "999", "999"))
    )
    assert result(quality.rejection_audit, raw) == [(7, 2, 1, 1, 4, 3)]
    assert result(quality.column_profile, raw, "column_name IN ('a002', 'b002')") == [
        ("a002", 7, 1, 5, " ", "999", 4),
        ("b002", 7, 7, 0, None, None, None),
    ]


def test_answer_frequencies(result):
    raw = make_single_records(*({"b011": code} for code in ("1", " 01", "4", "x")))
    assert result(quality.answer_frequencies, raw, "variable = 'b011'") == [
        ("b011", None, None, 1, 25.0),
        ("b011", 1, "Sim", 2, 50.0),
        ("b011", 4, None, 1, 25.0),
    ]


def test_answer_consistency(result):
    raw = make_single_records(
        {"c011a": "1", "c001": "1", "v1013": "11"},
        {"c011a": "1", "b006": "1", "v1013": "10"},
        {"c001": "1", "a002": "13", "b006": "1"},
    )
    assert result(quality.answer_consistency, raw) == [
        ("hospital_without_symptoms", 2, 2),
        ("month_mismatch", 1, 2),
        ("remote_without_work", 1, 2),
        ("unknown_state", 0, None),
        ("work_under_14", 1, 3),
    ]


def test_mapping_sensitivity(result):
    raw = make_single_records(
        {"e001": "1", "e0023": "1"}, {"e001": "1"}, {"e0021": "1"}, {"e0024": "1"}
    )
    assert result(quality.mapping_sensitivity, raw, "disagreements > 0") == [
        ("auxilio", 50.0, 75.0, 3),
        ("bolsa_familia", 0.0, 50.0, 2),
    ]


def test_delivery_diff_ignores_column_order_and_quotes(result):
    delivery_tables = make_delivery_tables(
        (NOV, "UPA,V1008,A001,A002", "9,9,9,9"),
        (NOV, "UPA,V1008,A001,A002", "1,1,1,30", "1,1,2,40", "1,1,3,50", "1,1,5,9"),
        (
            NOV,
            "a002,upa,v1008,a001",
            '"30",1,1,1',
            "41,1,1,2",
            "60,1,1,",
            "9,1,1,5",
            "9,1,1,5",
        ),
    )
    assert [row[2:] for row in result(deliveries.delivery_diff, **delivery_tables)] == [
        (None, "added", 0, 1),
        ("2", "changed", 1, 1),
        ("3", "removed", 1, 0),
        ("5", "changed", 1, 2),
    ]


SCHEMA_DRIFT_DELIVERIES = make_delivery_tables(
    (NOV, "A,B", "1,", '"1,5",2', '"1,5",2', " ", "7", "1,2,3"),
    (NOV, "﻿C,a", ", "),
    (NOV, None, "ignored"),
    (OCT, "b", "5"),
)


def test_delivery_audit_and_schema_drift(result):
    assert result(
        deliveries.delivery_audit, where="file_id < 4", **SCHEMA_DRIFT_DELIVERIES
    ) == [
        (1, "superseded", 2, 6, 1, 1, 1, 1),
        (2, "current", 2, 1, 0, 0, 0, 0),
        (3, "missing", None, 0, 0, 0, 0, 0),
    ]
    assert result(
        deliveries.schema_drift_report, where="file_id < 4", **SCHEMA_DRIFT_DELIVERIES
    ) == [
        (1, "a", 1, 5, False),
        (1, "b", 2, 3, False),
        (1, "c", None, 0, False),
        (2, "a", 2, 1, False),
        (2, "b", None, 0, False),
        (2, "c", 1, 0, False),
    ]


def test_new_question_columns_persist_after_month_is_overwritten(result):
    assert result(questions.ingest_new_questions, **SCHEMA_DRIFT_DELIVERIES) == [
        (1, NOV, True, 5, 2, "a,b", 5, 2, 8),
        (2, NOV, True, 1, 2, "c", 1, 3, 1),
        (3, NOV, False, 0, 0, "", 1, 3, 1),
        (4, OCT, True, 1, 1, "", 2, 3, 2),
    ]


def test_vintages_ignore_late_arriving_stale_revision(result):
    updates = [
        update(1, 1, day=2, ano_mes=OCT, **SYMPTOMATIC_ANSWERS),
        update(2, 1, day=1, received=3, op="delete"),
        update(3, 2, day=4, op="delete"),
    ]
    actual = result(
        vintages.indicator_vintages,
        make_single_records({}, {}),
        survey_updates=updates * 2,
    )
    assert actual == [
        (date(2020, 12, day), *month_metrics)
        for day, november_metrics in [
            (2, (1, 0, 0.0)),
            (3, (1, 0, 0.0)),
            (4, (0, 0, None)),
        ]
        for month_metrics in [(OCT, 1, 1, 100.0), (NOV, *november_metrics)]
    ]


def test_raw_previews_return_lowest_record_numbers_including_invalid_ages(
    spark, folder_of
):
    data_dir = folder_of(
        survey_raw=[
            make_record(9),
            make_record(4, a002="x"),
            make_record(7),
            make_record(8, OCT),
        ]
    )
    previews_df = layers.raw_previews(spark, data_dir, rows=2).select(
        "ano_mes", "posicao", "record_no"
    )
    assert sorted(to_tuples(previews_df)) == [(OCT, 1, 8), (NOV, 1, 4), (NOV, 2, 7)]


def test_published_files_preserve_commas_quotes_and_accents(spark, folder_of, out):
    raw = [
        make_record(2, c007c='é "a, b"'),
        make_record(1, a002="7"),
        make_record(3, OCT, a002="-1"),
    ]
    exports = to_tuples(
        publishing.publish_exports(spark, folder_of(survey_raw=raw), out)
    )
    assert exports[:4] == [
        ("sor_preview_202010.csv", 1, 149, 0),
        ("sor_preview_202011.csv", 2, 149, 47),
        ("sot_preview_202011.csv", 2, 42, 47),
        ("spec_busca_atendimento_preview.csv", 2, 15, 2),
    ]
    published_dir = Path(out, publishing.PUBLISHED_FOLDER)
    assert sorted(path.name for path in published_dir.glob("[!._]*")) == [
        row[0] for row in exports
    ]
    content = (published_dir / "sor_preview_202011.csv").read_bytes()
    assert content.startswith(BYTE_ORDER_MARK + b"ano_mes,ano,uf")
    assert content.count(BYTE_ORDER_MARK) == 1
    assert ',"é ""a, b""",' in content.decode().splitlines()[2]
