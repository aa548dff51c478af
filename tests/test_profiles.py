"""Tests that every analysis uses a lake's stored profile and labels, whether read by path or by database."""

import json
from pathlib import Path

import pytest

from tests.support import (
    Stop,
    as_code,
    assert_same_rows,
    read_folder_contents,
    run_duckdb_query,
    read_rows,
    stopping,
    to_tuples,
    write_folder,
)
from wavemart import cli
from wavemart.definitions import get_job_sql
from wavemart.health.questionnaire import DOCUMENTED_PROFILE, PROFILE
from wavemart.jobs import all_jobs
from wavemart.operators.conform import Extra, Profile
from wavemart.plans import breakdowns, households, layers, loading, quality, reports
from wavemart.plans.lake import Lake
from wavemart.plans.published import Published
from wavemart.plans.survey import Survey
from wavemart.sources.waves import build_csv_waves

JOBS = all_jobs()
REPORTS = [name for name, job in JOBS.items() if job.__module__ == reports.__name__]
ANALYSES = ["conditional_rates", "weighted_estimates", "indicator_cube", "care_places"]


@pytest.fixture(scope="module")
def documented(spark, messy, tmp_path_factory):
    survey = Survey(spark, messy)
    lake = Lake(spark, tmp_path_factory.mktemp("documented"), DOCUMENTED_PROFILE)
    layers.write_layers(survey, lake, lake.rules(survey.codebook()))
    lake.register("documented")
    return lake.root


@pytest.fixture(scope="module")
def moved(messy, tmp_path_factory):
    """Copy the messy dataset, remapping the documented profile's source columns to the default profile's."""

    def remap_answers(row):
        aid_codes = [as_code(row[f"e002{item}"]) for item in range(1, 5)]
        aid_code = (
            1
            if 1 in aid_codes
            else min((code for code in aid_codes if code is not None), default="")
        )
        source_columns = {
            "b006": "b005",
            "b011": "b007",
            "b005": "f001",
            "c011a": "c013",
            "d0021": "e001",
        }
        return (
            row
            | {target: row[source] for target, source in source_columns.items()}
            | {"e001": str(aid_code)}
        )

    raw_rows = map(remap_answers, read_rows(messy, "survey_raw"))
    codebook_rows = read_rows(messy, "codebook")
    return write_folder(
        tmp_path_factory.mktemp("moved"), survey_raw=raw_rows, codebook=codebook_rows
    )


@pytest.fixture
def insured_as_documented(tmp_path):
    """Create two synthetic waves whose single respondent is insured only under the documented profile."""
    (tmp_path / "wave.csv").write_text("A002,B007,B011\n30,1,2\n")
    return build_csv_waves(
        dict.fromkeys(["202010", "202011"], str(tmp_path / "wave.csv"))
    )


def collect_insurance_rates(spark, source):
    return [
        row.pct_plano_saude for row in reports.insurance_trend(spark, source).collect()
    ]


@pytest.mark.parametrize(
    "profile",
    [PROFILE, DOCUMENTED_PROFILE.extended([Extra("c008"), Extra("b008", "None")])],
)
def test_profile_round_trips_through_json(profile):
    assert Profile.from_json(json.loads(json.dumps(profile.to_json()))) == profile


def test_audits_report_source_columns_from_stored_profile(spark, messy, documented):
    variables = {
        row.variable for row in quality.answer_frequencies(spark, documented).collect()
    }
    assert {"b007", "e0021+e0022+e0023+e0024"} <= variables and "b011" not in variables
    expected = run_duckdb_query(messy, get_job_sql("mapping_sensitivity"))
    assert_same_rows(
        quality.mapping_sensitivity(spark.newSession(), documented), expected
    )


def test_sample_inherits_lake_profile(spark, documented, moved, tmp_path):
    for name, source in (("drawn", documented), ("expected", moved)):
        households.household_sample(spark, source, str(tmp_path / name))
    rate_dfs = [
        breakdowns.conditional_rates(spark, tmp_path / name)
        for name in ("drawn", "expected")
    ]
    assert_same_rows(*rate_dfs)
    assert rate_dfs[0].filter("indicador = 'remoto_entre_ocupados' AND qtd > 0").count()


def test_later_stages_and_runs_default_to_stored_profile(
    spark, insured_as_documented, out
):
    october_wave, november_wave = insured_as_documented
    lake = Lake(spark, out, DOCUMENTED_PROFILE)
    loading.load_raw(lake, [october_wave])
    loading.conform_months(lake)
    assert collect_insurance_rates(spark, out) == [100.0]
    loading.run(spark, [november_wave], out, database="keeping")
    assert (
        collect_insurance_rates(spark, out)
        == collect_insurance_rates(spark, Published("keeping"))
        == [100.0, 100.0]
    )
    assert all(
        "/releases/" in path
        for path in reports.insurance_trend(spark, out).inputFiles()
    )


def test_profile_switch_is_atomic_across_all_months(
    spark, insured_as_documented, out, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    loading.run(spark, insured_as_documented, out)
    contents_before = read_folder_contents(out)
    profile_path = Path(tmp_path, "own.json")
    profile_path.write_text(
        json.dumps(PROFILE.to_json() | {"switched": {"possui_plano_saude": ["b007"]}})
    )
    with pytest.raises(Stop), stopping(Lake, "conform_month", 1):
        cli.main(["conform", out, "--profile", str(profile_path)])
    assert read_folder_contents(out) == contents_before and collect_insurance_rates(
        spark, out
    ) == [0.0, 0.0]

    cli.main(["conform", out, "--profile", str(profile_path)])
    assert to_tuples(Survey(spark, out).conformed().select("possui_plano_saude")) == [
        (1,),
        (1,),
    ]
    cli.main(["marts", out])
    assert collect_insurance_rates(spark, out) == [100.0, 100.0]
