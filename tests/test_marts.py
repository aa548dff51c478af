import logging
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    read_export,
    make_record,
    records,
    to_tuples,
)
from wavemart.definitions import get_job_sql
from wavemart.health import marts
from wavemart.health.indicators import FEVER, INSURED
from wavemart.operators.measures import PEOPLE, roll_up
from wavemart.plans import marts as jobs
from wavemart.plans import reports
from wavemart.plans.lake import Lake
from wavemart.sources import exports

JOB_TO_MART = {
    "mart_symptoms": marts.SYMPTOMS,
    "mart_care": marts.CARE,
    "mart_economy": marts.ECONOMY,
    "mart_behaviour": marts.BEHAVIOUR,
    "mart_regional": marts.REGIONAL,
    "mart_monthly": marts.MONTHLY,
}


@pytest.fixture(scope="module")
def built(spark, messy, tmp_path_factory):
    lake = Lake(spark, tmp_path_factory.mktemp("marts"))
    jobs.build_marts(spark, messy, lake.root)
    return lake


@pytest.mark.parametrize("job", JOB_TO_MART)
def test_rolled_up_marts_match_sql_definitions(built, messy, job):
    assert_same_rows(
        built.mart(JOB_TO_MART[job]), run_duckdb_query(messy, get_job_sql(job))
    )


@pytest.mark.parametrize("job", JOB_TO_MART)
def test_export_contains_all_mart_rows_in_order(built, job):
    mart = JOB_TO_MART[job]
    header, *rows = read_export(Path(built.export_path(mart)).parent)
    mart_df = built.mart(mart).orderBy(*mart.order)
    assert header == mart_df.columns
    parsers = [
        {"string": str, "double": float}.get(dtype, int) for _, dtype in mart_df.dtypes
    ]
    parsed_rows = [
        tuple(
            None if text is None else parse(text) for parse, text in zip(parsers, row)
        )
        for row in rows
    ]
    assert parsed_rows == to_tuples(mart_df)
    assert not list(Path(built.mart_path(mart)).glob("*=*"))


def test_export_writes_single_named_file_or_sorted_part_files(spark, built, out):
    name = marts.ECONOMY.name
    mart_df = built.mart(marts.ECONOMY)
    export_path = Path(built.export_path(marts.ECONOMY))
    assert export_path.is_file() and export_path.name == f"{name}.csv"
    exports.export_in_order(mart_df.orderBy(*marts.ECONOMY.order), out, one_file=False)
    assert_same_rows(exports.read_export(spark, out, mart_df.schema), mart_df)


def test_rebuild_overwrites_marts_and_logs_row_counts(
    spark, messy, folder_of, out, caplog
):
    jobs.build_marts(spark, messy, out)
    with caplog.at_level(logging.INFO, "wavemart"):
        result_df = jobs.build_marts(
            spark, folder_of(survey_raw=[make_record(1, c001="1")]), out
        )
    assert {
        (row.ano_mes, row.linhas, row.total_pessoas) for row in result_df.collect()
    } == {("202011", 1, 1)}
    assert "spec_impacto_economico: 1 rows" in caplog.text
    assert "Novembro/2020: 1 people, 0.00% symptomatic, 100.00% worked" in caplog.text


def test_zero_denominator_gives_zero_in_mart_and_null_in_report(spark, folder_of):
    folder = folder_of(survey_raw=[make_record(1, b006="1")])
    assert jobs.mart_care(spark, folder).first().taxa_internacao_sintomaticos == 0.0
    assert (
        reports.care_trend(spark, folder).first().taxa_internacao_sintomaticos is None
    )


def test_remote_work_pct_can_exceed_100_and_working_symptomatic_excludes_sore_throat(
    spark, folder_of
):
    rows = records((1, {"c001": "1", "c011a": "1", "b0013": "1"}), (1, {"c011a": "1"}))
    folder = folder_of(survey_raw=rows)
    mart_row = jobs.mart_behaviour(spark, folder).first()
    assert (mart_row.pct_trabalho_remoto, mart_row.qtd_sintomatico_trabalhando) == (
        200.0,
        0,
    )
    assert jobs.mart_economy(spark, folder).first().qtd_sintomaticos == 1


def test_roll_up_computes_ratio_of_sums(spark):
    cells_df = spark.sql(
        "SELECT * FROM VALUES (1L, 1L), (99L, 0L) AS t(total_pessoas, qtd_febre)"
    )
    stored_measures = [PEOPLE, FEVER.count]
    assert roll_up(cells_df, stored_measures, [], [FEVER.rate]).first().pct_febre == 1.0
    with pytest.raises(ValueError, match="qtd_plano_saude"):
        roll_up(cells_df, stored_measures, [], [INSURED.rate])
