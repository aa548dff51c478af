"""Tests for CSV loading: full runs, recovery from a failure at each stage, and late or corrected files."""

import logging
from pathlib import Path

import pytest

from tests.support import (
    Stop,
    assert_same_rows,
    list_data_files,
    read_export,
    make_record,
    to_tuples,
)
from wavemart import cli
from wavemart.health.marts import MARTS, MONTHLY
from wavemart.health.questionnaire import DOCUMENTED_PROFILE, PROFILE, QUESTIONS
from wavemart.operators.codebook import InlineCodebook
from wavemart.operators.conform import MissingColumnsError
from wavemart.plans import households, layers, loading, reports
from wavemart.plans.lake import Lake
from wavemart.sources import catalog, files
from wavemart.sources.waves import CsvWave, NoWavesError

# Synthetic files. November has a BOM and a different column order; each month has one invalid age.
CSV_FILES = {
    1: ("202009", "UF,A002,B0011,C001\n35,030,1,1\n35,040,2,2\n29,-01,1,1\n"),
    2: ("202010", "UF,A002,B0011,C001\n35,030,2,1\n35,x,2,2\n"),
    3: (
        "202011",
        "\ufeffUF,E001,C001,B0011,A002\n35,1,1,1,030\n43,1,2,2,070\n43,2,2,1,5\n,,,,\n",
    ),
    4: ("202010", "UF,A002,B0011,C001\n35,030,1,1\n35,041,1,2\n"),
    5: ("202009", "UF,A002,B0011,C001\n"),
}
EXPECTED_DIGEST = [
    ("202009", 3, 2, 2, 1),
    ("202010", 2, 1, 1, 0),
    ("202011", 4, 3, 3, 2),
]


@pytest.fixture
def waves(tmp_path):
    def generate_waves(*file_ids):
        for file_id in file_ids:
            period, text = CSV_FILES[file_id]
            path = tmp_path / f"{file_id}.csv"
            if not path.exists():
                path.write_text(text, encoding="utf-8")
            yield CsvWave(period, str(path), file_id)

    return lambda *file_ids: list(generate_waves(*file_ids))


def list_partition_files(lake, period):
    layer_paths = (lake.raw_path, lake.conformed_path, lake.cells_path)
    return {
        path
        for layer in layer_paths
        for path in list_data_files(Path(layer, f"ano_mes={period}"))
    }


def test_run_populates_all_layers_and_is_idempotent(spark, waves, out):
    input_waves = [*waves(1, 2, 3), CsvWave("202012", f"{out}/never.csv", 9)]
    expected_summary = [
        ("202009", "Setembro/2020", 3, 1, 2, 50.0, 50.0, 0.0),
        ("202010", "Outubro/2020", 2, 1, 1, 0.0, 100.0, 0.0),
        ("202011", "Novembro/2020", 4, 1, 3, 66.67, 33.33, 66.67),
    ]
    assert (
        to_tuples(loading.run(spark, input_waves, out, database="first_run"))
        == expected_summary
    )
    assert spark.table("first_run.sor_survey").count() == 9
    assert spark.table("first_run.sot_survey").count() == 6
    export_paths = (Path(Lake(spark, out).export_path(mart)) for mart in MARTS)
    assert all(len(read_export(path.parent)) > 3 for path in export_paths)
    header, *rows = read_export(Path(out, "previews", "sor_survey", "mes=202011"))
    assert header == ["ano_mes", *QUESTIONS]
    assert [row[header.index("a002")] for row in rows] == ["030", "070", "5", None]
    assert len(read_export(Path(out, "previews", "sot_survey", "mes=202011"))) == 4

    files_before = list_data_files(out)
    assert (
        to_tuples(loading.run(spark, input_waves, out, database="first_run"))
        == expected_summary
    )
    assert list_data_files(out) == files_before

    assert [
        row.total_pessoas for row in reports.loaded_periods(spark, out).collect()
    ] == [2, 1, 3]
    assert households.household_sample(spark, out).count() == 0

    loading.run(spark, waves(4, 5), out, database="first_run")
    monthly_df = spark.sql(
        "SELECT ano_mes, total_pessoas FROM first_run.spec_evolucao_mensal"
    )
    assert sorted(to_tuples(monthly_df)) == [("202010", 2), ("202011", 3)]
    assert spark.table("first_run.sor_survey").count() == 6
    for table in ("sor_survey", "sot_survey"):
        assert len(read_export(Path(out, "previews", table, "mes=202009"))) == 1
        assert len(read_export(Path(out, "previews", table, "mes=202010"))) == 3


def test_run_fails_without_input_files(spark, out):
    with pytest.raises(NoWavesError):
        loading.run(spark, [CsvWave("202012", f"{out}/never.csv")], out)


def test_resume_keeps_complete_months_and_reprocesses_partial_ones(spark, waves, out):
    lake = Lake(spark, out)
    input_waves = waves(1, 2, 3)
    loading.load_raw(lake, input_waves)
    loading.conform_months(lake, periods=["202009"])
    completed_files = list_partition_files(lake, "202009")
    incomplete_partition = Path(lake.conformed_path, "ano_mes=202010")
    incomplete_partition.mkdir()
    (incomplete_partition / "part-0.parquet").write_text(
        "made-up debris of a stopped task"
    )
    (incomplete_partition / files.RECEIPT).write_text('{"version": ')
    for wave in input_waves:
        Path(wave.path).write_text(
            "made-up garbage, to show that the file is not read again"
        )

    with pytest.raises(loading.IncompleteMonthError):
        loading.refresh_marts(lake)
    assert to_tuples(loading.resume_from_raw(Lake(spark, out))) == EXPECTED_DIGEST
    assert completed_files <= list_partition_files(lake, "202009")


@pytest.mark.parametrize(
    "stop_at",
    ["survey_raw.parquet/ano_mes=202010", "survey_conformed", "cells", MONTHLY.name],
)
def test_next_run_completes_correction_interrupted_at_any_stage(
    spark, waves, out, monkeypatch, stop_at
):
    lake = Lake(spark, out)
    loading.apply_deliveries(lake, waves(2))
    write_receipt = files.write_receipt

    def fail_before_receipt(spark, folder, content):
        if stop_at in folder:
            raise Stop
        write_receipt(spark, folder, content)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(files, "write_receipt", fail_before_receipt)
        loading.apply_deliveries(lake, waves(4))
    assert lake.raw().count() == 2 and lake.conformed().count() >= 1
    assert lake.mart(MONTHLY).first().total_pessoas == 1
    if "raw" in stop_at:
        assert to_tuples(loading.resume_from_raw(lake)) == [EXPECTED_DIGEST[1]]
        loading.load_raw(lake, waves(4))
    assert to_tuples(loading.resume_from_raw(lake)) == [("202010", 2, 2, 2, 2)]


def test_incremental_load_matches_full_load_of_latest_files(spark, waves, tmp_path):
    incremental_lake = Lake(spark, tmp_path / "stepwise")
    full_lake = Lake(spark, tmp_path / "fresh")
    loading.apply_deliveries(incremental_lake, waves(1, 2, 3))
    november_files = list_partition_files(incremental_lake, "202011")
    loading.apply_deliveries(incremental_lake, waves(4, 4, 5))
    assert list_partition_files(incremental_lake, "202011") == november_files

    all_files = list_data_files(incremental_lake.root)
    loading.apply_deliveries(incremental_lake, waves(2, 4))
    assert list_data_files(incremental_lake.root) == all_files

    loading.apply_deliveries(full_lake, waves(3, 4, 5))
    assert_same_rows(incremental_lake.raw(), full_lake.raw())
    assert_same_rows(incremental_lake.conformed(), full_lake.conformed())
    for mart in MARTS:
        assert_same_rows(incremental_lake.mart(mart), full_lake.mart(mart))


def test_incremental_load_extends_bulk_published_raw_table(
    spark, waves, folder_of, out
):
    layers.publish_catalog(spark, folder_of(survey_raw=[make_record(1, "202007")]), out)
    catalog.use_database(spark, "default")
    summary_df = loading.run(spark, waves(2), out).select("ano_mes", "total_pessoas")
    assert to_tuples(summary_df) == [("202007", 1), ("202010", 1)]


def test_new_labels_propagate_to_stored_layers_and_marts(spark, waves, out):
    lake = Lake(spark, out)
    loading.apply_deliveries(lake, waves(2))
    loading.resume_from_raw(lake, InlineCodebook({"ano_mes": {202010: "October"}}))
    assert (
        lake.conformed().first().mes_desc
        == lake.mart(MONTHLY).first().mes_desc
        == "October"
    )


def test_strict_run_or_stage_fails_on_malformed_code_before_writing(spark, waves, out):
    lake = Lake(spark, out)
    with pytest.raises(Exception, match="Malformed code in a002: x"):
        loading.run(spark, waves(2), out, strict=True)
    assert not list_data_files(out)
    loading.load_raw(lake, waves(2))
    with pytest.raises(Exception, match="Malformed code in a002: x"):
        loading.conform_months(lake, strict=True)
    with pytest.raises(loading.IncompleteMonthError):
        loading.refresh_marts(lake)


def test_strict_run_revalidates_data_from_lenient_run(spark, waves, out):
    loading.run(spark, waves(2), out)
    with pytest.raises(Exception, match="Malformed code in a002: x"):
        loading.run(spark, waves(2), out, strict=True)


def test_new_column_evolves_schema_and_can_be_mapped_by_profile(
    spark, waves, out, tmp_path, caplog
):
    def load_and_get_aid_counts(input_waves, profile):
        loading.run(spark, input_waves, out, database="switched", profile=profile)
        return sorted(
            to_tuples(
                spark.sql("SELECT qtd_auxilio FROM switched.spec_evolucao_mensal")
            )
        )

    remapped_profile = PROFILE.reading(solicitou_auxilio_emergencial=["g001"])
    with pytest.raises(MissingColumnsError, match="g001"):
        load_and_get_aid_counts(waves(3), remapped_profile)
    assert load_and_get_aid_counts(waves(3), PROFILE) == [(2,)]
    raw_files = list_data_files(Lake(spark, out).raw_path)
    assert load_and_get_aid_counts(waves(3), DOCUMENTED_PROFILE) == [(0,)]
    assert list_data_files(Lake(spark, out).raw_path) == raw_files

    (tmp_path / "new.csv").write_text("A002,G001\n30,1\n31,2\n")
    with caplog.at_level(logging.INFO, "wavemart"):
        assert load_and_get_aid_counts(
            [CsvWave("202012", str(tmp_path / "new.csv"))], remapped_profile
        ) == [(0,), (1,)]
    assert (
        "brings new columns: g001" in caplog.text and "2 rows, 2 columns" in caplog.text
    )
    assert spark.table("switched.sor_survey").filter("g001 IS NOT NULL").count() == 2
    preview_dir = Path(out, "previews", "sor_survey", "mes=202012")
    assert (
        read_export(preview_dir)[0][-1] == "g001"
        and (preview_dir / "sor_survey_202012.csv").is_file()
    )


def test_partition_value_is_escaped_to_prevent_path_traversal(spark, waves, out):
    lake = Lake(spark, out)
    loading.load_raw(lake, [CsvWave("../../20*", waves(2)[0].path)])
    assert [path.name for path in Path(lake.raw_path).iterdir()] == [
        "ano_mes=..%2F..%2F20%2A"
    ]
    assert to_tuples(loading.resume_from_raw(lake)) == [("../../20*", 2, 1, 1, 0)]


def test_cli_runs_stages_individually(spark, waves, out, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        ["ingest", out, *(f"{wave.period}={wave.path}" for wave in waves(1, 2, 3))]
    )
    for stage in ("conform", "marts", "reports"):
        cli.main([stage, out])
    assert "state_hospital_ranking" in capsys.readouterr().out
    period_rows = read_export(Path(out, "reports", "loaded_periods"))
    assert period_rows[-1] == ["202011", "Novembro/2020", "3"]

    cli.main(["job", "top_states", out, "period=202009", "k=1", "--save", f"{out}/top"])
    assert to_tuples(spark.read.parquet(f"{out}/top")) == [
        (1, 35, "São Paulo", "Sudeste", 50.0)
    ]
    with pytest.raises(SystemExit, match="no option"):
        cli.main(["job", "top_states", out, "colour=red"])
    cli.main(["list"])
    assert "mart_monthly" in capsys.readouterr().out


def test_cli_rejects_duplicate_month(spark, waves, out, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    with pytest.raises(SystemExit, match="202010 is listed more than once"):
        cli.main(["ingest", out, *(f"202010={wave.path}" for wave in waves(1, 2))])
    assert not Path(out, "survey_raw.parquet").exists()
