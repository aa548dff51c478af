"""Tests for adding questions to the conformed layer and for in-place schema evolution."""

import logging
from pathlib import Path

import pytest

from tests.support import list_data_files, read_export, make_record, to_tuples
from wavemart.health.labels import DEFAULT_CODEBOOK
from wavemart.health.questionnaire import PROFILE
from wavemart.operators.bounded import create_local_table
from wavemart.plans import dictionary, loading
from wavemart.plans.lake import Lake
from wavemart.sources import catalog
from wavemart.sources.waves import CsvWave

CODEBOOK_SCHEMA = "variable string, code int, label string"


@pytest.fixture
def statements(spark, monkeypatch):
    """Record every SQL statement passed to spark.sql."""
    original_sql, recorded = spark.sql, []
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: recorded.append(statement) or original_sql(statement),
    )
    return recorded


def test_backfill_adds_question_columns_and_later_loads_preserve_them(
    spark, folder_of, tmp_path, out, caplog, statements
):
    folder = folder_of(
        survey_raw=[
            make_record(1, "202010", b008=" 1", c008="040"),
            make_record(2, b008="7", c008="4.5"),
        ],
        questions=[{"variable": name} for name in ("c008", "b008", "b0011", "z999")],
        question_codes=[{"variable": "b008", "code": 1, "label": "Sim"}] * 2,
    )
    with caplog.at_level(logging.WARNING, "wavemart"):
        result_df = dictionary.backfill_dictionary_variables(
            spark, folder, out, "wider"
        )
    assert "Skipped z999" in caplog.text
    assert set(to_tuples(result_df.drop("qtd", "qtd_internados"))) == {
        ("202010", "b008", 1, "Sim"),
        ("202010", "c008", 40, None),
        ("202011", "b008", 7, "Não aplicável"),
        ("202011", "c008", None, None),
    }
    added_columns = ["b008", "b008_desc", "c008"]
    assert Lake(spark, out).conformed().columns == PROFILE.schema.names + added_columns
    assert sum("ADD COLUMNS" in statement for statement in statements) == 1

    files_before = list_data_files(out)
    dictionary.backfill_dictionary_variables(spark, folder, out, "wider")
    assert list_data_files(out) == files_before

    (tmp_path / "late.csv").write_text("A002,B008\n30,1\n")
    late_wave = CsvWave("202012", str(tmp_path / "late.csv"))
    loading.run(spark, [late_wave], out, DEFAULT_CODEBOOK, database="wider")
    tested_df = spark.sql(
        "SELECT ano_mes FROM wider.sot_survey WHERE b008_desc = 'Sim'"
    )
    assert sorted(to_tuples(tested_df)) == [
        ("202010",),
        ("202012",),
    ] and files_before < list_data_files(out)
    assert (
        read_export(Path(out, "previews", "sot_survey", "mes=202012"))[0][-3:]
        == added_columns
    )
    assert not any(statement.startswith(("DROP", "MSCK")) for statement in statements)


def test_add_questions_handles_dotted_names_large_codebooks_and_name_conflicts(
    spark, tmp_path, out, caplog
):
    (tmp_path / "odd.csv").write_text("A002,Job.Code,idade\n30,2400,99\n")
    lake = Lake(spark, out)
    loading.load_raw(lake, [CsvWave("202011", str(tmp_path / "odd.csv"))])
    questions_df = create_local_table(
        spark, [["job.code"], ["idade"], [None]], "variable string"
    )
    codes_df = create_local_table(
        spark,
        (("job.code", code, f"Job {code}") for code in range(2500)),
        CODEBOOK_SCHEMA,
    )
    with caplog.at_level(logging.WARNING, "wavemart"):
        (added_question,) = dictionary.add_questions(lake, questions_df, codes_df)
    assert added_question.name == "job.code" and "Skipped idade" in caplog.text
    person = lake.conformed().first()
    assert (person.idade, person["job.code"], person["job.code_desc"]) == (
        30,
        2400,
        "Job 2400",
    )
    assert lake.rules().version == lake.stored_rules.version()


def test_loading_month_alters_table_without_listing_other_partitions(
    spark, tmp_path, out, statements, monkeypatch
):
    lake = Lake(spark, out, presumed=())
    lake.register_raw("growing")
    spark.sql(
        "ALTER TABLE growing.sor_survey SET TBLPROPERTIES ('team' = 'surveillance')"
    )
    monkeypatch.setattr(catalog, "stored_partitions", None)
    statements.clear()
    for period, name in (("202010", "uf"), ("2020/11", "g001")):
        (tmp_path / f"{name}.csv").write_text(f"{name}\n1\n")
        loading.load_wave(lake, CsvWave(period, str(tmp_path / f"{name}.csv")))
        lake.register_raw("growing", loaded=[period])
    ddl_clauses = [
        sql.split(" ", 3)[3] for sql in statements if sql.startswith(("ALTER", "DROP"))
    ]
    assert ddl_clauses == [
        "ADD COLUMNS (`uf` string)",
        "ADD IF NOT EXISTS PARTITION (`ano_mes` = '202010')",
        "ADD COLUMNS (`g001` string)",
        "ADD IF NOT EXISTS PARTITION (`ano_mes` = '2020/11')",
    ]
    result_df = spark.sql(
        "SELECT ano_mes, uf, g001 FROM growing.sor_survey ORDER BY uf"
    )
    assert to_tuples(result_df) == [("2020/11", None, "1"), ("202010", "1", None)]
    assert ("team", "surveillance") in to_tuples(
        spark.sql("SHOW TBLPROPERTIES growing.sor_survey")
    )
