import csv
import logging

import pytest

from tests.support import assert_same_rows, read_rows, to_tuples
from wavemart.health.questionnaire import QUESTIONS
from wavemart.plans import deliveries
from wavemart.plans.survey import Survey
from wavemart.sources.waves import (
    LATIN_1,
    UTF_8,
    CsvWave,
    NoWavesError,
    build_csv_waves,
    ingest_waves,
    raw_rows,
    read_wave,
)


def write(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_fields_are_read_as_strings_and_malformed_lines_are_tolerated(spark, tmp_path):
    lines = ["011, 36", "", '"1,0",""', "7", "1,2,3", "a\\,b"]
    path = write(tmp_path / "a.csv", "﻿UF,Age", *lines)
    wave_df = read_wave(spark, path)
    assert wave_df.columns == ["uf", "age"]
    assert to_tuples(wave_df) == [
        ("011", " 36"),
        ("1,0", None),
        ("7", None),
        ("1", "2"),
        ("a\\", "b"),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "encoding, written_as", [(UTF_8, "utf-8-sig"), (LATIN_1, "latin-1")]
)
def test_quoted_line_breaks_and_accents_round_trip(
    spark, tmp_path, encoding, written_as, line_end
):
    records = [("35", 'São Paulo,\n\n"capital"'), ("29", None), ("43", "não\nsabe")]
    for part, part_records in enumerate([records[:2], records[2:]]):
        with (tmp_path / f"{part}.csv").open(
            "w", encoding=written_as, newline=""
        ) as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [("UF", "Observação"), *part_records]
            )
    wave = CsvWave("202011", str(tmp_path), encoding=encoding, multiline=True)
    loaded_df = wave.records(spark).orderBy("record_no").drop("record_no")
    assert loaded_df.columns == ["uf", "observação"] and to_tuples(loaded_df) == records


def test_wave_version_depends_on_encoding(spark, tmp_path):
    path = tmp_path / "a.csv"
    path.write_text("região\nPará\n", encoding="latin-1")
    utf8_wave, latin1_wave = (
        CsvWave("202011", str(path), encoding=encoding) for encoding in (UTF_8, LATIN_1)
    )
    assert utf8_wave.version(spark) != latin1_wave.version(spark)
    assert latin1_wave.records(spark).first()["região"] == "Pará"
    with pytest.raises(ValueError, match="UTF-16"):
        read_wave(spark, str(path), encoding="UTF-16")


def test_waves_are_unioned_by_name_and_tagged_with_declared_month(spark, tmp_path):
    paths = {
        "202009": write(tmp_path / "a.csv", "x;y;ano_mes", "1;2;199901"),
        "202011": write(tmp_path / "b.csv", "X;z;Y;y;", "3;4;5;6;7"),
    }
    raw_df = ingest_waves(
        spark, build_csv_waves(paths, ";"), "ano_mes", required=["y", "absent"]
    )
    extra_columns = ["x", "ano_mes__1", "z", "y__2", "__1"]
    assert raw_df.columns == ["record_no", "ano_mes", "y", "absent", *extra_columns]
    assert to_tuples(raw_df.orderBy("record_no").drop("record_no")) == [
        ("202009", "2", None, "1", "199901", None, None, None),
        ("202011", "5", None, "3", None, "4", "6", "7"),
    ]


def test_record_numbers_preserve_line_order_across_splits(spark, tmp_path):
    path = write(tmp_path / "a.csv", "n", *map(str, range(5_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        numbered_df = raw_rows(spark, CsvWave("202011", path), "ano_mes", [])
        assert numbered_df.rdd.getNumPartitions() > 4
        assert [int(row.n) for row in sorted(numbered_df.collect())] == list(
            range(5_000)
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_record_numbers_are_independent_of_split_size_and_ordered_by_file_name(
    spark, tmp_path
):
    for part, lines in enumerate([range(2), range(2, 3000), range(3000, 3500)]):
        write(tmp_path / "wave" / f"part-{part}.csv", "n", "", *map(str, lines))
    record_numbers = []
    for split_bytes in ("2000", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        try:
            wave_df = raw_rows(
                spark, CsvWave("202011", str(tmp_path / "wave")), "ano_mes", []
            )
            record_numbers.append(
                {int(row.n): row.record_no for row in wave_df.collect()}
            )
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (
        record_numbers[0]
        == record_numbers[1]
        == {line: record_numbers[0][0] + line for line in range(3500)}
    )


def test_numbering_raises_instead_of_dropping_rows_if_splits_change(spark, tmp_path):
    path = write(tmp_path / "a.csv", "n", *map(str, range(5_000)))
    numbered_df = raw_rows(spark, CsvWave("202011", path), "ano_mes", [])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        with pytest.raises(Exception, match="splits changed"):
            numbered_df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    write(tmp_path / "wave" / "1.csv", "x,y", "1,2")
    write(tmp_path / "wave" / "2.csv", "y,x", "2,1")
    with pytest.raises(Exception, match="header"):
        read_wave(spark, str(tmp_path / "wave")).collect()


def test_missing_file_is_skipped_with_warning_unless_all_are_missing(
    spark, tmp_path, caplog
):
    missing_wave = CsvWave("202012", str(tmp_path / "never.csv"))
    existing_wave = CsvWave("202011", write(tmp_path / "a.csv", "x", "1"))
    with caplog.at_level(logging.WARNING, "wavemart"):
        assert (
            ingest_waves(spark, [missing_wave, existing_wave], "ano_mes").count() == 1
        )
    assert "202012 is missing" in caplog.text
    with pytest.raises(NoWavesError):
        ingest_waves(spark, [missing_wave], "ano_mes")
    with pytest.raises(FileNotFoundError, match="202012"):
        ingest_waves(spark, [missing_wave, existing_wave], "ano_mes", on_missing="fail")


def test_unified_waves_match_python_csv_reader(spark, messy):
    wave_files = sorted(
        read_rows(messy, "wave_files"), key=lambda file: file["file_id"]
    )
    latest_files = {
        file["ano_mes"]: file for file in wave_files if file["header"]
    }.values()
    expected = []
    for file in latest_files:
        columns = file["header"].lstrip("\ufeff").lower().split(",")
        for line in read_rows(messy, "wave_lines"):
            if line["file_id"] == file["file_id"] and line["line"].strip():
                fields = dict(zip(columns, next(csv.reader([line["line"]]))))
                answers = (fields.get(name) or None for name in (*QUESTIONS, "remark"))
                expected.append((line["line_id"], file["ano_mes"], *answers))
    assert sorted(to_tuples(deliveries.unify_waves(spark, messy))) == sorted(expected)


def test_records_from_disk_match_records_from_landing_table(spark, messy, tmp_path):
    landed_wave = next(
        wave for wave in Survey(spark, messy).waves() if wave.file_id == 3
    )
    lines = [
        row["line"] for row in read_rows(messy, "wave_lines") if row["file_id"] == 3
    ]
    csv_wave = CsvWave(
        landed_wave.period, write(tmp_path / "a.csv", landed_wave.header, *lines)
    )
    assert_same_rows(
        *(wave.records(spark).drop("record_no") for wave in (csv_wave, landed_wave))
    )
