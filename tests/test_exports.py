"""Tests for all-or-nothing exports with a manifest, and for data skipping in monthly previews."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    Stop,
    read_folder_contents,
    list_data_files,
    read_export,
    make_record,
    stopping,
    to_tuples,
)
from wavemart.operators.ranking import head_per_group_pruned
from wavemart.plans import layers, loading, publishing, suite, upkeep
from wavemart.plans.lake import Lake
from wavemart.plans.marts import build_marts
from wavemart.session import default_settings
from wavemart.sources import exports
from wavemart.sources.waves import CsvWave


def test_interrupted_publish_preserves_previous_files(spark, folder_of, out):
    folder = Path(out, publishing.PUBLISHED_FOLDER)
    published_df = publishing.publish_exports(
        spark, folder_of(survey_raw=[make_record(1), make_record(2)]), out
    )
    snapshot = read_folder_contents(folder)
    manifest = json.loads((folder / exports.MANIFEST).read_text())
    assert manifest["records_by_file"] == {
        row.file_name: row.linhas for row in published_df.collect()
    }
    assert manifest["bytes"] == {
        name: len(snapshot[name]) for name in manifest["records_by_file"]
    }

    with pytest.raises(Stop), stopping(exports, "_name_part", 6 + 4):
        publishing.publish_exports(
            spark, folder_of(survey_raw=[make_record(3, "202012")]), out
        )
    assert read_folder_contents(folder) == snapshot and not any(
        path.is_dir() for path in folder.iterdir()
    )
    assert upkeep.validate_published_files(spark, out) == []

    (folder / "sor_preview_202011.csv").rename(folder / "other.csv")
    (folder / "sot_preview_202011.csv").write_text("cut short on purpose")
    assert [
        error.rpartition("/")[2][:35]
        for error in upkeep.validate_published_files(spark, out)
    ] == [
        "other.csv is not listed",
        "sor_preview_202011.csv is missing",
        "sot_preview_202011.csv has 20 bytes",
    ]


def test_failed_strict_conform_preserves_layer_and_previews(spark, folder_of, out):
    layers.conform_survey(
        spark, folder_of(survey_raw=[make_record(1)]), out, strict=True
    )
    snapshot = read_folder_contents(out)
    with pytest.raises(Exception, match="Malformed code in b0011"):
        layers.conform_survey(
            spark, folder_of(survey_raw=[make_record(2, b0011="x")]), out, strict=True
        )
    with pytest.raises(loading.IncompleteMonthError, match="202011 has no source"):
        loading.conform_months(Lake(spark, out))
    assert read_folder_contents(out) == snapshot


def test_failed_report_leaves_no_partial_output(spark, folder_of, out):
    build_marts(spark, folder_of(survey_raw=[make_record(1)]), out)
    lake = Lake(spark, out)
    failing_query = "SELECT INT(raise_error('made-up')) AS n"
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        suite.save_reports(lake, lake.register_marts(), {"own": failing_query})
    spark.catalog.setCurrentDatabase("default")
    assert not Path(out, "reports").exists()


@pytest.mark.parametrize("kept", ["TRUE", "id % 500 = 0", "id > 9990", "FALSE"])
def test_pruned_head_per_group_matches_full_scan(spark, kept):
    df = spark.range(10_000).filter(kept).selectExpr("STRING(id % 3) AS month", "id")
    id_ranges = {str(month): (month, 9_999) for month in range(3)}
    actual_df, expected_df = (
        head_per_group_pruned(df, "month", "id", 4, ranges)
        for ranges in (id_ranges, None)
    )
    assert sorted(to_tuples(actual_df)) == sorted(to_tuples(expected_df))


def test_previews_read_only_leading_rows_of_each_month(spark, tmp_path, out):
    ages = [-1] * 300 + list(range(20_000))
    (tmp_path / "wave.csv").write_text("\n".join(["A002", *map(str, ages)]))
    lake = Lake(spark, out)
    months = ("202010", "202011")
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "30000"}):
        loading.load_raw(
            lake, [CsvWave(month, str(tmp_path / "wave.csv")) for month in months]
        )
    loading.conform_months(lake)

    files_to_corrupt = [
        path for path in list_data_files(lake.raw_path) if "-1" not in read_ages(path)
    ]
    for path in files_to_corrupt:
        # Deliberately corrupt the row data so that only the footer and its statistics are readable.
        content = path.read_bytes()
        footer_size = pq.read_metadata(path).serialized_size + 8
        path.write_bytes(
            content[:4].ljust(len(content) - footer_size, b"?") + content[-footer_size:]
        )
        path.with_name(f".{path.name}.crc").unlink()
    assert len(files_to_corrupt) >= 4

    loading.refresh_previews(lake)
    for month in months:
        header, *rows = read_export(Path(out, "previews", "sot_survey", f"mes={month}"))
        assert [int(row[header.index("idade")]) for row in rows] == list(range(100))
    assert {row.a002 for row in layers.raw_previews(spark, out).collect()} == {"-1"}


def read_ages(path):
    return pq.ParquetFile(path).read(["a002"])["a002"].to_pylist()
