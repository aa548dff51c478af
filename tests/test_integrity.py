"""Tests for lake corruption detection and repair, using synthetic rows and deliberately corrupted files."""

import random
import shutil
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import read_folder_contents, list_data_files, to_tuples
from wavemart import cli
from wavemart.health.marts import MONTHLY, REGIONAL
from wavemart.health.questionnaire import VARIABLES
from wavemart.operators.bounded import create_local_table
from wavemart.operators.conform import conform
from wavemart.operators.digests import (
    compare_hashes,
    compute_content_digests,
    match_hashes,
    compute_row_hashes,
)
from wavemart.plans import integrity, loading
from wavemart.plans.intake import RefusedFileError, restore_earlier_delivery
from wavemart.plans.lake import Lake, has_stats_mismatch, compute_raw_stats
from wavemart.sources.waves import build_csv_waves

COLUMN_NAMES = [
    "a002",
    "b0011",
    *(name for name in VARIABLES if name not in ("a002", "b0011")),
]
LINES_BY_MONTH = {"202010": ["30,1", "40,2", "50,yes"], "202011": ["60,1", "-1,2"]}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("intact")
    for period, lines in LINES_BY_MONTH.items():
        (folder / f"{period}.csv").write_text(
            "\n".join([",".join(COLUMN_NAMES), *lines])
        )
    waves = build_csv_waves(
        {period: str(folder / f"{period}.csv") for period in LINES_BY_MONTH}
    )
    loading.run(spark, waves, str(folder / "lake"), quarantine=True)
    return folder


@pytest.fixture
def lake(spark, loaded, out):
    # Skip the local file system's .crc files to simulate storage without checksums.
    shutil.copytree(loaded / "lake", out, ignore=shutil.ignore_patterns("*.crc"))
    return Lake(spark, out)


def collect_integrity_failures(findings_df):
    return {
        row[:2]: row[2:] for row in to_tuples(findings_df.filter(integrity.IS_CORRUPT))
    }


def corrupt_data_files(folder):
    for path in list_data_files(folder):
        path.write_bytes(bytes(path.stat().st_size))


def edit_first_record(folder, **overrides):
    (path,) = list_data_files(folder)
    table = pq.ParquetFile(path).read()
    first_row, *other_rows = table.to_pylist()
    pq.write_table(
        pa.Table.from_pylist([first_row | overrides, *other_rows], table.schema), path
    )


@pytest.mark.parametrize("buckets", [1, 64])
def test_compare_hashes_matches_multiset_difference(spark, buckets):
    rng = random.Random(buckets)
    schema = "g string, a int, row_hash int"
    values = [None, *range(6)]
    expected = [
        (rng.choice(["x", "", None]), *rng.choices(values, k=2)) for _ in range(600)
    ]
    stored = (
        expected[40:] + [(g, b, a) for g, a, b in expected[:20]] + [("new", 1, 1)] * 2
    )
    hash_dfs = (
        compute_row_hashes(create_local_table(spark, rows, schema), ["g"])
        for rows in (expected, stored)
    )
    expected_counts = Counter(expected)
    stored_counts = Counter(stored)
    assert {
        row[0]: list(row[1:]) for row in to_tuples(compare_hashes(*hash_dfs, buckets))
    } == {
        group: [
            sum(count for row, count in counts.items() if row[0] == group)
            for counts in (
                expected_counts,
                stored_counts,
                expected_counts - stored_counts,
                stored_counts - expected_counts,
            )
        ]
        for group in ("x", "", None, "new")
    }


def test_match_hashes_counts_duplicate_rows(spark):
    expected = [("x", 1), ("x", 1), ("x", 2), (None, 1), ("gone", None)]
    stored = [("x", 1), ("x", 2), ("x", 2), ("x", 3), (None, 1), ("new", None)]
    dfs = (
        create_local_table(spark, rows, "g string, a int")
        for rows in (expected, stored)
    )
    assert set(
        to_tuples(match_hashes(*(compute_row_hashes(df, ["g"]) for df in dfs)))
    ) == {
        ("x", 3, 4, 1, 2),
        (None, 1, 1, 0, 0),
        ("gone", 1, 0, 1, 0),
        ("new", 0, 1, 0, 1),
    }


def test_digest_ignores_row_order_but_not_duplicates_or_null_position(spark):
    def compute_digest(*rows):
        return (
            compute_content_digests(create_local_table(spark, rows, "a int, b int"))
            .first()
            .digest
        )

    assert (
        compute_digest((1, None), (2, 3))
        == compute_digest((2, 3), (1, None))
        != compute_digest((None, 1), (2, 3))
    )
    assert (
        compute_digest((1, 1), (1, 1))
        != compute_digest((2, 2), (2, 2))
        != compute_digest()
        == 0
    )


def test_repair_leaves_intact_lake_unchanged(lake):
    contents_before = read_folder_contents(lake.root)
    findings_df = integrity.repair(lake)
    assert ("quarantine_survey", "202010", 1, 1, 0, 0) in to_tuples(findings_df)
    assert findings_df.count() == 1 + 2 * 17 and not collect_integrity_failures(
        findings_df
    )
    assert read_folder_contents(lake.root) == contents_before


def test_audit_conforms_intact_month_once_and_month_with_extra_rows_twice(
    spark, lake, monkeypatch
):
    age_sum = spark.sparkContext.accumulator(0)
    accumulate_age = F.udf(lambda age: age_sum.add(age) or True, "boolean")
    monkeypatch.setattr(
        integrity,
        "conform",
        lambda *args: conform(*args).filter(accumulate_age("idade")),
    )
    (path,) = list_data_files(Path(lake.conformed_path, "ano_mes=202011"))
    shutil.copy(path, path.with_name("part-stray.parquet"))
    assert collect_integrity_failures(integrity.audit(lake)) == {
        ("sot_survey", "202011"): (1, 2, 0, 1)
    }
    assert age_sum.value == 30 + 40 + 2 * 60


def test_modified_conformed_value_does_not_flag_marts(lake):
    edit_first_record(Path(lake.conformed_path, "ano_mes=202010"), idade=31)
    assert collect_integrity_failures(integrity.audit(lake)) == {
        ("sot_survey", "202010"): (2, 2, 1, 1)
    }


def test_extra_file_with_corrupt_column_does_not_flag_marts(lake):
    (path,) = list_data_files(Path(lake.conformed_path, "ano_mes=202010"))
    footer = pq.read_metadata(path)
    content = bytearray(path.read_bytes())
    column = footer.row_group(0).column(footer.schema.names.index("sintoma_febre_desc"))
    content[column.data_page_offset : column.data_page_offset + 8] = bytes(8)
    path.with_name("part-stray.parquet").write_bytes(content)
    assert not collect_integrity_failures(integrity.audit(lake))


def test_repair_rewrites_only_corrupt_data_and_passes_next_audit(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    export_path = Path(lake.export_path(MONTHLY))
    old_release = lake.release()
    corrupt_data_files(Path(lake.conformed_path, "ano_mes=202010"))
    corrupt_data_files(Path(lake.cells_path, "ano_mes=202011"))
    corrupt_data_files(lake.mart_path(REGIONAL))
    export_path.write_bytes(export_path.read_bytes().replace(b"50.0", b"51.0"))
    intact_files = list_data_files(lake.raw_path) | list_data_files(
        Path(lake.conformed_path, "ano_mes=202011")
    )
    # File sizes are unchanged, so manifest verification does not detect the corruption.
    cli.main(["verify", lake.root])

    assert collect_integrity_failures(integrity.repair(lake)) == {
        ("sot_survey", "202010"): (2, 0, 2, 0),
        ("cells", "202011"): (1, 0, 1, 0),
        (REGIONAL.name, "202010"): (1, 0, 1, 0),
        (REGIONAL.name, "202011"): (1, 0, 1, 0),
        (f"{MONTHLY.name}.csv", "202010"): (1, 1, 1, 1),
    }
    new_release = lake.release()
    rebuilt_tables = {
        name
        for name, table in new_release.tables.items()
        if table != old_release.tables[name]
    }
    assert rebuilt_tables == {
        REGIONAL.name,
        MONTHLY.name,
    } and intact_files <= list_data_files(lake.root)
    assert loading.refresh_marts(lake) == new_release
    cli.main(["audit", lake.root])


def test_corrupt_raw_month_requires_source_file_and_does_not_propagate(
    spark, loaded, lake, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    corrupt_data_files(Path(lake.raw_path, "ano_mes=202010"))
    contents_before = read_folder_contents(lake.root)
    release = lake.release()
    with pytest.raises(SystemExit, match="Raw rows of 202010 are damaged"):
        cli.main(["repair", lake.root])
    assert read_folder_contents(lake.root) == contents_before

    cli.main(["repair", lake.root, f"202010={loaded / '202010.csv'}"])
    assert (lake.raw_month("202010").count(), lake.quarantine().count()) == (2, 1)
    assert lake.release() == release


def test_modified_raw_value_does_not_propagate_downstream(loaded, lake):
    edit_first_record(Path(lake.raw_path, "ano_mes=202011"), b0011="2")
    contents_before = read_folder_contents(lake.root)
    release = lake.release()
    with pytest.raises(integrity.LostMonthError, match="202011"):
        integrity.repair(lake)
    assert read_folder_contents(lake.root) == contents_before

    findings_df = integrity.repair(
        lake, build_csv_waves({"202011": str(loaded / "202011.csv")})
    )
    assert collect_integrity_failures(findings_df)["sor_survey", "202011"] == (
        2,
        2,
        1,
        1,
    )
    assert sorted(to_tuples(lake.raw_month("202011").select("b0011"))) == [
        ("1",),
        ("2",),
    ]
    assert lake.release() == release


def test_checksum_ignores_new_columns_but_detects_value_moved_between_columns(lake):
    def find_mismatched_periods():
        raw_stats = compute_raw_stats(lake.raw()).items()
        return [
            period
            for period, stats in raw_stats
            if has_stats_mismatch(lake.receipt(lake.raw_path, period), stats)
        ]

    lake.admit_questions(["a0000", "g001"])
    assert find_mismatched_periods() == []
    edit_first_record(Path(lake.raw_path, "ano_mes=202010"), b0011=None, b0012="1")
    assert find_mismatched_periods() == ["202010"]


def test_rollback_rejects_corrupt_earlier_delivery(loaded, lake):
    edit_first_record(Path(lake.raw_path, "ano_mes=202010"), a002="31")
    loading.load_raw(lake, build_csv_waves({"202010": str(loaded / "202011.csv")}))
    contents_before = read_folder_contents(lake.root)
    with pytest.raises(
        RefusedFileError, match="earlier delivery of 202010 .* is damaged"
    ):
        restore_earlier_delivery(lake, "202010")
    assert read_folder_contents(lake.root) == contents_before


def test_repair_detects_and_rewrites_modified_preview(lake):
    folder = Path(lake.path("previews", "sot_survey"))
    files_before = list_data_files(lake.root)
    original_previews = {path: path.read_bytes() for path in folder.rglob("*.csv")}
    path = min(original_previews)
    path.write_bytes(original_previews[path].replace(b",30,", b",31,"))
    assert collect_integrity_failures(integrity.repair(lake)) == {
        ("sot_survey.csv", "202010"): (2, 2, 1, 1)
    }
    assert {path: path.read_bytes() for path in original_previews} == original_previews
    assert list_data_files(lake.root) == files_before


def test_mart_released_from_different_rows_is_not_flagged_as_corrupt(lake):
    lake.store_mart(MONTHLY, lake.mart(MONTHLY).filter("ano_mes = '202010'"))
    findings_df = integrity.audit(lake)
    audited_keys = [
        row[:2] for row in to_tuples(findings_df) if row[0].startswith(MONTHLY.name)
    ]
    assert audited_keys == [
        (f"{MONTHLY.name}.csv", "202010")
    ] and not collect_integrity_failures(findings_df)
