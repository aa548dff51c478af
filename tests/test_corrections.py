import os
import random
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    list_data_files,
    run_duckdb_query,
    read_rows,
    make_record,
    to_tuples,
    update,
    write_folder,
    write_rows,
)
from wavemart.definitions import get_job_sql
from wavemart.operators.bounded import MAX_BROADCAST_BYTES
from wavemart.plans import corrections
from wavemart.plans.lake import Lake
from wavemart.plans.survey import Survey
from wavemart.sources.layers import write_partition


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_deduplication_stores_each_full_record_once(
    spark, messy, out, max_broadcast_bytes
):
    deduplicated = corrections.deduplicate_interviews(
        spark, messy, out, max_broadcast_bytes
    ).collect()
    rows_by_record_no = {
        row["record_no"]: row for row in read_rows(messy, "survey_raw")
    }
    stored = Survey(spark, out).raw.toArrow().to_pylist()
    assert sorted(stored, key=lambda row: row["record_no"]) == [
        rows_by_record_no[record_no]
        for record_no in sorted(row.record_no for row in deduplicated)
    ]
    assert Path(out, "survey_raw.parquet", "ano_mes=202011").is_dir()

    rerun_rows = corrections.deduplicate_interviews(spark, out).collect()
    assert {row.record_no for row in rerun_rows} == {
        row.record_no for row in deduplicated
    }
    assert {(row.source_rows, row.interviews) for row in rerun_rows} == {(1, 1)}


def test_removes_duplicates_across_files(spark, tmp_path, out):
    for part in range(3):
        path = tmp_path / "survey_raw.parquet" / f"{part}.parquet"
        write_rows(path, "survey_raw", [make_record(7)] * 2)
    assert (
        corrections.deduplicate_interviews(spark, str(tmp_path), out)
        .first()
        .source_rows
        == 6
    )
    assert Survey(spark, out).raw.count() == 1


def test_derived_raw_table_overwrites_only_its_own_output(spark, folder_of, out):
    folder = folder_of(survey_raw=[make_record(1)])
    for _ in range(2):
        corrections.deduplicate_interviews(spark, folder, out)
    assert Survey(spark, out).raw.count() == 1
    for source, target in [(folder, folder), (out, out), (out, folder)]:
        with pytest.raises(FileExistsError, match="would replace the raw layer"):
            corrections.deduplicate_interviews(spark, source, target)


def test_merge_is_idempotent_and_independent_of_batching(spark, messy, out, tmp_path):
    store = corrections.RecordStore(Lake(spark, out))
    source_folder = write_folder(
        tmp_path, survey_raw=read_rows(messy, "survey_raw"), survey_updates=None
    )
    updates = read_rows(messy, "survey_updates")
    random.Random(3).shuffle(updates)
    for part in range(3):
        path = tmp_path / "survey_updates.parquet" / f"{part}.parquet"
        write_rows(path, "survey_updates", updates[part::3])
        store.merge(Survey(spark, source_folder))
    expected = run_duckdb_query(messy, get_job_sql("merge_survey_updates"))
    assert_same_rows(store.read(), expected)

    files_before = list_data_files(store.path)
    assert_same_rows(
        corrections.merge_survey_updates(spark, source_folder, out), expected
    )
    assert list_data_files(store.path) == files_before


def test_merge_rewrites_only_affected_partitions_including_emptied_ones(
    spark, folder_of, out
):
    folder = folder_of(
        survey_raw=[
            make_record(1, "202009"),
            make_record(2, "202010"),
            make_record(3, "202011"),
        ]
    )
    store = corrections.RecordStore(Lake(spark, out))
    store.merge(Survey(spark, folder))
    september_files = list_data_files(Path(store.path, "ano_mes=202009"))
    updates = [
        update(1, 2, day=1, ano_mes="202012"),
        update(2, 3, day=2, op="delete"),
        update(3, 3, day=1),
        update(4, 99, day=1, op="delete", ano_mes="202009"),
    ]
    write_rows(Path(folder, "survey_updates.parquet"), "survey_updates", updates)
    assert store.merge(Survey(spark, folder)) == ["202010", "202011", "202012"]
    stored_df = store.read().select("record_no", "update_id", "ano_mes")
    assert sorted(to_tuples(stored_df)) == [(1, None, "202009"), (2, 1, "202012")]
    assert list_data_files(Path(store.path, "ano_mes=202009")) == september_files


def test_count_refresh_drops_empty_groups_and_is_idempotent(spark, folder_of, out):
    folder = folder_of(
        survey_raw=[make_record(1, uf="12", b0011="1")] * 2
        + [make_record(2, a002="x"), make_record(3, uf=None)],
        survey_updates=[update(1, 1, day=1, b0011="1"), update(2, 2, day=1)] * 2,
    )
    expected = {
        ("202011", 12, 1, 0, 1, 0),
        ("202011", 35, 0, 2, 0, 1),
        ("202011", None, 1, 1, 0, 0),
    }
    for _ in range(2):
        assert (
            set(to_tuples(corrections.refresh_state_counts(spark, folder, out)))
            == expected
        )
        stored_df = spark.read.parquet(f"{out}/state_counts")
        assert set(to_tuples(stored_df)) == {
            ("202011", 35, 2, 1),
            ("202011", None, 1, 0),
        }


def test_merge_recovers_partition_lost_in_failed_write(
    spark, folder_of, out, monkeypatch
):
    folder = folder_of(survey_raw=[make_record(1), make_record(2)])
    corrections.merge_survey_updates(spark, folder, out)
    write_rows(
        Path(folder, "survey_updates.parquet"), "survey_updates", [update(7, 2, day=1)]
    )

    def truncate_partition_and_fail(df, *args):
        write_partition(df.limit(0), *args)
        raise RuntimeError(
            "made-up crash between removing a month and moving the new one in"
        )

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up"):
        patch.setattr(corrections, "write_partition", truncate_partition_and_fail)
        corrections.merge_survey_updates(spark, folder, out)
    merged_df = corrections.merge_survey_updates(spark, folder, out)
    assert sorted(to_tuples(merged_df.select("record_no", "update_id"))) == [
        (1, None),
        (2, 7),
    ]


def test_incremental_refresh_applies_updates_without_reading_raw_layer(
    spark, folder_of, out
):
    folder = folder_of(survey_raw=None)
    raw_file = Path(folder, "survey_raw.parquet", "ano_mes=202011", "part-0.parquet")
    write_rows(
        raw_file,
        "survey_raw",
        [make_record(1, b0011="1"), make_record(2), make_record(3)],
    )
    corrections.refresh_state_counts(spark, folder, out)
    original_stat = raw_file.stat()
    # Corrupt the file but preserve its size and mtime, to verify that it is not read again.
    raw_file.write_bytes(b"?" * original_stat.st_size)
    os.utime(raw_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    state_change = update(1, 1, day=1, uf="12")
    deletion = update(2, 1, day=2, op="delete")
    for updates, expected in [
        ([state_change], {("202011", 35, 3, 2, 1, 0), ("202011", 12, 0, 1, 0, 0)}),
        (
            [state_change, deletion, update(3, 9, day=2, b0012="1")],
            {("202011", 35, 3, 3, 1, 1)},
        ),
        ([update(4, 2, day=3, a002="x")], {("202011", 35, 3, 2, 1, 1)}),
    ]:
        write_rows(Path(folder, "survey_updates.parquet"), "survey_updates", updates)
        assert (
            set(to_tuples(corrections.refresh_state_counts(spark, folder, out)))
            == expected
        )
