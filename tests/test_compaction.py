"""Tests for small-file compaction of monthly partitions."""

from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    read_folder_contents,
    list_data_files,
    to_tuples,
)
from wavemart.plans import compaction, loading
from wavemart.plans.lake import Lake
from wavemart.sources.layers import write_folder
from wavemart.sources.waves import build_csv_waves


@pytest.fixture
def lake(spark, tmp_path, out):
    """Build a synthetic lake: one four-file partition with an extra column, and one empty one."""
    (tmp_path / "full.csv").write_text(
        "A002,G001\n" + "".join(f"{n},x{n}\n" for n in range(40))
    )
    (tmp_path / "empty.csv").write_text("A002\n")
    lake = Lake(spark, out)
    file_names = {"202010": "full.csv", "202011": "empty.csv"}
    loading.load_raw(
        lake,
        build_csv_waves(
            {month: str(tmp_path / name) for month, name in file_names.items()}
        ),
    )
    partition_dir = Path(lake.raw_path, "ano_mes=202010")
    marker = lake.receipt(lake.raw_path, "202010")
    with lake.change() as transaction:
        write_folder(
            spark.read.parquet(str(partition_dir)).repartition(4),
            transaction.replace(str(partition_dir)),
        )
    lake.mark_finished(lake.raw_path, "202010", marker)
    return lake


def test_compaction_preserves_rows_in_fewer_files_and_triggers_no_rebuild(lake):
    loading.conform_months(lake)
    release = loading.refresh_marts(lake)
    raw = lake.raw().toArrow()
    conformed = lake.conformed().toArrow()
    stats_by_partition = {
        row[:2]: row[2:] for row in to_tuples(compaction.compact(lake))
    }
    assert stats_by_partition["sor_survey", "202010"] == (40, 4, 1)
    assert stats_by_partition["sot_survey", "202010"][::2] == (40, 1)
    assert stats_by_partition["sor_survey", "202011"][0] == 0
    assert_same_rows(lake.raw(), raw)
    assert_same_rows(lake.conformed(), conformed)

    compacted_files = list_data_files(lake.root)
    assert all(
        before == after for *_, before, after in to_tuples(compaction.compact(lake))
    )
    loading.conform_months(lake)
    assert (
        loading.refresh_marts(lake) == release
        and list_data_files(lake.root) == compacted_files
    )


def test_target_file_size_determines_file_count(lake):
    total_bytes = sum(
        path.stat().st_size
        for path in list_data_files(Path(lake.raw_path, "ano_mes=202010"))
    )
    assert ("sor_survey", "202010", 40, 4, 4) in to_tuples(
        compaction.compact(lake, total_bytes // 3 + 1)
    )
    assert ("sor_survey", "202010", 40, 4, 2) in to_tuples(
        compaction.compact(lake, total_bytes // 2 + 1)
    )


def test_compaction_that_changes_a_value_is_not_committed(lake, monkeypatch):
    def write_corrupted(df, path):
        write_folder(df.replace("x7", "x8"), path)

    monkeypatch.setattr(compaction, "write_folder", write_corrupted)
    before = read_folder_contents(lake.root)
    with pytest.raises(compaction.CompactionError, match="ano_mes=202010"):
        compaction.compact(lake)
    assert read_folder_contents(lake.root) == before
