"""Test that rerunning a job on changed data over its existing output matches a fresh run."""

import inspect
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    read_folder_contents,
    make_delivery_tables,
    make_record,
    update,
    write_folder,
)
from wavemart.jobs import all_jobs

# Skip streaming jobs, which only accumulate input, and single-mart jobs, which overwrite as
# build_marts does.
WRITE_JOBS = {
    name: job
    for name, job in all_jobs().items()
    if "out" in inspect.signature(job).parameters
    and not name.startswith(("stream_", "mart_"))
}

# Bookkeeping table, excluded from comparisons because its contents may depend on previous runs.
APPLIED_STATE_TABLE = "state_counts_applied"

HEADER = "UF,A002,B0011,C001,B005,B006"
SYMPTOMATIC_WORKER = {
    "upa": "1",
    "v1008": "1",
    "b0011": "1",
    "c001": "1",
    "c01012": "900",
}
TABLES_BEFORE = {
    "survey_raw": [
        make_record(1, "202008"),
        make_record(2, "202009", **SYMPTOMATIC_WORKER),
        make_record(3, "202010"),
        make_record(4, "202011", **SYMPTOMATIC_WORKER),
    ],
    "survey_updates": [update(1, 3, day=1, uf="12"), update(2, 2, day=2, op="delete")],
    **make_delivery_tables(
        ("202009", HEADER, "35,030,1,1,1,2"),
        ("202010", HEADER, "35,030,1,1,1,2", "29,040,2,2,2,1"),
    ),
}
# August is removed, September has no valid age, November is corrected and December is new. One
# file is now header-only, one has an extra row and one is new.
TABLES_AFTER = {
    "survey_raw": [
        make_record(2, "202009", a002="-01"),
        make_record(3, "202010"),
        make_record(4, "202011", **SYMPTOMATIC_WORKER | {"c001": "2"}),
        make_record(5, "202012", **SYMPTOMATIC_WORKER),
    ],
    "survey_updates": [update(1, 3, day=1, uf="12"), update(3, 6, day=3)],
    **make_delivery_tables(
        ("202009", HEADER),
        ("202010", HEADER, "35,030,1,1,1,2", "29,040,2,2,2,1", "43,050,1,2,1,1"),
        ("202011", f"{HEADER},G001", "35,060,2,1,3,2,x"),
    ),
}


def in_force(folder):
    """Yield (logical path, physical path) for files visible to readers, ignoring older releases."""
    for logical_path in map(Path, read_folder_contents(folder)):
        if "releases" not in logical_path.parts:
            yield logical_path, Path(folder, logical_path)
    for log_dir in Path(folder).rglob("releases/log"):
        for table in json.loads(max(log_dir.glob("[0-9]*.json")).read_text())[
            "tables"
        ].values():
            for subdir, file_names in table["sizes"].items():
                logical_path = (
                    log_dir.parent.relative_to(folder) / subdir.split("/", 2)[2]
                )
                yield from (
                    (logical_path / name, log_dir.parent / subdir / name)
                    for name in file_names
                )


def snapshot_outputs(folder):
    """Return the rows of each Parquet folder and the bytes of each CSV file, keyed by path."""
    snapshot = {}
    for logical_path, path in in_force(folder):
        if path.suffix == ".csv":
            snapshot[logical_path] = [path.read_bytes()]
        elif (
            path.suffix == ".parquet"
            and path.is_file()
            and logical_path.parts[0] != APPLIED_STATE_TABLE
        ):
            rows = pq.ParquetFile(path).read().to_pylist()
            snapshot.setdefault(logical_path.parent, []).extend(map(repr, rows))
    return {
        logical_path: sorted(rows) for logical_path, rows in snapshot.items() if rows
    }


@pytest.mark.parametrize("name", WRITE_JOBS)
def test_rerun_on_changed_data_matches_fresh_run(spark, tmp_path, name):
    job = WRITE_JOBS[name]
    data_dir = tmp_path / "data"
    job(
        spark, write_folder(data_dir, **TABLES_BEFORE), str(tmp_path / "reused")
    ).collect()
    rerun_result = job(
        spark, write_folder(data_dir, **TABLES_AFTER), str(tmp_path / "reused")
    ).toArrow()
    assert_same_rows(rerun_result, job(spark, str(data_dir), str(tmp_path / "fresh")))
    assert snapshot_outputs(tmp_path / "reused") == snapshot_outputs(tmp_path / "fresh")
    spark.catalog.setCurrentDatabase("default")
