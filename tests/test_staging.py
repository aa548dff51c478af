"""Test staged writes that fail during evaluation and commits interrupted at each rename."""

from itertools import count
from pathlib import Path

import pytest

from tests.support import Stop, read_folder_contents, stopping, to_tuples
from wavemart.sources import files, layers, staging
from wavemart.sources.exports import export_in_order

WRITERS = {
    "table": lambda df, path: layers.write_table(df, path, "month"),
    "layer": lambda df, path: layers.write_layer(df, path, "month"),
    "partition": lambda df, path: layers.write_partition(df, path, "month", "0"),
    "export": export_in_order,
}
OLD_FILES = {
    "a/file": b"old",
    "layer/b/file": b"old",
    "gone/file": b"old",
    "other/file": b"old",
}
NEW_FILES = {
    "a/file": b"new",
    "layer/b/file": b"new",
    "layer/c/file": b"new",
    "other/file": b"old",
}


def write_file(path, content):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes(content)


def apply_staged_change(spark, root):
    with staging.Change(spark, str(root)) as change:
        for folder in ("a", "layer/b", "layer/c"):
            write_file(f"{change.replace(f'{root}/{folder}')}/file", b"new")
        change.withdraw(f"{root}/gone")


@pytest.fixture
def root(tmp_path):
    for name, content in OLD_FILES.items():
        write_file(tmp_path / name, content)
    return tmp_path


@pytest.mark.parametrize("kind", WRITERS)
def test_failed_write_keeps_existing_files_and_leaves_no_partial_output(
    spark, tmp_path, out, kind
):
    WRITERS[kind](spark.range(4).selectExpr("id", "id % 2 AS month"), out)
    files_before = {path for path in tmp_path.rglob("*") if path.is_file()}
    failing_expr = "IF(id < 3, id, raise_error('made-up')) AS id"
    with pytest.raises(Exception, match="made-up"):
        WRITERS[kind](spark.range(4).selectExpr(failing_expr, "0 AS month"), out)
    assert {path for path in tmp_path.rglob("*") if path.is_file()} == files_before


def test_layer_rewritten_from_itself_overwrites_only_affected_partitions(spark, out):
    df = spark.range(4).selectExpr("id", "id % 2 AS month", "id DIV 2 AS part")
    layers.write_layer(df, out, "month", "part")
    updated_df = (
        spark.read.parquet(out)
        .filter("id = 3")
        .selectExpr("30L AS id", "month", "part")
    )
    layers.write_layer(updated_df, out, "month", "part")
    assert sorted(to_tuples(spark.read.parquet(out))) == [
        (0, 0, 0),
        (1, 1, 0),
        (2, 0, 1),
        (30, 1, 1),
    ]


@pytest.mark.parametrize("for_good", [False, True], ids=["one error", "death"])
def test_commit_interrupted_at_any_rename_is_rolled_back(spark, root, for_good):
    for calls in count():
        try:
            with stopping(files, "rename", calls, for_good):
                apply_staged_change(spark, root)
            break
        except Stop:
            if read_folder_contents(root) != OLD_FILES:
                assert for_good
                with pytest.raises(staging.IncompleteCommitError):
                    staging.wait_for_pending_commits(
                        spark, str(root), patience_seconds=0
                    )
        staging.roll_back_incomplete_commits(spark, str(root))
        staging.wait_for_pending_commits(spark, str(root), patience_seconds=0)
        assert read_folder_contents(root) == OLD_FILES
    assert calls == 8 and read_folder_contents(root) == NEW_FILES


def test_interrupted_rollback_can_be_retried(spark, root):
    with pytest.raises(Stop), stopping(files, "rename", 7, for_good=True):
        apply_staged_change(spark, root)
    for _ in range(6):
        with pytest.raises(Stop), stopping(files, "rename", 1):
            staging.roll_back_incomplete_commits(spark, str(root))
    staging.roll_back_incomplete_commits(spark, str(root))
    assert read_folder_contents(root) == OLD_FILES


def test_replaced_and_removed_folders_are_backed_up(spark, root):
    apply_staged_change(spark, root)
    ((replaced_backup, removed_backup),) = staging.list_backups_by_change(
        spark, str(root), [f"{root}/a", f"{root}/gone"]
    )
    assert (
        read_folder_contents(replaced_backup)
        == read_folder_contents(removed_backup)
        == {"file": b"old"}
    )
    apply_staged_change(spark, root)
    stale_paths = staging.find_stale_paths(spark, str(root), keep=1)
    assert (
        len(stale_paths) == 2
        and replaced_backup in stale_paths
        and removed_backup not in stale_paths
    )


def test_writer_does_not_roll_back_commit_of_sibling_folder(spark, root):
    with pytest.raises(Stop), stopping(files, "rename", 2, for_good=True):
        apply_staged_change(spark, root)
    for folder, is_rolled_back in (("other", False), ("a", True)):
        with staging.Change.beside(spark, f"{root}/{folder}"):
            assert (read_folder_contents(root) == OLD_FILES) == is_rolled_back


def test_change_rejects_path_outside_its_root(spark, root):
    with pytest.raises(ValueError, match="does not lie under"):
        staging.Change(spark, f"{root}/layer").replace(f"{root}/layered")
