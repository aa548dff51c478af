"""Replace folders through staged commits, so a failure at any point preserves the previous data.

New data is written to a staging folder and renamed into place only once all of it is complete:

    _staged/<change>/      the new folders while they are being written
    _swapping/<change>     the journal of folders being renamed, present only during the commit
    _replaced/<change>/    backups of the folders that a committed change replaced

A failed change is rolled back immediately. If the process crashes between renames, the journal
remains and the next writer rolls the change back first. Backups are never deleted here, because
rollbacks read from them; :func:`find_stale_paths` lists those that are safe to delete.
"""

import logging
import threading
import time
import uuid
from collections import Counter
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from wavemart.sources import files

logger = logging.getLogger(__name__)

STAGED = "_staged"
SWAPPING = "_swapping"
REPLACED = "_replaced"

_JOURNAL_FILE = "_change.json"
_POLL_SECONDS = 0.1

# Threads stage concurrently but commit serially, so an active commit never looks abandoned.
_rename_lock = threading.RLock()


class IncompleteCommitError(RuntimeError):
    """Raised when a commit is still in progress, or its writer crashed partway through."""


class Change:
    """Context manager that replaces folders under ``root`` in one commit on a successful exit.

    Only one process may write under a root at a time. If ``within`` scopes the change to one
    subfolder, the restriction applies only to that subfolder.
    """

    def __init__(self, spark: SparkSession, root: str, within: str | None = None):
        self.spark = spark
        self.root = files.join(root)
        self.within = within
        self.name = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"
        self._folder = files.join(self.root, STAGED, self.name)
        self._names = []

    @classmethod
    def beside(cls, spark: SparkSession, path: str) -> "Change":
        """Create a change scoped to ``path`` and its subfolders, staged in its parent folder."""
        return cls(spark, files.parent(path), files.basename(path))

    def __enter__(self) -> "Change":
        roll_back_incomplete_commits(self.spark, self.root, self.within)
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None and self._names:
                self._swap()
        finally:
            files.remove_working_folder(self.spark, self._folder)

    def staged(self, path: str) -> str:
        """Return the staging path for ``path``. Call ``replace`` to include it in the commit."""
        return files.join(self._folder, _relative_path(self.root, path))

    def replace(self, path: str) -> str:
        """Register a folder for replacement and return its staging path.

        If nothing is staged there, the commit removes the folder.
        """
        self._names.append(_relative_path(self.root, path))
        return self.staged(path)

    def withdraw(self, path: str) -> None:
        """Remove a folder on commit, if it exists."""
        self.replace(path)

    def workspace(self) -> str:
        """Return a new scratch path that is cleaned up when the change ends."""
        return files.join(self._folder, f"work-{uuid.uuid4().hex}")

    def _swap(self) -> None:
        spark, root = self.spark, self.root
        journal_path = files.join(root, SWAPPING, self.name)
        backup_dir = files.join(root, REPLACED, self.name)
        journal = {
            name: files.exists(spark, files.join(root, name)) for name in self._names
        }
        renames = []
        replaces_existing = any(journal.values())
        for name, existed in journal.items():
            if existed:
                renames.append((files.join(root, name), files.join(backup_dir, name)))
            if files.exists(spark, files.join(self._folder, name)):
                renames.append((files.join(self._folder, name), files.join(root, name)))
        # A single new folder is committed with one rename, so it needs no journal.
        if replaces_existing or len(renames) > 1:
            staged_journal_path = files.join(self._folder, _JOURNAL_FILE)
            files.write_json(spark, staged_journal_path, journal)
            final_journal_path = (
                files.join(backup_dir, _JOURNAL_FILE)
                if replaces_existing
                else staged_journal_path
            )
            renames = [
                (staged_journal_path, journal_path),
                *renames,
                (journal_path, final_journal_path),
            ]
        with _rename_lock:
            try:
                for rename in renames:
                    files.rename(spark, *rename)
            except BaseException:
                roll_back_incomplete_commits(spark, root, self.within)
                raise


def roll_back_incomplete_commits(
    spark: SparkSession, root: str, within: str | None = None
) -> None:
    """Restore the folders replaced by incomplete commits. Safe to retry if interrupted."""
    with _rename_lock:
        for change_id in files.list_names(spark, files.join(root, SWAPPING)):
            journal_path = files.join(root, SWAPPING, change_id)
            journal = files.read_json(spark, journal_path) or {}
            if within and within not in {name.partition("/")[0] for name in journal}:
                continue
            for name, existed in journal.items():
                path, backup_path = files.join(root, name), files.join(
                    root, REPLACED, change_id, name
                )
                if existed and not files.exists(spark, backup_path):
                    continue
                if files.exists(spark, path):
                    files.rename(spark, path, files.join(root, STAGED, change_id, name))
                if existed:
                    files.rename(spark, backup_path, path)
            files.rename(
                spark, journal_path, files.join(root, STAGED, change_id, _JOURNAL_FILE)
            )
            logger.warning("Undid the unfinished change %s in %s", change_id, root)


def wait_for_pending_commits(
    spark: SparkSession, root: str, patience_seconds: float = 10
) -> None:
    """Wait for pending commits so readers don't miss a folder between renames. Raise on timeout."""
    deadline = time.monotonic() + patience_seconds
    while files.list_names(spark, files.join(root, SWAPPING)):
        if time.monotonic() >= deadline:
            raise IncompleteCommitError(
                f"{root} is being changed. If its writer has died, any job that writes there "
                "puts it right"
            )
        time.sleep(_POLL_SECONDS)


def find_stale_paths(spark: SparkSession, root: str, keep: int) -> list[str]:
    """List orphaned staging folders and all but the latest ``keep`` backups of each path."""
    wait_for_pending_commits(spark, root)
    staging_dir = files.join(root, STAGED)
    backup_counts = Counter()
    stale_paths = [
        files.join(staging_dir, change_id)
        for change_id in files.list_names(spark, staging_dir)
    ]
    for change_id in reversed(files.list_names(spark, files.join(root, REPLACED))):
        backup_dir = files.join(root, REPLACED, change_id)
        for name in files.read_json(spark, files.join(backup_dir, _JOURNAL_FILE)) or ():
            if files.exists(spark, files.join(backup_dir, name)):
                backup_counts[name] += 1
                if backup_counts[name] > keep:
                    stale_paths.append(files.join(backup_dir, name))
    return stale_paths


def list_backups_by_change(
    spark: SparkSession, root: str, paths: Sequence[str]
) -> list[list[str]]:
    """Return the backup locations of ``paths`` for each retained change, latest first."""
    return [
        [
            files.join(root, REPLACED, change_id, _relative_path(root, path))
            for path in paths
        ]
        for change_id in reversed(files.list_names(spark, files.join(root, REPLACED)))
    ]


def _relative_path(root: str, path: str) -> str:
    prefix = f"{files.join(root)}/"
    path = files.join(path)
    if not path.startswith(prefix) and prefix != "./":
        raise ValueError(f"{path} does not lie under {root}")
    return path.removeprefix(prefix)
