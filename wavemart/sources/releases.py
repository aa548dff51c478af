"""Publish small tables and their CSV exports together as numbered releases.

    builds/<id>/tables/<name>/              a table as Parquet
    builds/<id>/exports/<name>/<name>.csv   the same rows as a sorted CSV
    log/<number>.json                       a release manifest: tables, files and row counts

Files referenced by a release are immutable. The current release is the latest log entry, so
publishing is an atomic commit of one small file. Readers always see a complete release, even if a
run fails, and in-progress reads of an earlier release can finish. Jobs that publish different
tables may run concurrently: on a conflict, a job retries on top of the newer release with the next
number.
"""

import hashlib
import logging
import threading
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wavemart.sources import files
from wavemart.sources.exports import validate_file_sizes, write_export
from wavemart.sources.layers import escape_name, read_table, write_folder

logger = logging.getLogger(__name__)

_BUILDS_FOLDER = "builds"

# Renames can overwrite on a local file system, so threads must claim release numbers one at a time.
_release_number_lock = threading.Lock()


class NoReleaseError(LookupError):
    """Raised when the requested release or table has not been published."""


class IncompleteReleaseError(RuntimeError):
    """Raised when a release cannot be published because some of its files are missing."""


@dataclass(frozen=True)
class ReleasedTable:
    """Metadata for a fully written table. ``source`` identifies its inputs, if known.

    ``folder`` and ``export`` are relative to the release root. ``sizes`` maps the table and export
    folders to the size in bytes of each of their files.
    """

    source: str | None
    rows: int
    schema: str
    folder: str
    export: str
    sizes: Mapping[str, Mapping[str, int]]

    def faults(self, spark: SparkSession, root: str) -> list[str]:
        return [
            error
            for folder, sizes in self.sizes.items()
            for error in validate_file_sizes(spark, files.join(root, folder), sizes)
        ]


@dataclass(frozen=True)
class Release:
    root: str
    number: int
    published_at: str
    tables: Mapping[str, ReleasedTable]

    def table(self, name: str) -> ReleasedTable:
        if name not in self.tables:
            raise NoReleaseError(
                f"Release {self.number} in {self.root} has no table {name}"
            )
        return self.tables[name]

    def table_path(self, name: str) -> str:
        return files.join(self.root, self.table(name).folder)

    def export_path(self, name: str) -> str:
        return files.join(self.root, self.table(name).export)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_table(spark, self.table_path(name), self.table(name).schema)

    def faults(self, spark: SparkSession) -> list[str]:
        """Validate the stored files against the manifest and return any mismatches."""
        return [
            error
            for table in self.tables.values()
            for error in table.faults(spark, self.root)
        ]


class Releases:
    """Manages the releases under a root folder.

    Publishing from multiple processes is safe only where renames never overwrite, as on HDFS.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._log = files.join(root, "log")

    def numbers(self) -> list[int]:
        stems = (
            name.removesuffix(".json")
            for name in files.list_names(self.spark, self._log)
        )
        return sorted(int(stem) for stem in stems if stem.isdecimal())

    def in_force(self) -> Release | None:
        numbers = self.numbers()
        return self.get(numbers[-1]) if numbers else None

    def get(self, number: int) -> Release:
        manifest = files.read_json(self.spark, self._entry(number))
        if manifest is None:
            raise NoReleaseError(f"{self.root} has no release {number}")
        tables = {
            name: ReleasedTable(**table) for name, table in manifest["tables"].items()
        }
        return Release(self.root, number, manifest["published_at"], tables)

    def draft(self, sources: Mapping[str, str | None], anew: bool = False) -> "Draft":
        """Start a draft release. ``sources`` maps each table name to a fingerprint of its inputs.

        Tables in the current release are reused if their fingerprint is unchanged. An interrupted
        draft with the same sources is resumed. If any fingerprint is ``None`` or ``anew`` is set,
        all tables are rebuilt.
        """
        if anew or None in sources.values():
            return Draft(
                self, files.join(_BUILDS_FOLDER, uuid.uuid4().hex[:24]), sources, {}
            )
        current = self.in_force()
        tables = current.tables.items() if current else ()
        reusable = {
            name: table for name, table in tables if table.source == sources.get(name)
        }
        sources_hash = hashlib.sha256(
            repr(sorted(sources.items())).encode()
        ).hexdigest()
        return Draft(
            self, files.join(_BUILDS_FOLDER, sources_hash[:24]), sources, reusable
        )

    def publish(
        self, tables: Mapping[str, ReleasedTable], keep_others: bool = False
    ) -> Release:
        """Publish the tables as the next release, or return the current one if nothing changed.

        Other tables from the previous release are carried over only if ``keep_others`` is set.
        """
        while True:
            current = self.in_force()
            target_tables = (
                {**current.tables, **tables} if current and keep_others else tables
            )
            if current and current.tables == target_tables:
                return current
            number = current.number + 1 if current else 1
            now = datetime.now(UTC).isoformat()
            release = Release(self.root, number, now, target_tables)
            if self._append(release):
                logger.info("Release %d is in force in %s", number, self.root)
                return release

    def restore(self, number: int) -> Release:
        """Republish an earlier release under a new number without copying any data."""
        release = self.get(number)
        errors = release.faults(self.spark)
        if errors:
            raise IncompleteReleaseError("; ".join(errors))
        return self.publish(release.tables)

    def unused_folders(self, keep: int) -> list[str]:
        """List build folders not referenced by the current release or the ``keep`` before it."""
        retained = map(self.get, self.numbers()[-keep - 1 :])
        used_ids = {
            table.folder.split("/")[1]
            for release in retained
            for table in release.tables.values()
        }
        builds_path = files.join(self.root, _BUILDS_FOLDER)
        unused_ids = set(files.list_names(self.spark, builds_path)) - used_ids
        return [files.join(builds_path, build_id) for build_id in sorted(unused_ids)]

    def _append(self, release: Release) -> bool:
        """Commit a release to the log. Return ``False`` if another job claimed its number first."""
        table_metadata = {name: asdict(table) for name, table in release.tables.items()}
        temp_path = files.join(self._log, f"_{uuid.uuid4().hex}")
        manifest_path = self._entry(release.number)
        manifest = {"published_at": release.published_at, "tables": table_metadata}
        files.write_json(self.spark, temp_path, manifest)
        try:
            with _release_number_lock:
                files.rename(self.spark, temp_path, manifest_path)
        except OSError:
            if not files.exists(self.spark, manifest_path):
                raise
            return False
        return True

    def _entry(self, number: int) -> str:
        return files.join(self._log, f"{number:08d}.json")


@dataclass(frozen=True)
class Draft:
    """An unpublished release. Its tables may be written concurrently and across multiple runs."""

    releases: Releases
    folder: str
    sources: Mapping[str, str | None]
    kept: Mapping[str, ReleasedTable]

    def has(self, name: str) -> bool:
        """Return whether this run or an earlier one fully wrote the table and its export."""
        return self._finished(name) is not None

    def write(self, name: str, table: DataFrame, order: Sequence[str]) -> None:
        """Write a table and export it sorted by ``order``, unless the draft already has it."""
        if self.has(name):
            return
        spark = self.releases.spark
        root = self.releases.root
        stem = escape_name(name)
        folders = [
            files.join(self.folder, subfolder, stem)
            for subfolder in ("tables", "exports")
        ]
        table_path, export_path = (files.join(root, folder) for folder in folders)
        write_folder(table, table_path)
        stored_df = read_table(spark, table_path, table.schema)
        released_table = ReleasedTable(
            self.sources[name],
            write_export(
                stored_df.coalesce(1).sortWithinPartitions(*order), export_path
            ),
            stored_df.schema.toDDL(),
            folders[0],
            files.join(folders[1], f"{stem}.csv"),
            {
                folder: files.file_sizes(spark, files.join(root, folder))
                for folder in folders
            },
        )
        files.write_receipt(spark, table_path, asdict(released_table))

    def publish(self) -> Release:
        """Publish the draft, carrying over any other tables from the current release."""
        tables = {name: self._finished(name) for name in self.sources}
        missing_tables = [name for name, table in tables.items() if table is None]
        if missing_tables:
            raise IncompleteReleaseError(f"The draft lacks {', '.join(missing_tables)}")
        return self.releases.publish(tables, keep_others=True)

    def _finished(self, name: str) -> ReleasedTable | None:
        spark = self.releases.spark
        root = self.releases.root
        stem = escape_name(name)
        if name in self.kept and not self.kept[name].faults(spark, root):
            return self.kept[name]
        receipt = files.read_receipt(
            spark, files.join(root, self.folder, "tables", stem)
        )
        table = receipt and ReleasedTable(**receipt)
        return table if table and not table.faults(spark, root) else None
