"""Lake maintenance: check the integrity of published files and find unused folders.

These functions are read-only and access only file names, sizes and small JSON files.
"""

from pyspark.sql import SparkSession

from wavemart.plans.publishing import PUBLISHED_FOLDER
from wavemart.plans.survey import RELEASES
from wavemart.sources import files
from wavemart.sources.exports import validate_export
from wavemart.sources.releases import Releases
from wavemart.sources.staging import find_stale_paths


def validate_published_files(spark: SparkSession, root: str) -> list[str]:
    """Check the current release and exports against their manifests and return any mismatches."""
    export_folders = _list_visible_folders(spark, files.join(root, "reports"))
    for table_folder in _list_visible_folders(spark, files.join(root, "previews")):
        export_folders += _list_visible_folders(spark, table_folder)
    if files.exists(spark, files.join(root, PUBLISHED_FOLDER)):
        export_folders.append(files.join(root, PUBLISHED_FOLDER))
    release = Releases(spark, files.join(root, RELEASES)).in_force()
    errors = [
        error for folder in export_folders for error in validate_export(spark, folder)
    ]
    return release.faults(spark) + errors if release else errors


def unused_folders(spark: SparkSession, root: str, keep: int = 1) -> list[str]:
    """List the folders that are safe to delete while no job is writing. Nothing is deleted.

    The current version and ``keep`` previous versions of each folder and of the marts are retained
    to allow rollback. Retention cannot be based on folder age: the current release may have been
    restored, so its files could be the oldest.
    """
    if keep < 0:
        raise ValueError("The number of earlier versions to keep cannot be negative")
    unused_builds = Releases(spark, files.join(root, RELEASES)).unused_folders(keep)
    return sorted(unused_builds + find_stale_paths(spark, root, keep))


def _list_visible_folders(spark: SparkSession, folder: str) -> list[str]:
    names = files.list_names(spark, folder)
    return [
        files.join(folder, name) for name in names if not name.startswith(("_", "."))
    ]
