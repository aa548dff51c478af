"""Maintain the current version of each corrected record from out-of-order updates.

The versions table is merge-on-read. Each batch is written as a separate run, so write cost depends
on batch size rather than table size. Runs use LSM-style tiered compaction: when a level is full,
its runs are merged into a single run at the next level. Each update is therefore rewritten once
per level, and a reader opens fewer than ``RUNS_PER_LEVEL`` directories per level.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wavemart.functions.codes import is_true
from wavemart.health.indicators import SYMPTOMATIC
from wavemart.health.questionnaire import PERIOD, RECORD_KEY
from wavemart.health.tables import IS_DELETE, UPDATE_ORDER
from wavemart.operators.bounded import create_local_table
from wavemart.operators.conform import cast_variables, add_missing_variables
from wavemart.operators.versions import get_latest_by_key
from wavemart.plans.lake import Lake
from wavemart.plans.survey import Survey
from wavemart.sources import files
from wavemart.sources.layers import write_folder
from wavemart.streaming.runner import FILES_PER_BATCH, start, stream_table

CURRENT_TABLE = "current_versions"
VERSION_SCHEMA = (
    f"{RECORD_KEY} bigint, update_id bigint, revised_at timestamp, {PERIOD} string, deleted boolean, "
    "idade int, sintomatico boolean"
)
RUNS_PER_LEVEL = 8


def stream_latest_updates(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    runs_per_level: int = RUNS_PER_LEVEL,
) -> DataFrame:
    """Ingest new updates since the last checkpoint and return each record's current version."""
    survey = Survey(spark, data_dir)
    lake = Lake(spark, out, survey.profile)
    updates_df = stream_table(survey, "survey_updates", files_per_batch)
    start_version_upserts(
        updates_df, lake, runs_per_level=runs_per_level
    ).awaitTermination()
    return current_versions(lake)


def start_version_upserts(
    updates_df: DataFrame,
    lake: Lake,
    every: str | None = None,
    runs_per_level: int = RUNS_PER_LEVEL,
) -> StreamingQuery:
    """Start a query that upserts each batch into the versions table, keeping deletes as tombstones.

    The result is unaffected by arrival order or duplicate updates. An existing table keeps the
    ``runs_per_level`` it was created with.
    """
    if runs_per_level < 2:
        raise ValueError("A level must hold at least two runs")
    aligned_df = add_missing_variables(updates_df, lake.profile)
    versions_df = cast_variables(
        aligned_df, lake.profile, [RECORD_KEY, "op", *UPDATE_ORDER]
    ).selectExpr(
        RECORD_KEY,
        "update_id",
        "revised_at",
        PERIOD,
        f"{IS_DELETE} AS deleted",
        f"IF({IS_DELETE}, NULL, idade) AS idade",
        f"IF({IS_DELETE}, NULL, {is_true(SYMPTOMATIC.condition)}) AS sintomatico",
    )
    upsert_batch = partial(_upsert, lake.path(CURRENT_TABLE), runs_per_level)
    return start(
        versions_df, lake.path("checkpoints", CURRENT_TABLE), upsert_batch, every
    )


def current_versions(lake: Lake) -> DataFrame:
    """Return the latest update and the number of distinct updates for each record."""
    spark = lake.spark
    table = lake.path(CURRENT_TABLE)
    history_df = _read_runs(
        spark, table, _get_active_runs(**_read_progress(spark, table, RUNS_PER_LEVEL))
    )
    return get_latest_by_key(
        history_df.distinct(), RECORD_KEY, UPDATE_ORDER, "count(*) AS versions"
    )


def _upsert(table: str, runs_per_level: int, batch: DataFrame, batch_id: int) -> None:
    """Write a batch to an inactive run and then commit it, so it is safe to retry at any point."""
    spark = batch.sparkSession
    progress = _read_progress(spark, table, runs_per_level)
    if progress["batches"] == batch_id + 1:
        return
    if progress["batches"] != batch_id:
        raise RuntimeError(
            f"{table} and the stream's checkpoint are from different runs"
        )
    next_progress = progress | {"batches": batch_id + 1}
    (new_run,) = _get_active_runs(**next_progress) - _get_active_runs(**progress)
    to_compact_df = _read_runs(
        spark, table, _get_active_runs(**progress) - _get_active_runs(**next_progress)
    )
    write_folder(
        batch.unionByName(to_compact_df).distinct(), files.join(table, new_run)
    )
    files.write_receipt(
        spark, files.join(table, f"progress-{batch_id % 2}"), next_progress
    )


def _read_progress(spark: SparkSession, table: str, runs_per_level: int) -> dict:
    """Read the table's committed batch count and runs-per-level setting.

    Writes alternate between two commit markers, so one is always intact.
    """
    commit_markers = [
        files.read_receipt(spark, files.join(table, f"progress-{n}")) for n in (0, 1)
    ]
    initial_progress = {"batches": 0, "per_level": runs_per_level}
    return max(
        filter(None, commit_markers),
        key=lambda marker: marker["batches"],
        default=initial_progress,
    )


def _get_active_runs(batches: int, per_level: int) -> set[str]:
    """Return the names of the active runs after the given number of batches.

    The run count at each level is the corresponding digit of ``batches`` in base ``per_level``.
    """
    runs, level = set(), 0
    while batches:
        batches, run_count = divmod(batches, per_level)
        runs.update(f"level-{level}-run-{run}" for run in range(run_count))
        level += 1
    return runs


def _read_runs(spark: SparkSession, table: str, runs: Iterable[str]) -> DataFrame:
    run_paths = [files.join(table, run) for run in sorted(runs)]
    if not run_paths:
        return create_local_table(spark, [], VERSION_SCHEMA)
    return spark.read.schema(VERSION_SCHEMA).parquet(*run_paths)
