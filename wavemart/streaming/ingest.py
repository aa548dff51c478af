"""Streaming ingestion that parses and conforms incoming CSV lines."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wavemart.functions.codes import is_true
from wavemart.functions.sql import is_in
from wavemart.health.indicators import SYMPTOMATIC
from wavemart.health.questionnaire import PERIOD
from wavemart.operators.codebook import Codebook
from wavemart.operators.conform import (
    Profile,
    finalize_conformed,
    filter_valid,
    cast_variables,
)
from wavemart.operators.measures import Total, aggregate_measures
from wavemart.operators.union import union_by_name
from wavemart.plans.lake import Lake
from wavemart.plans.survey import Survey
from wavemart.sources import files
from wavemart.sources.layers import (
    partition_folder,
    read_layer,
    read_table,
    stored_partitions,
    write_layer,
)
from wavemart.sources.waves import LandedWave, parse_lines
from wavemart.streaming.runner import FILES_PER_BATCH, start, stream_table

ACCEPTED = "accepted"
REJECTIONS = "rejections"
PARKED = "parked"
REJECTIONS_SCHEMA = f"file_id bigint, {PERIOD} string, rejected bigint"

_FILE_KEYS = ["file_id", PERIOD]


def stream_wave_ingest(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest the lines added since the last run and return cumulative counts per file."""
    survey = Survey(spark, data_dir)
    lake = Lake(spark, out, survey.profile)
    lines_df = stream_table(survey, "wave_lines", files_per_batch)
    start_wave_ingest(
        lines_df, survey.waves, survey.codebook(), lake
    ).awaitTermination()
    return get_ingest_counts(lake)


def start_wave_ingest(
    lines_df: DataFrame,
    list_waves: Callable[[], Sequence[LandedWave]],
    codebook: Codebook,
    lake: Lake,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends accepted records, partitioned by month, and counts rejections.

    The file list is refreshed for every batch. Lines whose file has no header yet are staged in
    the parked table and ingested once the header arrives. In both cases, output is partitioned by
    file and batch ID, so a retry overwrites the same partition and writes are idempotent.
    """
    spark, parked_path = lake.spark, lake.path(PARKED)
    for table in (ACCEPTED, REJECTIONS, PARKED):
        files.make_folder(spark, lake.path(table))

    def ingest_parked_lines() -> list[LandedWave]:
        ready_waves = [wave for wave in list_waves() if wave.header is not None]
        parked_file_ids = set(stored_partitions(spark, parked_path, "file_id"))
        for wave in (
            wave for wave in ready_waves if str(wave.file_id) in parked_file_ids
        ):
            partition_path = partition_folder(parked_path, "file_id", str(wave.file_id))
            commit_marker = {
                "batches": stored_partitions(spark, partition_path, "batch_id")
            }
            if files.read_receipt(spark, partition_path) != commit_marker:
                parked_df = read_table(
                    spark, partition_path, "line string, batch_id bigint"
                )
                _store(
                    parked_df.withColumn("file_id", F.lit(wave.file_id)),
                    [wave],
                    codebook,
                    lake,
                )
                files.write_receipt(spark, partition_path, commit_marker)
        return ready_waves

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ready_waves = ingest_parked_lines()
        batch_lines_df = batch_df.selectExpr(
            "file_id", "line", f"{batch_id}L AS batch_id"
        )
        pending_df = batch_lines_df.filter(
            f"NOT {is_in('file_id', [wave.file_id for wave in ready_waves])}"
        )
        write_layer(pending_df, parked_path, "file_id", "batch_id")
        _store(batch_lines_df, ready_waves, codebook, lake)

    ingest_parked_lines()
    return start(
        lines_df, lake.path("checkpoints", "wave_ingest"), process_batch, every
    )


def _store(
    lines_df: DataFrame, waves: Sequence[LandedWave], codebook: Codebook, lake: Lake
) -> None:
    partition_cols = ["file_id", "batch_id"]
    profile = _profile(lake)
    parsed_df = parse_lines(
        lines_df, waves, PERIOD, profile.raw_columns, keep=["batch_id"]
    )
    typed_df = cast_variables(parsed_df, profile, partition_cols).persist()
    try:
        accepted_df = finalize_conformed(
            filter_valid(typed_df, profile), profile, codebook, partition_cols
        )
        write_layer(accepted_df, lake.path(ACCEPTED), PERIOD, *partition_cols)
        invalid_df = typed_df.filter(f"NOT {is_true(profile.valid)}")
        rejection_counts_df = aggregate_measures(
            invalid_df, [PERIOD, *partition_cols], [Total("rejected", "count(*)")]
        )
        write_layer(rejection_counts_df, lake.path(REJECTIONS), *partition_cols)
    finally:
        typed_df.unpersist()


def _profile(lake: Lake) -> Profile:
    """Return the profile without extra questions, which need the raw layer that streaming skips."""
    return replace(lake.profile, extras=())


def read_accepted_records(lake: Lake) -> DataFrame:
    """Read the conformed records written so far, including their source file ID."""
    schema = _profile(lake).schema.add("file_id", "long")
    return read_layer(lake.spark, lake.path(ACCEPTED), schema, PERIOD)


def get_ingest_counts(lake: Lake) -> DataFrame:
    """Count raw, rejected, accepted and accepted symptomatic records per file and period."""
    dfs = [
        read_table(lake.spark, lake.path(REJECTIONS), REJECTIONS_SCHEMA),
        read_accepted_records(lake).selectExpr(
            *_FILE_KEYS, "1 AS accepted", f"{SYMPTOMATIC.condition} AS ill"
        ),
    ]
    return (
        union_by_name(dfs)
        .groupBy(*_FILE_KEYS)
        .agg(
            F.expr("coalesce(sum(rejected), 0) + count(accepted) AS raw_rows"),
            F.expr("coalesce(sum(rejected), 0) AS rejected"),
            F.expr("count(accepted) AS accepted"),
            F.expr(f"count_if(ill) AS {SYMPTOMATIC.count.name}"),
        )
    )
