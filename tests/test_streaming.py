"""Test streaming jobs with incremental input, restarts and mid-batch failures."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    list_data_files,
    make_delivery_tables,
    run_duckdb_query,
    read_rows,
    to_tuples,
    update,
    write_folder,
    write_rows,
)
from wavemart.definitions import get_job_sql
from wavemart.health.questionnaire import PERIOD, PROFILE, QUESTIONS, REGION
from wavemart.health.tables import SCHEMAS
from wavemart.operators.conform import conform
from wavemart.operators.union import union_by_name
from wavemart.plans.lake import Lake
from wavemart.plans.survey import Survey
from wavemart.sources import layers
from wavemart.sources.waves import raw_rows
from wavemart.streaming import indicators, ingest, runner, updates

# Each entry is (job, source table, module, name of the final write function in a micro-batch).
STREAMS = {
    "wave_ingest": (ingest.stream_wave_ingest, "wave_lines", ingest, "_store"),
    "regional": (
        indicators.stream_regional_indicators,
        "survey_raw",
        indicators,
        "write_table",
    ),
    "windows": (
        indicators.stream_update_windows,
        "survey_updates",
        indicators,
        "write_table",
    ),
    "latest": (updates.stream_latest_updates, "survey_updates", updates, "_upsert"),
}


def feed(source_dir, table, target_dir):
    """Return a copy of the source without the table, and a function that writes a quarter of it."""
    other_tables = {
        name: None if name == table else read_rows(source_dir, name) for name in SCHEMAS
    }
    rows = read_rows(source_dir, table)
    random.Random(8).shuffle(rows)

    def write_part(part):
        path = Path(target_dir, f"{table}.parquet", f"{part}.parquet")
        # Spark ignores names that start with an underscore, so it never reads a partial file.
        write_rows(path.with_name("_arriving"), table, rows[part::4])
        return path.with_name("_arriving").rename(path)

    return write_folder(target_dir, **other_tables), write_part


@pytest.mark.parametrize("stream", STREAMS)
def test_result_is_unaffected_by_batching_restarts_and_crashes(
    spark, messy, tmp_path, out, monkeypatch, stream
):
    job, table, module, writer_name = STREAMS[stream]
    folder, write_part = feed(messy, table, tmp_path / "feed")
    write_part(0)
    write_part(1)
    job(spark, folder, out, files_per_batch=1)

    original_write = getattr(module, writer_name)

    def write_then_crash(*args):
        original_write(*args)
        raise RuntimeError("made-up crash before the batch is committed")

    write_part(2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(module, writer_name, write_then_crash)
        job(spark, folder, out)

    old_timestamp = 10**9
    os.utime(write_part(3), (old_timestamp, old_timestamp))
    expected = run_duckdb_query(messy, get_job_sql(job.__name__))
    assert_same_rows(job(spark, folder, out), expected)
    assert_same_rows(job(spark, folder, out), expected)
    assert all(spark.conf.get(key, None) is None for key in runner.STATE_STORE_SETTINGS)


def test_versions_are_recovered_after_crash_during_compaction(
    spark, messy, tmp_path, out, monkeypatch
):
    folder, write_part = feed(messy, "survey_updates", tmp_path / "feed")
    write_part(0)
    before = updates.stream_latest_updates(
        spark, folder, out, runs_per_level=2
    ).toArrow()

    def write_partial_then_crash(df, path):
        layers.write_folder(df.limit(1), path)
        raise RuntimeError("made-up crash in the middle of merging two runs")

    write_part(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(updates, "write_folder", write_partial_then_crash)
        updates.stream_latest_updates(spark, folder, out)
    assert_same_rows(updates.current_versions(Lake(spark, out)), before)
    recovered_df = updates.stream_latest_updates(spark, folder, out)
    assert_same_rows(
        recovered_df, run_duckdb_query(folder, get_job_sql("stream_latest_updates"))
    )


def test_streamed_records_match_batch_conformed_records(spark, messy, out):
    ingest.stream_wave_ingest(spark, messy, out)
    survey = Survey(spark, messy)
    raw_df = union_by_name(
        raw_rows(spark, wave, PERIOD, QUESTIONS)
        for wave in survey.waves()
        if wave.header
    )
    streamed_df = ingest.read_accepted_records(Lake(spark, out)).drop("file_id")
    assert_same_rows(streamed_df, conform(raw_df, PROFILE, survey.codebook()))
    assert Path(out, ingest.ACCEPTED, "ano_mes=202011").is_dir()


def test_stream_runs_with_processing_time_trigger(spark, messy, tmp_path, out):
    folder, write_part = feed(messy, "survey_raw", tmp_path / "feed")
    write_part(0)
    survey = Survey(spark, folder)
    lake = Lake(spark, out)
    raw_stream = runner.stream_table(survey, "survey_raw")
    query = indicators.start_regional_indicators(
        raw_stream, survey.codebook([REGION]), lake, "1 second"
    )
    try:
        query.processAllAvailable()
        for part in (1, 2, 3):
            write_part(part)
        query.processAllAvailable()
    finally:
        query.stop()
    first_offset_file = Path(
        out, "checkpoints", indicators.REGIONAL_TABLE, "offsets", "0"
    )
    assert "RocksDB" in first_offset_file.read_text()
    actual_df = spark.read.parquet(lake.path(indicators.REGIONAL_TABLE))
    assert_same_rows(
        actual_df, run_duckdb_query(messy, get_job_sql("stream_regional_indicators"))
    )


def test_batch_writes_only_its_rows_and_full_levels_are_compacted(spark, tmp_path, out):
    def ingest_batch(batch, size):
        files_before = list_data_files(out)
        rows = [update(10_000 * batch + i, i, day=1 + batch) for i in range(size)]
        write_rows(
            tmp_path / "survey_updates.parquet" / f"{batch}.parquet",
            "survey_updates",
            rows,
        )
        updates.stream_latest_updates(
            spark, str(tmp_path), out, runs_per_level=3 + batch
        )
        return sum(
            pq.read_metadata(path).num_rows
            for path in list_data_files(out) - files_before
        )

    rows_written = [
        ingest_batch(batch, size) for batch, size in enumerate([5_000, *[200] * 6])
    ]
    assert rows_written == [5_000, 200, 5_400, 200, 200, 600, 200]
    current_df = updates.current_versions(Lake(spark, out))
    latest_batch_df = current_df.selectExpr("versions", "update_id DIV 10000 AS batch")
    assert sorted(to_tuples(latest_batch_df)) == [(1, 0)] * 4_800 + [(7, 6)] * 200


@pytest.mark.parametrize("stops", [False, True])
def test_lines_arriving_before_header_are_ingested_exactly_once_after_it_arrives(
    spark, tmp_path, out, monkeypatch, stops
):
    def make_tables(header):
        return make_delivery_tables(
            ("202010", "A002", "30"), ("202011", header, "1,40", "2,x", "2,50")
        )

    folder = write_folder(tmp_path / "feed", **make_tables(None))
    if stops:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(ingest, "_store", None)
            ingest.stream_wave_ingest(spark, folder, out)
    else:
        assert to_tuples(ingest.stream_wave_ingest(spark, folder, out)) == [
            (1, "202010", 1, 0, 1, 0)
        ]
    wave_files = make_tables("B0011,A002")["wave_files"]
    write_rows(Path(folder, "wave_files.parquet"), "wave_files", wave_files)
    for _ in range(2):
        assert sorted(to_tuples(ingest.stream_wave_ingest(spark, folder, out))) == [
            (1, "202010", 1, 0, 1, 0),
            (2, "202011", 3, 1, 2, 1),
        ]
