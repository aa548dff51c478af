"""Helpers for reading tables as streams and aggregating them with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wavemart.health.tables import SCHEMAS
from wavemart.plans.survey import Survey
from wavemart.session import default_settings
from wavemart.sources import files
from wavemart.sources.layers import read_table, write_folder

FILES_PER_BATCH = 10_000

# State has one entry per record, so use RocksDB to keep it on disk instead of the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_table(
    survey: Survey, table_name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a table's files as a stream with its declared schema, regardless of file age."""
    path = survey.path(table_name)
    if not files.exists(survey.spark, path):
        raise FileNotFoundError(path)
    if not files.is_folder(survey.spark, path):
        # The file source accepts a directory or a glob pattern, but not a single file path.
        path = files.join(survey.data_dir, f"{{{table_name}.parquet}}")
    reader = survey.spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(path)


def start(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query with a trigger interval such as ``"1 minute"``, or ``availableNow`` if unset."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with default_settings(stream_df.sparkSession, STATE_STORE_SETTINGS):
        return writer.start(checkpointLocation=checkpoint_path)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in its first batch, no matter how late duplicates arrive.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial
    aggregation combines them before the shuffle. The timestamp is fixed per batch, even across
    retries, so a row is new if its first-seen and last-seen timestamps are equal.
    """
    return (
        stream_df.selectExpr("*", "current_timestamp() AS _seen")
        .groupBy(*stream_df.columns)
        .agg(F.expr("min(_seen) AS _first_seen"), F.expr("max(_seen) AS _last_seen"))
        .filter("_first_seen = _last_seen")
        .drop("_first_seen", "_last_seen")
    )


def update_running_totals(
    counts_df: DataFrame, keys: Sequence[str], totals_path: str, batch_id: int
) -> DataFrame:
    """Add a batch's counts to the stored running totals and return the updated totals.

    Writes alternate between two directories, so the previous totals are still available if a
    batch is retried.
    """
    spark = counts_df.sparkSession
    schema = counts_df.schema
    current_path, previous_path = (
        files.join(totals_path, str(n % 2)) for n in (batch_id, batch_id - 1)
    )
    if batch_id > 0:
        sum_exprs = (
            F.expr(f"sum({name}) AS {name}")
            for name in counts_df.columns
            if name not in keys
        )
        counts_df = (
            counts_df.unionByName(read_table(spark, previous_path, schema))
            .groupBy(*keys)
            .agg(*sum_exprs)
        )
    write_folder(counts_df, current_path)
    return read_table(spark, current_path, schema)
