"""Small-file compaction for monthly partitions, so that scans open fewer files.

Each CSV input split is written as its own Parquet file. Parquet is much smaller than CSV, and the
conformed layer is smaller still, so a large month ends up as many small files.
"""

import logging
import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wavemart.health.questionnaire import PERIOD
from wavemart.operators.bounded import create_local_table
from wavemart.operators.digests import compute_content_digests
from wavemart.plans.lake import Lake, month_folder
from wavemart.plans.loading import IncompleteMonthError, build_lake_from_survey
from wavemart.plans.published import CONFORMED_TABLE, RAW_TABLE
from wavemart.plans.survey import Survey
from wavemart.session import run_concurrently
from wavemart.sources import files
from wavemart.sources.layers import read_table, write_folder

logger = logging.getLogger(__name__)

FILE_BYTES = 128 * 1024 * 1024


class CompactionError(RuntimeError):
    """A partition's compacted rows do not match the originals. The original files are kept."""


def compact_layers(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write both layers, compact each monthly partition, and return its row and file counts."""
    return compact(build_lake_from_survey(Survey(spark, data_dir), out), file_bytes)


def compact(lake: Lake, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Compact each raw or conformed partition that would fit in half as many ``file_bytes`` files.

    Returns the row count and the file counts before and after, by ``tabela`` and month. No shuffle
    is needed. The new files replace the old ones only after their content digests match. Each
    partition keeps its receipt, so downstream stages treat it as unchanged and the current release
    remains valid.
    """
    if file_bytes < 1:
        raise ValueError("A file must be allowed at least one byte")
    tasks = [
        partial(_compact_month, lake, table, layer, period, file_bytes)
        for table, layer in (
            (RAW_TABLE, lake.raw_path),
            (CONFORMED_TABLE, lake.conformed_path),
        )
        for period in lake.months(layer)
    ]
    schema = f"tabela string, {PERIOD} string, linhas bigint, files_before int, files_after int"
    return create_local_table(lake.spark, run_concurrently(lake.spark, tasks), schema)


def _compact_month(
    lake: Lake, table: str, layer: str, period: str, file_bytes: int
) -> tuple:
    spark = lake.spark
    partition_dir = month_folder(layer, period)
    receipt = lake.receipt(layer, period)
    if receipt is None:
        raise IncompleteMonthError(f"{period} of {table} is not fully stored")
    files_before, total_bytes = files.get_file_count_and_size(spark, partition_dir)
    target_files = max(1, math.ceil(total_bytes / file_bytes))
    if not files_before:
        return table, period, 0, 0, 0
    # Infer the schema from the files so that undeclared columns are not dropped.
    df = spark.read.parquet(partition_dir, mergeSchema=True)
    if files_before < 2 * target_files:
        return table, period, df.count(), files_before, files_before
    with lake.change() as change:
        staging_dir = change.replace(partition_dir)
        write_folder(df.coalesce(target_files), staging_dir)
        staged_digest = compute_content_digests(
            read_table(spark, staging_dir, df.schema)
        ).first()
        if staged_digest != compute_content_digests(df).first():
            raise CompactionError(
                f"Merging the files of {partition_dir} changed its rows"
            )
        files.write_receipt(spark, staging_dir, receipt)
    files_after, _ = files.get_file_count_and_size(spark, partition_dir)
    logger.info(
        "%s of %s: %d files became %d", period, table, files_before, files_after
    )
    return table, period, staged_digest.rows, files_before, files_after
