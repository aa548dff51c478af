"""Read and write Snappy Parquet tables, either unpartitioned or partitioned by period.

Writes are idempotent, and a failed write leaves the previous data readable.
"""

import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wavemart.functions.sql import literal
from wavemart.session import CODEGEN_SETTINGS, default_settings
from wavemart.sources import files
from wavemart.sources.staging import Change

# Concurrent writers let a task keep one file open per month, for a few months. Otherwise it would
# first sort all its rows by month and spill to disk.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

# Spark's partition folder naming: the escaped characters, and the name for empty or null values.
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_table(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite an entire table."""
    with Change.beside(rows.sparkSession, path) as change:
        write_folder(rows, change.replace(path), *partition_by)


def write_layer(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``rows``, in one all-or-nothing commit."""
    spark = rows.sparkSession
    with Change.beside(spark, path) as change:
        write_folder(rows, change.staged(path), *partition_by)
        partition_paths = [path]
        for column in partition_by:
            partition_paths = [
                partition_folder(folder, column, value)
                for folder in partition_paths
                for value in stored_partitions(spark, change.staged(folder), column)
            ]
        for folder in partition_paths:
            change.replace(folder)
    files.make_folder(spark, path)


def write_partition(rows: DataFrame, path: str, column: str, value: str) -> None:
    """Overwrite a single partition, even if ``rows`` is empty."""
    with Change.beside(rows.sparkSession, path) as change:
        write_folder(
            rows.drop(column), change.replace(partition_folder(path, column, value))
        )


def write_folder(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write Parquet directly to a folder that has no readers: a new, staging or scratch folder."""
    writer = rows.write.options(partitionOverwriteMode="static", compression="snappy")
    with default_settings(
        rows.sparkSession, CODEGEN_SETTINGS | _CONCURRENT_WRITER_SETTINGS
    ):
        writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table with an explicit schema, avoiding schema inference from the file footers."""
    return spark.read.schema(schema).parquet(path)


def read_layer(
    spark: SparkSession, path: str, schema: StructType, period_column: str
) -> DataFrame:
    """Read a table that may be partitioned by period, keeping its declared types and column order.

    By default, Spark would infer a period such as 202011 as a number, read an empty period as
    null, and move the partition column to the end.
    """
    return apply_layer_schema(
        read_table(spark, path, schema), path, schema, period_column
    )


def apply_layer_schema(
    rows: DataFrame, path: str, schema: StructType, period_column: str
) -> DataFrame:
    """Like :func:`read_layer`, but for rows already read from ``path``, e.g. via the catalog."""
    spark = rows.sparkSession
    if not files.is_folder(spark, path):
        return rows
    if files.exists(spark, partition_folder(path, period_column, "")):
        rows = rows.fillna("", [period_column])
    return rows.to(schema.toNullable())


def read_partition(
    spark: SparkSession, path: str, schema: StructType, column: str, value: str
) -> DataFrame:
    """Read a single partition of a layer without listing the files of other partitions."""
    rows = read_table(spark, partition_folder(path, column, value), schema)
    return rows.withColumn(column, F.expr(literal(value)))


def partition_folder(path: str, column: str, value: str) -> str:
    return files.join(path, f"{column}={escape_name(value) or EMPTY_PARTITION}")


def escape_name(text: str) -> str:
    """Percent-encode text for use in a file name, preventing path traversal and glob matching."""
    return _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)


def stored_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the layer's partition values in ascending order."""
    folder_names = files.list_names(spark, path) if files.is_folder(spark, path) else []
    return parse_partition_values(folder_names, column)


def parse_partition_values(folder_names: Iterable[str], column: str) -> list[str]:
    """Parse the partition values of ``column`` from folder names, in ascending order."""
    name_parts = (name.partition("=") for name in folder_names)
    values = (value for name, _, value in name_parts if name == column)
    return sorted(
        "" if value == EMPTY_PARTITION else unquote(value) for value in values
    )


def read_partition_receipt(
    spark: SparkSession, path: str, column: str, value: str
) -> dict | None:
    """Return a partition's source metadata, or ``None`` if it is missing or partially written."""
    return files.read_receipt(spark, partition_folder(path, column, value))


def mark_finished(
    spark: SparkSession, path: str, column: str, value: str, receipt: dict
) -> None:
    files.write_receipt(spark, partition_folder(path, column, value), receipt)
