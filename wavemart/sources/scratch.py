"""Scratch folders that are accessible to all executors and survive executor loss."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from wavemart.sources import files
from wavemart.sources.layers import read_table, write_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return files.join(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialise(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    write_folder(df, path)
    return read_table(spark, path, df.schema)


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="wavemart-")
