"""File system helpers that use the Spark session's Hadoop configuration."""

import json
from functools import lru_cache

from pyspark.sql import SparkSession

RECEIPT = "_receipt.json"


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def parent(path: str) -> str:
    folder, separator, _ = join(path).rpartition("/")
    return folder + separator or "."


def basename(path: str) -> str:
    return join(path).rpartition("/")[2]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.isDirectory(hadoop_path)


def fingerprint(spark: SparkSession, path: str) -> str | None:
    """Return a fingerprint of the data files at or under a path, or ``None`` if it does not exist.

    Changes are detected from paths, sizes and modification times only, so no file is opened.
    """
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    if not status.isDirectory():
        return f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}"
    files_df = spark.read.format("binaryFile").load(str(path), recursiveFileLookup=True)
    digest = "bit_xor(xxhash64(path, length, modificationTime))"
    return files_df.selectExpr(f"concat_ws(':', count(*), {digest})").first()[0]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as stored in the catalog."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each file Spark would read in a folder, keyed by name."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    statuses = {
        status.getPath().getName(): status for status in fs.listStatus(hadoop_path)
    }
    visible_names = sorted(name for name in statuses if not name.startswith(("_", ".")))
    return {
        name: statuses[name].getLen()
        for name in visible_names
        if statuses[name].isFile()
    }


def get_file_count_and_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the count and total bytes of the files Spark would read. Scales to large folders."""
    files_df = spark.read.format("binaryFile").load(folder)
    return tuple(files_df.selectExpr("count(*)", "coalesce(sum(length), 0)").first())


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to ``new_path``, which must not already exist."""
    fs, source = _resolve_filesystem(spark, path)
    target = _resolve_filesystem(spark, new_path)[1]
    if fs.exists(target):
        raise FileExistsError(new_path)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"Could not rename {path} to {new_path}")


def remove_working_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a uniquely named working folder that the caller created in this run."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    fs.delete(hadoop_path, True)


def write_receipt(spark: SparkSession, folder: str, content: dict) -> None:
    """Write a receipt: a completion marker that records the inputs a folder was built from.

    Spark ignores the receipt when reading the folder and deletes it when overwriting the folder,
    so partially written output never has one.
    """
    write_json(spark, join(folder, RECEIPT), content)


def read_receipt(spark: SparkSession, folder: str) -> dict | None:
    """Return a folder's receipt, or ``None`` if the folder is missing or incomplete."""
    try:
        return read_json(spark, join(folder, RECEIPT))
    except json.JSONDecodeError:
        return None


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Parse a small JSON file, or return ``None`` if it does not exist."""
    return json.loads(read_bytes(spark, path)) if exists(spark, path) else None


def read_bytes(
    spark: SparkSession, path: str, offset: int = 0, length: int | None = None
) -> bytes:
    """Read a small file in full, or up to ``length`` bytes from ``offset`` in a large one."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        stream.seek(offset)
        return bytes(
            stream.readAllBytes() if length is None else stream.readNBytes(length)
        )
    finally:
        stream.close()


def _resolve_filesystem(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    hadoop_path = path_class(str(path))
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


@lru_cache(maxsize=1)
def _get_hadoop_handles(spark: SparkSession):
    return (
        getattr(spark._jvm, "org.apache.hadoop.fs.Path"),
        spark._jsc.hadoopConfiguration(),
    )
