"""CSV exports in UTF-8 with a header and a byte-order mark (BOM), so spreadsheets show accents.

An export is a folder of CSV files plus a manifest of record counts and file sizes. It is staged
and then committed as a whole, so an interrupted run leaves the previous export intact.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wavemart.functions.sql import identifier, over_clause
from wavemart.operators.bounded import create_local_table
from wavemart.operators.union import union_by_name
from wavemart.sources import files
from wavemart.sources.headers import BYTE_ORDER_MARK
from wavemart.sources.layers import escape_name, partition_folder
from wavemart.sources.staging import Change

MANIFEST = "_manifest.json"
PREVIEW_FOLDER = "mes"

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_in_order(rows: DataFrame, path: str, one_file: bool = True) -> int:
    """Overwrite the folder with a single CSV file named after it, preserving row order.

    Returns the row count. Marts and reports do not grow with the number of respondents. For tables
    that do, pass ``one_file=False`` to write part files, which keep row order when read by name.
    """
    with Change.beside(rows.sparkSession, path) as change:
        return write_export(rows, change.replace(path), one_file)


def write_export(rows: DataFrame, folder: str, one_file: bool = True) -> int:
    """Like :func:`export_in_order`, but write directly to a folder not yet visible to readers."""
    spark = rows.sparkSession
    observation = Observation()
    first_col = rows.columns[0]
    df = (rows.coalesce(1) if one_file else rows).observe(
        observation, F.expr("count(*) AS records")
    )
    # Spark has no encoding that writes a BOM, so prepend it to the first column name.
    writer = df.withColumnRenamed(first_col, BYTE_ORDER_MARK + first_col).write.mode(
        "overwrite"
    )
    writer.options(
        header=True, encoding="UTF-8", compression="none", **_CSV_OPTIONS
    ).csv(folder)
    if one_file:
        _name_part(spark, folder, files.join(folder, f"{files.basename(folder)}.csv"))
    records = observation.get.get("records", 0)
    _write_manifest(spark, folder, records)
    return records


def read_export(
    spark: SparkSession, path: str, schema: StructType | str, **options
) -> DataFrame:
    """Read an export using the schema it was written with and any extra reader options."""
    reader = spark.read.options(**options)
    # Use a null marker that never occurs in exports to keep quoted empty strings distinct from null.
    return reader.csv(
        path, schema, header=True, escape='"', multiLine=True, nullValue="\0"
    )


def export_previews(
    change: Change,
    preview_df: DataFrame,
    path: str,
    period: str,
    columns: Sequence[str],
    selected_periods: Sequence[str] | None = None,
) -> None:
    """Stage each period's first rows in ``change`` as one file, named after the folder and period.

    Replaces the whole folder, or only ``selected_periods`` if given; empty ones get a header-only
    file. ``preview_df`` comes from :func:`wavemart.operators.ranking.head_per_group_pruned`.
    """
    spark = preview_df.sparkSession
    lines_df = to_csv_lines(preview_df, period, "posicao", columns)
    if selected_periods is None:
        files.make_folder(spark, change.replace(path))
        lines_df = with_headers(lines_df, columns)
    else:
        for value in selected_periods:
            change.replace(partition_folder(path, PREVIEW_FOLDER, value))
        lines_df = lines_df.unionByName(
            build_csv_headers(spark, selected_periods, columns)
        )

    def get_path(value: str) -> str:
        folder = change.staged(partition_folder(path, PREVIEW_FOLDER, value))
        return files.join(folder, f"{files.basename(path)}_{escape_name(value)}.csv")

    for value, records in _write_files(lines_df, change.workspace(), get_path).items():
        _write_manifest(spark, files.parent(get_path(value)), records)


def to_csv_lines(
    rows: DataFrame, name: str, position: str, columns: Sequence[str]
) -> DataFrame:
    """Serialize rows to CSV lines, given expressions for file ``name`` and 1-based ``position``."""
    line = F.to_csv(F.struct(*map(identifier, columns)), _CSV_OPTIONS)
    return rows.select(
        F.expr(f"{name} AS name"), F.expr(f"{position} AS place"), line.alias("line")
    )


def build_csv_headers(
    spark: SparkSession, names: Iterable[str], columns: Sequence[str]
) -> DataFrame:
    """Build a header line per file, so files with no :func:`to_csv_lines` rows are still written."""
    files_df = create_local_table(
        spark, ([name, 0] for name in names), "name string, place int"
    )
    return files_df.withColumn("line", _build_header_line(columns))


def with_headers(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Prepend the header to each file's first line in the output of :func:`to_csv_lines`."""
    first_line = F.concat(_build_header_line(columns), F.lit("\n"), "line")
    return lines_df.withColumn(
        "line", F.when(F.expr("place = 1"), first_line).otherwise(F.col("line"))
    )


def publish_files(line_dfs: Sequence[DataFrame], path: str) -> list[str]:
    """Overwrite a folder with one file per distinct ``name`` and return the CSV file names."""
    spark = line_dfs[0].sparkSession
    with Change.beside(spark, path) as change:
        folder = change.replace(path)

        def get_path(name: str) -> str:
            return files.join(folder, escape_name(name))

        files.make_folder(spark, folder)
        record_counts = _write_files(
            union_by_name(line_dfs), change.workspace(), get_path
        )
        by_file = {
            escape_name(name): records for name, records in record_counts.items()
        }
        _write_manifest(spark, folder, sum(by_file.values()), by_file)
    return [name for name in files.list_names(spark, path) if name.endswith(".csv")]


def validate_export(spark: SparkSession, folder: str) -> list[str]:
    """Return any mismatches between a folder and its manifest, e.g. after an incomplete copy."""
    manifest = files.read_json(spark, files.join(folder, MANIFEST))
    if manifest is None:
        return [f"{folder} has no manifest"]
    return validate_file_sizes(spark, folder, manifest["bytes"])


def validate_file_sizes(
    spark: SparkSession, folder: str, expected: Mapping[str, int]
) -> list[str]:
    """Return an error message for each file that is missing, unexpected or the wrong size."""
    actual = files.file_sizes(spark, folder) if files.exists(spark, folder) else {}
    errors = []
    for name in sorted({*actual, *expected}):
        path = files.join(folder, name)
        if name not in actual:
            errors.append(f"{path} is missing")
        elif name not in expected:
            errors.append(f"{path} is not listed")
        elif actual[name] != expected[name]:
            errors.append(f"{path} has {actual[name]} bytes, not {expected[name]}")
    return errors


def _write_files(
    lines_df: DataFrame, workspace: str, get_path: Callable[[str], str]
) -> dict[str, int]:
    """Write the lines for each name to ``get_path(name)`` and return record counts by name."""
    spark = lines_df.sparkSession
    observation = Observation()
    flagged_df = lines_df.selectExpr(
        "*", f"lead(place) {over_clause(['name'], ['place'])} IS NULL AS is_last"
    )
    last_positions = F.expr(
        "collect_list(IF(is_last, struct(name, place), NULL)) AS ends"
    )
    sorted_df = flagged_df.observe(observation, last_positions).sortWithinPartitions(
        "name", "place"
    )
    sorted_df.select("name", "line").write.partitionBy("name").text(
        workspace, compression="none"
    )
    record_counts = dict(sorted(map(tuple, observation.get.get("ends", []))))
    for name in record_counts:
        _name_part(spark, partition_folder(workspace, "name", name), get_path(name))
    return record_counts


def _write_manifest(
    spark: SparkSession,
    folder: str,
    records: int,
    by_file: Mapping[str, int] | None = None,
) -> None:
    manifest = {"records": records, "bytes": files.file_sizes(spark, folder)}
    if by_file is not None:
        manifest["records_by_file"] = by_file
    files.write_json(spark, files.join(folder, MANIFEST), manifest)


def _build_header_line(columns: Sequence[str]) -> Column:
    return F.concat(
        F.lit(BYTE_ORDER_MARK), F.to_csv(F.struct(*map(F.lit, columns)), _CSV_OPTIONS)
    )


def _name_part(spark: SparkSession, folder: str, path: str) -> None:
    """Rename the single part file that Spark wrote to ``folder`` to a deterministic path."""
    (part_file,) = (
        name for name in files.list_names(spark, folder) if name.startswith("part-")
    )
    files.rename(spark, files.join(folder, part_file), path)
