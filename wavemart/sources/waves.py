"""Ingest monthly survey waves from CSV files whose schema drifts from month to month.

Each wave is read with its own header and aligned by column name. Reading several files in one call
would match fields by position and silently shift every column after a newly inserted one.
"""

import hashlib
import logging
import zlib
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wavemart.functions.codes import is_blank
from wavemart.functions.fields import split_fields
from wavemart.functions.labels import lookup_label
from wavemart.functions.sql import identifier, is_in, literal
from wavemart.operators.bounded import fits_broadcast
from wavemart.operators.union import union_by_name
from wavemart.sources import files
from wavemart.sources.headers import (
    POSITION,
    delivered_name,
    parse_header,
    deduplicate_column_names,
)
from wavemart.sources.scratch import materialise

logger = logging.getLogger(__name__)

# Short records are padded with nulls, extra fields are dropped and quotes are escaped by
# doubling them.
_CSV_OPTIONS = {"mode": "PERMISSIVE", "escape": '"'}

# Spark can split files in these encodings because they encode a line feed as a single byte.
UTF_8, LATIN_1 = ENCODINGS = ("UTF-8", "ISO-8859-1")

# By default Spark sizes splits by the number of cores, which changes when an executor is lost.
STABLE_SPLIT_SETTINGS = {"spark.sql.files.minPartitionNum": "32"}


class NoWavesError(FileNotFoundError):
    """Raised when none of the listed waves has been delivered."""


class Wave(Protocol):
    """A single data delivery for one period. A higher ``file_id`` supersedes a lower one."""

    period: str
    file_id: int

    def has_arrived(self, spark: SparkSession) -> bool:
        """Return whether the delivery exists, which is a precondition for the other methods."""

    def version(self, spark: SparkSession) -> str:
        """Return a fingerprint that identifies this delivery's content."""

    def column_names(self, spark: SparkSession) -> list[str]:
        """Return the lowercase column names from the header."""

    def records(self, spark: SparkSession) -> DataFrame:
        """Return ``record_no``, increasing in load order, then string fields by stored name."""


@dataclass(frozen=True)
class CsvWave:
    """A CSV file with a header, or a folder of part files that all repeat that header.

    ``separator``, ``encoding`` and ``multiline`` are passed to :func:`read_wave`.
    """

    period: str
    path: str
    file_id: int = 0
    separator: str = ","
    encoding: str = UTF_8
    multiline: bool = False

    def __str__(self) -> str:
        return f"{self.path} for {self.period}"

    def has_arrived(self, spark: SparkSession) -> bool:
        return files.exists(spark, self.path)

    def version(self, spark: SparkSession) -> str:
        version = (
            f"{self.file_id}:{self.separator}:{files.fingerprint(spark, self.path)}"
        )
        uses_defaults = self.encoding == UTF_8 and not self.multiline
        return (
            version if uses_defaults else f"{version}:{self.encoding}:{self.multiline}"
        )

    def column_names(self, spark: SparkSession) -> list[str]:
        return read_header(spark, self.path, self.separator, self.encoding)

    def records(self, spark: SparkSession) -> DataFrame:
        # Encode the period in the upper bits so record numbers don't collide across months.
        period_id = (
            int(self.period)
            if self.period.isdecimal()
            else zlib.crc32(self.period.encode())
        )
        df = read_wave(spark, self.path, self.separator, self.encoding, self.multiline)
        return add_record_numbers(df, period_id % 2**13 << 50)


@dataclass(frozen=True, eq=False)
class LandedWave:
    """A file in a landing table of (line_id, file_id, line), with its header stored separately."""

    period: str
    file_id: int
    header: str | None
    lines: DataFrame

    def __str__(self) -> str:
        return f"file {self.file_id} for {self.period}"

    @property
    def columns(self) -> list[str]:
        return parse_header(self.header)

    def has_arrived(self, spark: SparkSession) -> bool:
        return self.header is not None

    def version(self, spark: SparkSession) -> str:
        file_lines_df = self.lines.filter(f"file_id = {self.file_id}")
        checksum = file_lines_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(line_id, line))"
        ).first()
        return hashlib.sha256(
            repr((self.file_id, self.header, *checksum)).encode()
        ).hexdigest()

    def column_names(self, spark: SparkSession) -> list[str]:
        return self.columns

    def records(self, spark: SparkSession) -> DataFrame:
        record = F.from_csv(
            "line",
            _string_schema(deduplicate_column_names(self.columns)).toDDL(),
            _CSV_OPTIONS,
        )
        return (
            self.lines.filter(f"file_id = {self.file_id} AND NOT {is_blank('line')}")
            .select(F.expr(f"line_id AS {POSITION}"), record.alias("record"))
            .select(POSITION, "record.*")
        )


def read_header(
    spark: SparkSession, path: str, separator: str = ",", encoding: str = UTF_8
) -> list[str]:
    if encoding not in ENCODINGS:
        raise ValueError(f"The encoding is {' or '.join(ENCODINGS)}, not {encoding!r}")
    lines_df = spark.read.text(path).filter(f"NOT {is_blank('value')}")
    (first_line,) = lines_df.selectExpr("BINARY(value)").first() or [b""]
    return parse_header(first_line.decode(encoding, errors="replace"), separator)


def read_wave(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    encoding: str = UTF_8,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file as string columns, preserving leading zeros. Empty fields become null.

    Every column is kept regardless of its name; see :mod:`wavemart.sources.headers`.

    By default each line is one record, so an unbalanced quote corrupts only that record. With
    ``multiline``, quoted fields may contain line breaks. Each file is then read by a single task,
    so a large month must be delivered as multiple part files.
    """
    header_names = read_header(spark, path, separator, encoding)
    columns = deduplicate_column_names(header_names)
    # If the names are unique and non-empty, Spark validates every part file's header against them.
    validate_headers = "" not in header_names and len(set(header_names)) == len(
        header_names
    )
    schema = _string_schema(header_names if validate_headers else columns)
    reader = spark.read.options(
        **_CSV_OPTIONS, sep=separator, enforceSchema=not validate_headers
    )
    df = reader.csv(path, schema, header=True, encoding=encoding, multiLine=multiline)
    return df.toDF(*columns)


def add_record_numbers(df: DataFrame, base: int = 0) -> DataFrame:
    """Add a consecutive ``record_no`` to a file scan, starting at ``base + 1``.

    Files are ordered by name. A first pass counts the records in each split, so the numbering is
    independent of split boundaries and read order. Both passes must use the same splits, which
    ``STABLE_SPLIT_SETTINGS`` ensures; otherwise the read fails.
    """
    metadata = df.metadataColumn("_metadata")
    file_path = metadata["file_path"]
    block_start = metadata["file_block_start"]
    split_id = F.xxhash64(file_path, block_start).alias("_split")
    row_id = F.monotonically_increasing_id()
    split_sizes_df = (
        df.select(
            split_id,
            file_path.alias("file"),
            block_start.alias("start"),
            row_id.alias("row"),
        )
        .groupBy("_split", "file", "start")
        .agg(F.expr("count(*) AS size"), F.expr("min(row) AS first"))
    )
    offset_expr = "sum(size) OVER (ORDER BY file, start) - size AS _before"
    offsets_df = split_sizes_df.selectExpr(
        "_split", "first AS _first", "size AS _size", offset_expr
    )
    splits_df = materialise(offsets_df, "splits")
    joined_df = df.select("*", split_id, row_id.alias("_row")).join(
        F.broadcast(splits_df) if fits_broadcast(splits_df) else splits_df,
        "_split",
        "left",
    )
    record_no_expr = (
        f"IF(_row - _first BETWEEN 0 AND _size - 1, {base + 1}L + _before + (_row - _first), "
        f"raise_error('The files or their splits changed while they were numbered')) AS {POSITION}"
    )
    return joined_df.selectExpr(record_no_expr, *map(identifier, df.columns))


def align_columns(
    df: DataFrame, leading_exprs: Mapping[str, str], required: Sequence[str]
) -> DataFrame:
    """Select ``leading_exprs``, the required columns (null if missing), then any other columns."""
    existing_exprs = {name: identifier(name) for name in df.columns}
    exprs = (
        dict.fromkeys([*leading_exprs, *required], "CAST(NULL AS STRING)")
        | existing_exprs
        | dict(leading_exprs)
    )
    return df.selectExpr(
        *(f"{expr} AS {identifier(name)}" for name, expr in exprs.items())
    )


def raw_rows(
    spark: SparkSession, wave: Wave, period_column: str, required: Sequence[str]
) -> DataFrame:
    """Read a wave in the raw layer's layout: record number, period, then the question columns.

    The period comes from ``wave.period``, regardless of the values in the records. A source column
    with the same name is kept under a suffixed name.
    """
    df = wave.records(spark)
    leading_exprs = {POSITION: POSITION, period_column: literal(wave.period)}
    columns = deduplicate_column_names(
        map(delivered_name, df.columns[1:]), reserved=[period_column]
    )
    return align_columns(df.toDF(POSITION, *columns), leading_exprs, required)


def filter_delivered_waves(
    spark: SparkSession, waves: Iterable[Wave], on_missing: str = "skip"
) -> list[Wave]:
    """Return the delivered waves in delivery order.

    A missing wave is skipped with a warning, or raises an error if ``on_missing`` is ``"fail"``.
    """
    if on_missing not in ("skip", "fail"):
        raise ValueError(f"on_missing is 'skip' or 'fail', not {on_missing!r}")
    delivered_waves = []
    for wave in sorted(waves, key=lambda wave: wave.file_id):
        if wave.has_arrived(spark):
            delivered_waves.append(wave)
        elif on_missing == "fail":
            raise FileNotFoundError(f"{wave} is missing")
        else:
            logger.warning("%s is missing and was skipped", wave)
    return delivered_waves


def in_force(delivered_waves: Iterable[Wave]) -> list[Wave]:
    """Return the latest delivery for each period, in ascending period order."""
    latest = {
        wave.period: wave
        for wave in sorted(delivered_waves, key=lambda wave: wave.file_id)
    }
    return [latest[period] for period in sorted(latest)]


def build_csv_waves(
    paths: Mapping[str, str],
    separator: str = ",",
    encoding: str = UTF_8,
    multiline: bool = False,
) -> list[CsvWave]:
    """Build a :class:`CsvWave` for each entry in a period-to-path mapping."""
    read_options = {
        "separator": separator,
        "encoding": encoding,
        "multiline": multiline,
    }
    return [CsvWave(period, path, **read_options) for period, path in paths.items()]


def ingest_waves(
    spark: SparkSession,
    waves: Iterable[Wave],
    period_column: str,
    required: Sequence[str] = (),
    on_missing: str = "skip",
) -> DataFrame:
    """Union each period's latest delivery into one raw table. Requires at least one delivery."""
    latest_waves = in_force(filter_delivered_waves(spark, waves, on_missing))
    if not latest_waves:
        raise NoWavesError("None of the listed files has been delivered")
    return union_by_name(
        raw_rows(spark, wave, period_column, required) for wave in latest_waves
    )


def parse_lines(
    lines_df: DataFrame,
    waves: Sequence[LandedWave],
    period_column: str,
    columns: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse landed lines into ``file_id``, the period and ``columns``, using each file's header.

    All files are parsed in a single pass, so the input may be a streaming DataFrame. Blank lines
    and lines from other files are dropped. Missing fields are null; empty fields are empty strings.
    """
    file_ids_by_layout = defaultdict(list)
    for wave in waves:
        header_names = wave.columns
        indices = (
            str(header_names.index(column) if column in header_names else -1)
            for column in columns
        )
        file_ids_by_layout[f"array({', '.join(indices)})"].append(wave.file_id)
    indices_expr = "CAST(NULL AS ARRAY<INT>)"
    for indices, file_ids in file_ids_by_layout.items():
        indices_expr = f"IF({is_in('file_id', file_ids)}, {indices}, {indices_expr})"
    period_by_file_id = {wave.file_id: wave.period for wave in waves}
    return (
        lines_df.filter(
            f"{is_in('file_id', period_by_file_id)} AND NOT {is_blank('line')}"
        )
        .selectExpr(
            "*", f"{split_fields('line')} AS fields", f"{indices_expr} AS places"
        )
        .selectExpr(
            "file_id",
            *keep,
            f"{lookup_label('file_id', period_by_file_id)} AS {period_column}",
            *(
                f"get(fields, places[{i}]) AS {column}"
                for i, column in enumerate(columns)
            ),
        )
    )


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])
