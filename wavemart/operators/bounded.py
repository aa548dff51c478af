"""Size-checked helpers for collecting and broadcasting small tables, and creating local ones."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

MAX_BROADCAST_BYTES = 128 * 1024 * 1024


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows to the driver, or return ``None`` if there are more than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a DataFrame expected to be small, raising ``ValueError`` if it exceeds ``max_rows``."""
    rows = collect_if_small(df, max_rows)
    if rows is None:
        raise ValueError(f"Expected at most {max_rows:,} {description}")
    return rows


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether a DataFrame of numbers and strings fits in a hash table of ``max_bytes``."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    # Each row is stored twice (as key and as value), at 8 bytes per field plus its string data.
    fixed_size_sql = f"{32 + 16 * len(df.columns)}L"
    row_size_sql = " + ".join(
        [
            fixed_size_sql,
            *(f"2 * coalesce(octet_length({name}), 0)" for name in string_cols),
        ]
    )
    return df.selectExpr(f"coalesce(sum({row_size_sql}), 0)").first()[0] <= max_bytes


def broadcast_if_fits(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is within the limit."""
    return (
        F.broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame that is embedded in the query plan and needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
