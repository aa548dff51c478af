"""Deduplication to the latest record per key. A key may have many versions or duplicates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavemart.operators.bounded import MAX_BROADCAST_BYTES, fits_broadcast
from wavemart.operators.ranking import head_per_group


def get_latest_by_key(
    df: DataFrame, key: str, order: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Return the row with the highest ``order`` for each key, plus any ``extra_aggs`` aggregates."""
    value_cols = [column for column in df.columns if column != key]
    latest_agg = f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order)})) AS _newest"
    latest_df = df.groupBy(key).agg(
        *(F.expr(aggregate) for aggregate in (latest_agg, *extra_aggs))
    )
    return latest_df.selectExpr(key, "_newest.*", *latest_df.columns[2:])


def locate_latest_records(
    df: DataFrame, key_exprs: Mapping[str, str], record_col: str
) -> DataFrame:
    """Return the highest record number and its row locator for each key in a Parquet table.

    ``key_exprs`` maps key names to expressions. Rows with the same record number are duplicates.
    ``source_rows`` counts a key's rows, ``records`` counts its distinct record numbers, and
    ``place`` identifies a single row of the latest record.
    """
    key_cols = [F.expr(f"{expr} AS {name}") for name, expr in key_exprs.items()]
    return (
        df.groupBy(*key_cols, record_col)
        .agg(F.expr("count(*) AS copies"), F.min(_row_locator(df)).alias("place"))
        .groupBy(*key_exprs)
        .agg(
            F.expr(f"max({record_col}) AS {record_col}"),
            F.expr("sum(copies) AS source_rows"),
            F.expr("count(*) AS records"),
            F.expr(f"max_by(place, {record_col}) AS place"),
        )
    )


def keep_latest(
    df: DataFrame,
    latest_df: DataFrame,
    key_exprs: Mapping[str, str],
    record_col: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Deduplicate ``df`` to the full rows that :func:`locate_latest_records` put in ``latest_df``.

    Few keys have multiple rows. If those keys fit in a broadcast, an anti join filters the wide
    rows without a shuffle. Otherwise each task's latest row per key is shuffled.
    """
    duplicate_keys_df = latest_df.filter("source_rows > 1").selectExpr(
        *(f"{name} AS _key_{name}" for name in key_exprs),
        f"{record_col} AS _record",
        "place AS _place",
    )
    if not fits_broadcast(duplicate_keys_df, max_broadcast_bytes):
        deduped_df = head_per_group(
            df, list(key_exprs.values()), [f"{record_col} DESC"], 1, "_rank"
        )
        return deduped_df.drop("_rank")
    keys_match = F.expr(
        " AND ".join(f"({expr}) <=> _key_{name}" for name, expr in key_exprs.items())
    )
    is_superseded = (F.col(record_col) != F.col("_record")) | (
        _row_locator(df) != F.col("_place")
    )
    return df.join(F.broadcast(duplicate_keys_df), keys_match & is_superseded, "anti")


def _row_locator(df: DataFrame) -> Column:
    """Return a Parquet row ID that is stable across scans and distinguishes duplicate rows."""
    metadata = df.metadataColumn("_metadata")
    return F.xxhash64(metadata["file_path"], metadata["row_index"])
