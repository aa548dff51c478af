"""Order-independent table reconciliation that avoids shuffling matching rows.

Each row is identified by a 64-bit hash of all its values. Hashes are summed, so each task reduces
its rows to a few partial sums, and every occurrence of a duplicate row is counted.
"""

import zlib
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import MapType, StructField

from wavemart.functions.sql import identifier
from wavemart.operators.bounded import broadcast_if_fits
from wavemart.operators.measures import Total, aggregate_measures
from wavemart.operators.union import union_by_name
from wavemart.sources.scratch import materialise

BUCKETS = 1024
COUNTS = ("expected_rows", "stored_rows", "missing_rows", "unexpected_rows")

_HASH = "row_hash"
_HASH_AS_DECIMAL = f"CAST({_HASH} AS DECIMAL(20, 0))"
# Split the hash into three segments whose sums fit in a BIGINT, which is much faster than DECIMAL.
_HASH_SEGMENTS = {
    f"balance_{shift}": f"({_HASH} >> {shift}) & {2**22 - 1}" for shift in (0, 22, 44)
}
_ROW_COUNT_TOTALS = (
    Total("expected_rows", "count_if(sign > 0)"),
    Total("stored_rows", "count_if(sign < 0)"),
)


def compute_row_hashes(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Select the ``group_cols`` expressions and each row's hash, which also depends on column types."""
    return df.selectExpr(
        *group_cols,
        f"xxhash64({', '.join(map(_to_hashable_sql, df.schema))}) AS {_HASH}",
    )


def compute_content_digests(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute each group's ``rows`` count and a ``digest`` independent of order and file layout."""
    totals = [
        Total("rows", "count(*)"),
        Total("digest", f"coalesce(sum({_HASH_AS_DECIMAL}), 0)"),
    ]
    return aggregate_measures(compute_row_hashes(df, group_cols), group_cols, totals)


def non_null_row_hash(columns: Iterable[str]) -> str:
    """Build a SQL expression that hashes a row's non-null values with their column names.

    The hash ignores column order and null columns, so it is stable when a table later gains columns.
    """
    tagged_cols = (
        (identifier(name), zlib.crc32(name.encode())) for name in sorted(columns)
    )
    return f"xxhash64({', '.join(f'IF({c} IS NULL, NULL, {tag}L), {c}' for c, tag in tagged_cols)})"


def checksum(row_hash: str) -> Total:
    """Build an aggregate that sums non-null row hashes as a string, for storage in a receipt."""
    return Total(
        "checksum", f"STRING(coalesce(sum(CAST({row_hash} AS DECIMAL(20, 0))), 0))"
    )


def compare_hashes(
    expected: DataFrame, stored: DataFrame, buckets: int = BUCKETS
) -> DataFrame:
    """Compare two outputs of :func:`compute_row_hashes` and return the ``COUNTS`` for each group.

    A changed row counts as one missing and one unexpected row. The first pass compares hash sums
    in ``buckets`` buckets per group. A second pass runs only if some buckets differ, and shuffles
    only the hashes in those buckets.
    """
    keys = [name for name in expected.columns if name != _HASH]
    bucket_expr = (
        f"xxhash64({', '.join([*keys, f'pmod({_HASH}, {buckets})'])}) AS bucket"
    )
    signed_df = _union_with_sign(expected, stored).selectExpr("*", bucket_expr)
    signed_sums = [
        Total(name, f"sum(sign * ({segment}))")
        for name, segment in _HASH_SEGMENTS.items()
    ]
    sums_df = materialise(
        aggregate_measures(
            signed_df, [*keys, "bucket"], [*_ROW_COUNT_TOTALS, *signed_sums]
        ),
        "buckets",
    )
    is_mismatch = " OR ".join(
        ["expected_rows <> stored_rows", *(f"{name} <> 0" for name in _HASH_SEGMENTS)]
    )
    mismatched_buckets_df = sums_df.filter(is_mismatch).select("bucket")
    partial_dfs = [sums_df.selectExpr("*", "0L AS lacking")]
    if not mismatched_buckets_df.isEmpty():
        candidates_df = signed_df.join(
            broadcast_if_fits(mismatched_buckets_df), "bucket", "left_semi"
        )
        partial_dfs.append(
            aggregate_measures(
                candidates_df, [*keys, _HASH], [Total("lacking", "sum(sign)")]
            )
        )
    return _aggregate_diff_counts(union_by_name(partial_dfs), keys)


def match_hashes(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Single-pass :func:`compare_hashes` for groups known to differ. Shuffles all hashes."""
    keys = [name for name in expected.columns if name != _HASH]
    hash_counts_df = aggregate_measures(
        _union_with_sign(expected, stored), [*keys, _HASH], _ROW_COUNT_TOTALS
    )
    return _aggregate_diff_counts(
        hash_counts_df.selectExpr("*", "expected_rows - stored_rows AS lacking"), keys
    )


def _union_with_sign(expected: DataFrame, stored: DataFrame) -> DataFrame:
    return union_by_name(
        df.selectExpr("*", f"{sign} AS sign")
        for df, sign in ((expected, 1), (stored, -1))
    )


def _aggregate_diff_counts(
    partial_counts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    count_exprs = (
        "expected_rows",
        "stored_rows",
        "greatest(lacking, 0)",
        "greatest(-lacking, 0)",
    )
    totals = [Total(name, f"sum({expr})") for name, expr in zip(COUNTS, count_exprs)]
    return materialise(
        aggregate_measures(partial_counts_df, keys, totals), "comparison"
    )


def _to_hashable_sql(field: StructField) -> str:
    """Convert a field to hash inputs: a null flag and the value, with maps as sorted entries.

    Spark's hash rejects maps. It also skips nulls, so (1, null) would collide with (null, 1).
    """
    name = identifier(field.name)
    value = (
        f"sort_array(map_entries({name}))"
        if isinstance(field.dataType, MapType)
        else name
    )
    return f"{name} IS NULL, {value}"
