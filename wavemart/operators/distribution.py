"""Exact ranks, quantiles and Gini coefficients, without sorting a whole group in a single task.

Each is computed from a histogram: one row per group and value, with its count in ``rows``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemart.functions.sql import over_clause

# Values within about 1.5% of each other share a block; 32-bit values need under 3,000 blocks.
BLOCKS_PER_LOG_UNIT = 64

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def histogram(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    return df.groupBy(*group_cols, value_col).agg(F.expr("count(*) AS rows"))


def with_ranks(
    histogram_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``below`` (rows in the group with a strictly lower value) and ``size`` (group row count).

    The cumulative count is computed in two stages: across the totals of narrow blocks of values,
    then within each block. No window partition holds a group's full histogram.
    """
    block_expr = (
        f"floor(signum({value_col}) * log1p(abs({value_col})) * {BLOCKS_PER_LOG_UNIT})"
    )
    blocks_df = histogram_df.selectExpr("*", f"{block_expr} AS _block")
    keys = [*group_cols, "_block"]
    offsets_df = (
        blocks_df.groupBy(*keys)
        .agg(F.expr("sum(rows) AS rows"))
        .selectExpr(
            *(f"{key} AS _key_{key}" for key in keys),
            f"coalesce(sum(rows) {over_clause(group_cols, ['_block'], _PRECEDING_ROWS_FRAME)}, 0) AS _offset",
            f"sum(rows) {over_clause(group_cols)} AS size",
        )
    )
    join_condition = F.expr(" AND ".join(f"{key} <=> _key_{key}" for key in keys))
    offset_in_block = f"coalesce(sum(rows) {over_clause(keys, [value_col], _PRECEDING_ROWS_FRAME)}, 0)"
    return blocks_df.join(offsets_df, join_condition).selectExpr(
        *histogram_df.columns, f"_offset + {offset_in_block} AS below", "size"
    )


def mean_and_quantiles(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute each group's ``rows`` count, ``mean`` and named quantiles for an integer column.

    A quantile is the smallest value with at least that percentage of the rows at or below it.
    """
    quantile_exprs = (
        F.expr(
            f"min(IF(100 * (below + rows) >= {percentile} * size, {value_col}, NULL)) AS {name}"
        )
        for name, percentile in percentiles.items()
    )
    return (
        with_ranks(histogram_df, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(rows) AS rows"),
            F.expr(
                f"CAST(sum({_weighted_value_sql(value_col)}) AS DOUBLE) / sum(rows) AS mean"
            ),
            *quantile_exprs,
        )
    )


def gini(
    histogram_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's ``rows``, ``total`` and ``gini`` coefficient for a positive integer column.

    The sum of pairwise absolute differences equals the sum of each value weighted by
    (rows below - rows above), which avoids a self-join.
    """
    rank_weight = "CAST(2 * below + rows - size AS DECIMAL(14, 0))"
    return (
        with_ranks(histogram_df, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(rows) AS rows"),
            F.expr(f"sum({_weighted_value_sql(value_col)}) AS total"),
            F.expr(f"sum({_weighted_value_sql(value_col)} * {rank_weight}) AS gaps"),
        )
        .selectExpr(
            *group_cols,
            "rows",
            "CAST(total AS BIGINT) AS total",
            "CAST(gaps AS DOUBLE) / CAST(total AS DOUBLE) / rows AS gini",
        )
    )


def _weighted_value_sql(value_col: str) -> str:
    return f"(CAST({value_col} AS DECIMAL(10, 0)) * CAST(rows AS DECIMAL(14, 0)))"
