"""Row count auditing and column profiling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemart.functions.codes import is_malformed
from wavemart.functions.sql import identifier, literal, stack
from wavemart.operators.union import union_by_name

# Spark disables whole-stage codegen for scans of more than 100 columns, and the JVM does not
# JIT-compile very long methods, so wide tables are profiled in batches of columns.
COLUMNS_PER_SCAN = 40


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count (``linhas``) of each named table (``tabela``)."""
    count_dfs = [
        df.selectExpr(f"{literal(name)} AS tabela", "count(*) AS linhas")
        for name, df in tables.items()
    ]
    return union_by_name(count_dfs)


def count_rows_per_period(
    df: DataFrame, period_col: str, count_col: str = "row_count"
) -> DataFrame:
    """Return the row count for each period present in the data."""
    return df.groupBy(period_col).agg(F.expr(f"count(*) AS {count_col}"))


def count_layer_rows(
    df: DataFrame, period_col: str, layer_filters: Mapping[str, str]
) -> DataFrame:
    """Count the rows and periods in each layer, where a layer is defined by a filter condition.

    A single pass produces one row per layer and period, plus a layer total with a null period.
    """
    count_cols = {layer: f"rows_{index}" for index, layer in enumerate(layer_filters)}
    by_period_df = df.groupBy(period_col).agg(
        *(
            F.expr(f"count_if({layer_filters[layer]}) AS {column}")
            for layer, column in count_cols.items()
        )
    )
    totals_df = by_period_df.selectExpr(
        *(f"coalesce(sum({column}), 0) AS {column}" for column in count_cols.values()),
        *(
            f"count_if({column} > 0) AS periods_{column}"
            for column in count_cols.values()
        ),
    )
    output_cols = ["layer", period_col, "row_count", "months"]
    period_rows = (
        [literal(layer), period_col, column, "1L"]
        for layer, column in count_cols.items()
    )
    total_rows = (
        [literal(layer), "CAST(NULL AS STRING)", column, f"periods_{column}"]
        for layer, column in count_cols.items()
    )
    non_empty_df = by_period_df.selectExpr(stack(output_cols, period_rows)).filter(
        "row_count > 0"
    )
    return non_empty_df.unionByName(
        totals_df.selectExpr(stack(output_cols, total_rows))
    )


def find_malformed_values(
    raw_df: DataFrame, columns: Sequence[str], period_col: str, position_col: str
) -> DataFrame:
    """Return each malformed code with its count and first position, per column and period."""
    explode_expr = f"posexplode(array({', '.join(columns)})) AS (place, value)"
    return (
        raw_df.selectExpr(period_col, position_col, explode_expr)
        .filter(is_malformed("value"))
        .groupBy(period_col, "place", "value")
        .agg(
            F.expr("count(*) AS occurrences"),
            F.expr(f"min({position_col}) AS first_{position_col}"),
        )
        .selectExpr(
            period_col,
            f"{_column_name_sql(columns)} AS variable",
            "value",
            "occurrences",
            f"first_{position_col}",
        )
    )


def value_counts(
    df: DataFrame, group_col: str, named_exprs: Mapping[str, str]
) -> DataFrame:
    """Count the occurrences of each value of each named expression per group, including nulls.

    The output columns are ``group_col``, ``name``, ``value`` and ``occurrences``.
    """
    values_sql = ", ".join(named_exprs.values())
    return (
        df.selectExpr(group_col, f"posexplode(array({values_sql})) AS (place, value)")
        .groupBy(group_col, "place", "value")
        .agg(F.expr("count(*) AS occurrences"))
        .selectExpr(
            group_col,
            f"{_column_name_sql(list(named_exprs))} AS name",
            "value",
            "occurrences",
        )
    )


def profile_columns(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Compute null count, exact distinct count, min, max and max length of string columns by group.

    Values are pre-aggregated before the shuffle, so low-cardinality columns are very cheap and
    high-cardinality columns are distributed across all tasks.
    """
    batch_starts = range(0, len(columns), COLUMNS_PER_SCAN)
    batch_dfs = (
        _count_non_null_values(df, group_col, columns[i : i + COLUMNS_PER_SCAN])
        for i in batch_starts
    )
    return (
        union_by_name(batch_dfs)
        .groupBy(group_col, "column_name")
        .agg(
            F.expr("sum(IF(value IS NULL, occurrences, 0)) AS row_count"),
            F.expr("sum(IF(value IS NULL, occurrences, -occurrences)) AS null_count"),
            F.expr("count(value) AS distinct_values"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("max(length(value)) AS max_length"),
        )
    )


def _count_non_null_values(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Count each column's non-null values, reporting the total row count under a null value.

    Most respondents skip most questions, so nulls are filtered out before aggregation. A constant
    sentinel appended after the last column provides the total row count instead.
    """
    names_sql = f"array({', '.join(literal(column.lower()) for column in columns)})"
    values_sql = ", ".join([*map(identifier, columns), "''"])
    is_data_column = f"place < {len(columns)}"
    return (
        df.selectExpr(group_col, f"posexplode(array({values_sql})) AS (place, value)")
        .filter("value IS NOT NULL")
        .groupBy(group_col, "place", "value")
        .agg(F.expr("count(*) AS occurrences"))
        .selectExpr(
            group_col,
            f"explode(IF({is_data_column}, slice({names_sql}, place + 1, 1), {names_sql})) AS column_name",
            f"IF({is_data_column}, value, NULL) AS value",
            "occurrences",
        )
    )


def _column_name_sql(names: Sequence[str]) -> str:
    return f"array({', '.join(literal(name) for name in names)})[place]"
