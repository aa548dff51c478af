"""Period-over-period comparisons. These operators are meant for aggregated tables, not microdata."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemart.functions.rates import delta_pp, relative_change
from wavemart.functions.sql import is_in, literal, over_clause, stack


def filter_periods(
    df: DataFrame, period_col: str, periods: Iterable[str] | None
) -> DataFrame:
    """Filter to ``periods``, or keep all rows if ``None``. Enables partition pruning on a layer."""
    return df if periods is None else df.filter(is_in(period_col, periods))


def pivot_periods(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
    periods: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per key and one column per period.

    ``periods`` maps output column names to periods. A period missing for a key yields null.
    """
    return df.groupBy(*keys).agg(
        *(
            F.expr(f"{_period_value_sql(period_col, period, value_col)} AS {name}")
            for name, period in periods.items()
        )
    )


def pivot_indicators(
    df: DataFrame,
    period_col: str,
    indicator_cols: Mapping[str, str],
    periods: Mapping[str, str],
) -> DataFrame:
    """Transpose one row per period into one row per ``indicador`` and one column per period.

    ``indicator_cols`` maps indicator names to input columns. Every indicator gets a row, even
    if the input is empty.
    """
    wide_df = df.selectExpr(
        *(
            f"{_period_value_sql(period_col, period, value_col)} AS {indicator}_{name}"
            for indicator, value_col in indicator_cols.items()
            for name, period in periods.items()
        )
    )
    rows = (
        [literal(indicator), *(f"{indicator}_{name}" for name in periods)]
        for indicator in indicator_cols
    )
    return wide_df.selectExpr(stack(["indicador", *periods], rows))


def add_period_change(
    df: DataFrame, period_col: str, rate_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compare a rounded rate with the previous available period, even across a gap.

    Adds ``mes_anterior``, ``pct_mes_anterior``, the percentage-point change ``delta_pp`` and the
    percent change ``variacao_pct``. The input has one row per period and group, so each window
    partition is bounded by the number of periods.
    """
    window = over_clause(group_cols, [period_col])
    return df.selectExpr(
        "*",
        f"lag({period_col}) {window} AS mes_anterior",
        f"lag({rate_col}) {window} AS pct_mes_anterior",
    ).selectExpr(
        "*",
        f"{delta_pp(rate_col, 'pct_mes_anterior')} AS delta_pp",
        f"{relative_change(rate_col, 'pct_mes_anterior')} AS variacao_pct",
    )


def _period_value_sql(period_col: str, period: str, value_col: str) -> str:
    return f"max(CASE WHEN {period_col} = {literal(period)} THEN {value_col} END)"
