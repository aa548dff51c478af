"""Ranking and top-N operators, with ties always broken so that results are deterministic."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemart.functions.sql import literal, over_clause
from wavemart.operators.bounded import collect_if_small
from wavemart.session import default_settings

MAX_PRUNED_GROUPS = 120

Spans = Mapping[str, tuple[int, int]]

# Multiplier applied to a range's width each time it contains too few rows.
_RANGE_GROWTH_FACTOR = 16

# Lets Spark apply the window group limit before the shuffle, however many rows are requested.
_WINDOW_GROUP_LIMIT_CONF = {
    "spark.sql.optimizer.windowGroupLimitThreshold": str(2**31 - 1)
}


def rank_by(
    df: DataFrame, metric: str, tiebreakers: Sequence[str], lowest_first: bool = False
) -> DataFrame:
    """Sort by a metric (descending by default, nulls last), then by ``tiebreakers`` ascending."""
    direction = F.asc_nulls_last if lowest_first else F.desc_nulls_last
    return df.orderBy(direction(metric), *tiebreakers)


def top_k(
    df: DataFrame,
    metric: str,
    k: int,
    tiebreakers: Sequence[str],
    lowest_first: bool = False,
) -> DataFrame:
    """Return the first ``k`` rows of :func:`rank_by`. Each task keeps only its local top ``k``."""
    return rank_by(df, metric, tiebreakers, lowest_first).limit(k)


def head_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    n: int,
    rank_col: str = "posicao",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` up to 1,000, Spark limits each group to ``n`` rows per task before the shuffle, so
    large groups do not cause skew.
    """
    ranked_df = df.selectExpr(
        "*", f"row_number() {over_clause(group_cols, order)} AS {rank_col}"
    )
    return ranked_df.filter(f"{rank_col} <= {n}")


def head_per_group_pruned(
    df: DataFrame, group_col: str, order: str, n: int, bounds: Spans | None = None
) -> DataFrame:
    """Run :func:`head_per_group` with predicate pushdown, for wide rows in a few groups.

    ``group_col`` and ``order`` must not be null. Each group's first rows fall in a narrow range of
    ``order``. Those ranges are pushed down to the scan, so Parquet skips the row groups and pages
    outside them. If ``bounds`` gives each group's minimum and maximum integer ``order`` value, only
    the start of each group is read. Otherwise the ranges are found by scanning the two columns.
    """
    if bounds is None:
        ranges = _ranges_by_scanning(df, group_col, order, n)
    else:
        ranges = _ranges_by_widening(df, group_col, order, n, bounds)
    if ranges is not None:
        df = df.filter(_build_range_predicate(group_col, order, ranges))
    return head_per_group(df, [group_col], [order], n)


def _ranges_by_scanning(
    df: DataFrame, group_col: str, order: str, n: int
) -> Spans | None:
    grouped = head_per_group(
        df.select(group_col, order), [group_col], [order], n
    ).groupBy(group_col)
    with default_settings(df.sparkSession, _WINDOW_GROUP_LIMIT_CONF):
        range_rows = collect_if_small(
            grouped.agg(F.min(order), F.max(order)), MAX_PRUNED_GROUPS
        )
    return (
        None
        if range_rows is None
        else {group: (low, high) for group, low, high in range_rows}
    )


def _ranges_by_widening(
    df: DataFrame, group_col: str, order: str, n: int, bounds: Spans
) -> Spans:
    """Widen a range from each group's lower bound until it has ``n`` rows or covers the group."""
    ranges, pending, width = {}, bounds, 2 * max(n, 1)
    while pending:
        candidates = {
            group: (low, min(high, low + width))
            for group, (low, high) in pending.items()
        }
        counts = dict(
            df.filter(_build_range_predicate(group_col, order, candidates))
            .groupBy(group_col)
            .count()
            .collect()
        )
        pending = {
            group: group_bounds
            for group, group_bounds in pending.items()
            if counts.get(group, 0) < n and candidates[group][1] < group_bounds[1]
        }
        ranges, width = ranges | candidates, width * _RANGE_GROWTH_FACTOR
    return ranges


def _build_range_predicate(group_col: str, order: str, ranges: Spans) -> str:
    # Files are filtered on ``order`` alone, so without a lower bound one range would cover the rest.
    conditions = (
        f"({group_col} = {literal(group)} AND {order} >= {literal(low)} AND {order} <= {literal(high)})"
        for group, (low, high) in ranges.items()
    )
    return " OR ".join(conditions) or "FALSE"
