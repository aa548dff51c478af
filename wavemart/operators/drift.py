"""Measure drift between the answer distributions of two samples, beyond sampling noise.

Each task pre-aggregates its rows by variable and code, so only counts are shuffled. The counts are
not collected to the driver, because a mismapped column may have as many distinct codes as rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemart.functions.codes import code
from wavemart.functions.rates import percentage
from wavemart.functions.sql import identifier, literal, stack
from wavemart.operators.bounded import broadcast_if_fits
from wavemart.operators.measures import Total, aggregate_measures
from wavemart.sources.scratch import materialise

STANDARD_ERRORS = 3.0


def count_codes(
    raw_df: DataFrame, variables: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the raw row count ``n`` for each group, ``variable`` and ``code``.

    Blank and malformed answers get a null code, as do all answers for a variable whose column is
    missing from the input.
    """
    available_cols = set(raw_df.columns)
    code_exprs = [
        code(identifier(name)) if name in available_cols else "INT(NULL)"
        for name in variables
    ]
    answers_df = raw_df.selectExpr(
        *group_cols,
        stack(["variable", "code"], zip(map(literal, variables), code_exprs)),
    )
    return aggregate_measures(
        answers_df, [*group_cols, "variable", "code"], [Total("n", "count(*)")]
    )


def compute_answer_drift(
    before_df: DataFrame,
    after_df: DataFrame,
    group_cols: Sequence[str] = (),
    standard_errors: float = STANDARD_ERRORS,
) -> DataFrame:
    """Compare two outputs of :func:`count_codes` for each group and variable present in both.

    ``moved`` is the total variation distance: the percentage of answers that would have to change
    for the distributions to match. Sampling noise inflates it for small samples, so ``unexplained``
    counts only the part of each code's change beyond the ``standard_errors`` threshold. ``code`` is
    the code whose share changed most (ties go to the lowest code, nulls first), and its shares are
    ``pct_before`` and ``pct_after``. The ``group_cols`` must not contain nulls.
    """
    keys = [*group_cols, "variable"]
    combined_df = before_df.selectExpr(*keys, "code", "n AS old", "0L AS new").union(
        after_df.selectExpr(*keys, "code", "0L AS old", "n AS new")
    )
    totals = [Total("old", "sum(old)"), Total("new", "sum(new)")]
    counts_df = materialise(
        aggregate_measures(combined_df, [*keys, "code"], totals), "codes"
    )
    sample_sizes_df = aggregate_measures(counts_df, keys, totals).filter(
        "old > 0 AND new > 0"
    )
    joined_df = counts_df.join(
        broadcast_if_fits(sample_sizes_df.toDF(*keys, "rows_before", "rows_after")),
        keys,
    )

    # Cross-multiply the counts to detect ties exactly, which floating-point division would not.
    scaled_change = "abs(CAST(old AS DECIMAL(18)) * rows_after - CAST(new AS DECIMAL(18)) * rows_before)"
    share_change = "abs(new / rows_after - old / rows_before)"
    pooled_share = "(old + new) / (rows_before + rows_after)"
    pooled_se = f"sqrt({pooled_share} * (1 - {pooled_share}) * (1 / rows_before + 1 / rows_after))"
    excess_change = (
        f"greatest({share_change} - {literal(float(standard_errors))} * {pooled_se}, 0)"
    )
    drift_df = joined_df.groupBy(*keys, "rows_before", "rows_after").agg(
        F.expr(f"50 * sum({share_change}) AS moved"),
        F.expr(f"50 * sum({excess_change}) AS unexplained"),
        F.expr(f"min(struct(-{scaled_change} AS rank, code, old, new)) AS most"),
    )
    return drift_df.selectExpr(
        *drift_df.columns[:-1],
        "most.code",
        f"{percentage('most.old', 'rows_before')} AS pct_before",
        f"{percentage('most.new', 'rows_after')} AS pct_after",
    )
