"""Drift checks that compare a staged month with stored data before it is published.

A truncated, duplicated or mislabelled file can contain only well-formed codes and so pass strict
validation. Missing rows, repeated rows or a wrong header show up only against a baseline: the
delivery being replaced or, for a new month, the previous month.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wavemart.operators.conform import Profile
from wavemart.operators.drift import compute_answer_drift, count_codes
from wavemart.plans.lake import Lake

# The only variable whose values are expected to change from month to month.
INTERVIEW_MONTH = "mes_pesquisa"


@dataclass(frozen=True)
class Tolerance:
    """Maximum percentage drift in row count (``rows``) and per-variable distribution (``answers``).

    The ``answers`` threshold applies only to drift not explained by sampling error.
    """

    rows: float = 25
    answers: float = 10

    def __post_init__(self):
        if not (self.rows >= 0 and self.answers >= 0):
            raise ValueError("A tolerance is a percentage of 0 or more")


def get_baseline_month(period: str, available_months: Iterable[str]) -> str | None:
    """Return the drift baseline: ``period`` if available, else the latest earlier month, if any."""
    return max((month for month in available_months if month <= period), default=None)


def get_comparable_variables(profile: Profile, same_month: bool) -> Sequence[str]:
    """Return the profile's raw columns whose distributions are expected to be stable."""
    excluded_columns = () if same_month else profile.sources.get(INTERVIEW_MONTH, ())
    return [column for column in profile.raw_columns if column not in excluded_columns]


def find_drift_violations(
    lake: Lake, period: str, staged_df: DataFrame, tolerance: Tolerance
) -> list[str]:
    """Compare staged raw rows with the baseline and return a message per tolerance violation.

    Empty months are not used as baselines, so a lake's first non-empty load always passes.
    """
    receipts = {
        month: lake.receipt(lake.raw_path, month)
        for month in lake.months(lake.raw_path)
    }
    row_counts = {
        month: receipt["rows"]
        for month, receipt in receipts.items()
        if receipt and receipt["rows"]
    }
    baseline = get_baseline_month(period, row_counts)
    if baseline is None:
        return []
    violations, staged_count = [], staged_df.count()
    if (
        100 * abs(staged_count - row_counts[baseline])
        > tolerance.rows * row_counts[baseline]
    ):
        violations.append(
            f"It has {staged_count} rows where {baseline} has {row_counts[baseline]}"
        )
    variables = get_comparable_variables(lake.profile, baseline == period)
    baseline_df = lake.raw_month(baseline)
    drift_df = compute_answer_drift(
        count_codes(baseline_df, variables), count_codes(staged_df, variables)
    )
    # Safe to collect: there is at most one row per profile variable.
    for row in sorted(
        drift_df.filter(drift_df.unexplained > tolerance.answers).collect()
    ):
        code_label = "no code" if row.code is None else f"code {row.code}"
        violations.append(
            f"{row.moved:.0f}% of {row.variable} differs from {baseline}: "
            f"{code_label} went from {row.pct_before}% to {row.pct_after}%"
        )
    return violations
