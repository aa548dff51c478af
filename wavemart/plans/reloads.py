"""Handle bad correction files by rejecting them, quarantining bad records or rolling back."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wavemart.health.questionnaire import MAX_MONTHS, PERIOD, RECORD_KEY
from wavemart.operators.audit import count_rows_per_period
from wavemart.operators.bounded import collect_bounded, create_local_table
from wavemart.operators.measures import Total, aggregate_measures
from wavemart.plans import loading
from wavemart.plans.intake import Checks, restore_earlier_delivery
from wavemart.plans.lake import Lake
from wavemart.plans.survey import Survey
from wavemart.session import run_concurrently
from wavemart.sources.waves import filter_delivered_waves

_MONTH_STATE_SCHEMA = (
    "file_id bigint, raw_rows bigint, quarantined bigint, conformed_rows bigint, "
    "total_pessoas bigint"
)


def survive_failed_reload(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load each month's first file, then its latest in strict mode, then in quarantine mode.

    For each of the three stages and each month, reports whether the file was ``loaded`` and the
    resulting state. Rejection reasons are logged. ``raw_rows`` counts all records of the active
    file, across both the raw layer and the quarantine.
    """
    survey = Survey(spark, data_dir)
    lake = Lake(spark, out)
    delivered = filter_delivered_waves(spark, survey.waves())
    codebook = survey.codebook()
    first_waves = {wave.period: wave for wave in reversed(delivered)}
    stages = [
        ("initial", first_waves.values(), Checks.LENIENT),
        ("strict", delivered, Checks.STRICT),
        ("quarantine", delivered, Checks.QUARANTINE),
    ]
    rows = []
    for stage, waves, checks in stages if delivered else ():
        rejected = loading.load_raw(lake, waves, checks=checks, force=True)
        loading.refresh_downstream_layers(lake, codebook)
        month_states = get_month_states(lake, first_waves)
        rows += [
            (stage, period, period not in rejected, *month_states[period])
            for period in sorted(first_waves)
        ]
    return create_local_table(
        spark,
        rows,
        f"stage string, {PERIOD} string, loaded boolean, {_MONTH_STATE_SCHEMA}",
    )


def quarantine_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load each month's file in quarantine mode and report malformed values for its provider.

    A record with several malformed values is counted once per value. A file whose header is
    missing a variable is rejected and does not appear in the report.
    """
    lake = Lake(spark, out)
    delivered = filter_delivered_waves(spark, Survey(spark, data_dir).waves())
    if delivered:
        loading.load_raw(lake, delivered, checks=Checks.QUARANTINE)
    malformed_df = lake.quarantine().selectExpr(
        "*", "explode(malformed) AS (variable, value)"
    )
    measures = [
        Total("records", "count(*)"),
        Total("first_record_no", f"min({RECORD_KEY})"),
    ]
    return aggregate_measures(
        malformed_df, [PERIOD, "file_id", "variable", "value"], measures
    )


def roll_back_corrections(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply all delivered files, then roll back each corrected month to its previous delivery.

    Reports whether each month was ``rolled_back``, along with its resulting state.
    """
    survey = Survey(spark, data_dir)
    lake = Lake(spark, out)
    delivered = loading.apply_deliveries(lake, survey.waves(), survey.codebook())
    periods = [wave.period for wave in delivered]
    corrected_periods = sorted(
        {period for period in periods if periods.count(period) > 1}
    )
    roll_back_months(lake, corrected_periods)
    month_states = get_month_states(lake, set(periods))
    rows = [
        (period, period in corrected_periods, *month_states[period])
        for period in sorted(month_states)
    ]
    return create_local_table(
        spark, rows, f"{PERIOD} string, rolled_back boolean, {_MONTH_STATE_SCHEMA}"
    )


def roll_back_months(lake: Lake, periods: Sequence[str]) -> None:
    """Roll back the given months to their previous deliveries in all layers, as one release."""
    run_concurrently(
        lake.spark,
        (partial(restore_earlier_delivery, lake, period) for period in periods),
    )
    loading.refresh_downstream_layers(lake)


def get_month_states(lake: Lake, periods: Iterable[str]) -> dict[str, tuple]:
    """Return the active file id and per-table record counts for the given loaded months."""
    count_columns = ("raw_rows", "conformed_rows", "total_pessoas")
    counts_df = loading.get_stored_counts(lake).select(PERIOD, *count_columns)
    stored_counts = {
        period: counts
        for period, *counts in collect_bounded(counts_df, MAX_MONTHS, "months")
    }
    quarantine_counts = dict(
        collect_bounded(
            count_rows_per_period(lake.quarantine(), PERIOD), MAX_MONTHS, "months"
        )
    )
    month_states = {}
    for period in periods:
        (accepted, *downstream_counts), quarantined = stored_counts.get(
            period, [0, 0, 0]
        ), quarantine_counts.get(period, 0)
        file_id = lake.receipt(lake.raw_path, period)["file_id"]
        month_states[period] = (
            file_id,
            accepted + quarantined,
            quarantined,
            *downstream_counts,
        )
    return month_states
