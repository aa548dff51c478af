"""Detect drift between delivered files to catch data that is well formed but incorrect."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavemart.functions.sql import is_in
from wavemart.health.questionnaire import PERIOD
from wavemart.operators.bounded import create_local_table
from wavemart.operators.drift import compute_answer_drift, count_codes
from wavemart.plans import loading
from wavemart.plans.lake import Lake
from wavemart.plans.plausibility import (
    Tolerance,
    get_baseline_month,
    get_comparable_variables,
)
from wavemart.plans.survey import Survey
from wavemart.sources.scratch import materialise
from wavemart.sources.waves import Wave, filter_delivered_waves, parse_lines


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each variable's answer drift between deliveries, in total and beyond sampling noise.

    A file's baseline is the latest prior delivery for the same month, falling back to the nearest
    earlier month. A file is omitted if it has no baseline or either file is empty. All files are
    parsed in one pass. See :func:`wavemart.operators.drift.compute_answer_drift` for the metrics.
    """
    survey = Survey(spark, data_dir)
    delivered = filter_delivered_waves(spark, survey.waves())
    variables = survey.profile.raw_columns
    records_df = parse_lines(survey.table("wave_lines"), delivered, PERIOD, variables)
    counts_df = materialise(count_codes(records_df, variables, ["file_id"]), "codes")
    # Safe to broadcast: the size of the file list is bounded when it is read.
    schema = f"{PERIOD} string, file_id bigint, baseline_id bigint, same_month boolean"
    pairs_df = F.broadcast(
        create_local_table(spark, _iter_baseline_pairs(delivered), schema)
    )
    cross_month_variables = get_comparable_variables(survey.profile, same_month=False)
    baseline_df, current_df = (
        counts_df.withColumnRenamed("file_id", join_key)
        .join(pairs_df, join_key)
        .filter(f"same_month OR {is_in('variable', cross_month_variables)}")
        for join_key in ("baseline_id", "file_id")
    )
    return compute_answer_drift(
        baseline_df, current_df, [PERIOD, "file_id", "baseline_id"]
    )


def screen_deliveries(
    spark: SparkSession,
    data_dir: str,
    rows: float = Tolerance.rows,
    answers: float = Tolerance.answers,
) -> DataFrame:
    """Dry-run all deliveries against a drift tolerance, reporting which are rejected and why.

    Files are loaded in delivery order into a new lake in the shared directory. Use this to
    backtest a tolerance on past deliveries.
    """
    waves = Survey(spark, data_dir).waves()
    return screen_and_load_waves(Lake(spark), waves, Tolerance(rows, answers))


def screen_and_load_waves(
    lake: Lake, waves: Sequence[Wave], tolerance: Tolerance
) -> DataFrame:
    """Try to load each delivered file into the raw layer and report its month's resulting state."""
    outcomes = []
    for wave in filter_delivered_waves(lake.spark, waves):
        rejection_reason = loading.load_raw(lake, [wave], tolerance=tolerance).get(
            wave.period
        )
        receipt = lake.receipt(lake.raw_path, wave.period)
        month_state = (
            (receipt["file_id"], lake.raw_month(wave.period).count())
            if receipt
            else (None, 0)
        )
        outcomes.append(
            (
                wave.period,
                wave.file_id,
                rejection_reason is None,
                *month_state,
                rejection_reason,
            )
        )
    columns_ddl = (
        "file_id bigint, loaded boolean, file_in_force bigint, raw_rows bigint"
    )
    return create_local_table(
        lake.spark, outcomes, f"{PERIOD} string, {columns_ddl}, refusal string"
    )


def _iter_baseline_pairs(
    delivered: Sequence[Wave],
) -> Iterator[tuple[str, int, int, bool]]:
    latest_file_ids = {}
    for wave in delivered:
        baseline_month = get_baseline_month(wave.period, latest_file_ids)
        if baseline_month is not None:
            yield wave.period, wave.file_id, latest_file_ids[
                baseline_month
            ], baseline_month == wave.period
        latest_file_ids[wave.period] = wave.file_id
