"""Incrementally maintain indicator tables from streams of records and updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wavemart.functions.codes import is_true
from wavemart.health.indicators import HOSPITALISED, SOUGHT_CARE, SYMPTOMATIC
from wavemart.health.questionnaire import PERIOD, RECORD_KEY, REGION
from wavemart.health.tables import IS_DELETE
from wavemart.operators.codebook import Codebook
from wavemart.operators.conform import (
    add_descriptions,
    filter_valid,
    cast_variables,
    add_missing_variables,
)
from wavemart.operators.measures import (
    PEOPLE,
    Indicator,
    Total,
    roll_up,
    aggregate_measures,
)
from wavemart.plans.lake import Lake
from wavemart.plans.survey import Survey
from wavemart.sources import files
from wavemart.sources.layers import read_table, write_table
from wavemart.streaming.runner import (
    FILES_PER_BATCH,
    update_running_totals,
    deduplicate_stream,
    start,
    stream_table,
)

WINDOW_DAYS = 7
LATE_AFTER_HOURS = 24

REGIONAL_TABLE = "regional_indicators"
REGIONAL_SCHEMA = (
    f"{PERIOD} string, regiao string, total_pessoas bigint, qtd_sintomaticos bigint, "
    "qtd_procurou_saude bigint, qtd_internados bigint, pct_sintomaticos double"
)
WINDOWS_TABLE = "update_windows"
WINDOWS_SCHEMA = "window_start date, regiao string, updates bigint, qtd_sintomaticos bigint, late_updates bigint"

_MICROS_PER_HOUR = 3_600_000_000


def stream_regional_indicators(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate the raw records received since the last run and return the regional table."""
    survey = Survey(spark, data_dir)
    lake = Lake(spark, out, survey.profile)
    raw = stream_table(survey, "survey_raw", files_per_batch)
    start_regional_indicators(raw, survey.codebook([REGION]), lake).awaitTermination()
    return read_table(spark, lake.path(REGIONAL_TABLE), REGIONAL_SCHEMA)


def start_regional_indicators(
    raw: DataFrame, codebook: Codebook, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains deduplicated symptom and care counts by month and region."""
    indicators = (SYMPTOMATIC, SOUGHT_CARE, HOSPITALISED)
    profile = lake.profile
    records_df = filter_valid(
        cast_variables(raw, profile, [RECORD_KEY]), profile
    ).selectExpr(
        RECORD_KEY,
        PERIOD,
        "uf",
        *(
            f"{is_true(indicator.condition)} AS {indicator.name}"
            for indicator in indicators
        ),
    )
    flags = [Indicator(indicator.name, indicator.name) for indicator in indicators]
    measures = [PEOPLE, *(flag.count for flag in flags)]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        group_keys = [PERIOD, "uf"]
        totals_path = lake.path("totals", REGIONAL_TABLE)
        totals_df = update_running_totals(
            aggregate_measures(batch_df, group_keys, measures),
            group_keys,
            totals_path,
            batch_id,
        )
        regions_df = add_descriptions(totals_df, [REGION], codebook)
        result_df = roll_up(
            regions_df, measures, [PERIOD, "regiao"], [*measures, flags[0].rate]
        )
        write_table(result_df, lake.path(REGIONAL_TABLE))

    files.make_folder(lake.spark, lake.path(REGIONAL_TABLE))
    return start(
        deduplicate_stream(records_df),
        lake.path("checkpoints", REGIONAL_TABLE),
        process_batch,
        every,
    )


def stream_update_windows(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate the updates received since the last run and return seven-day windows by region."""
    survey = Survey(spark, data_dir)
    lake = Lake(spark, out, survey.profile)
    updates_df = stream_table(survey, "survey_updates", files_per_batch)
    start_update_windows(updates_df, survey.codebook([REGION]), lake).awaitTermination()
    return read_table(spark, lake.path(WINDOWS_TABLE), WINDOWS_SCHEMA)


def start_update_windows(
    updates_df: DataFrame, codebook: Codebook, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start a query that counts corrected and late interviews by region in sliding windows.

    Windows span seven days and slide by one UTC day. There is no watermark: updates are counted
    by event time, however late they arrive. Running totals are stored per day, and only these
    daily aggregates are exploded into the seven windows that contain each day.
    """
    event_time = "unix_micros(revised_at)"
    received_time = "unix_micros(received_at)"
    micros_per_day = 24 * _MICROS_PER_HOUR
    time_exprs = [
        f"CAST(({event_time} - pmod({event_time}, {micros_per_day})) DIV {micros_per_day} AS INT) AS day",
        f"{received_time} - {event_time} > {LATE_AFTER_HOURS * _MICROS_PER_HOUR} AS late",
    ]
    upserts_df = add_missing_variables(
        updates_df.filter(f"NOT {IS_DELETE}"), lake.profile
    )
    events_df = cast_variables(upserts_df, lake.profile, ["update_id", *time_exprs])
    symptomatic_expr = f"{is_true(SYMPTOMATIC.condition)} AS ill"
    events_df = events_df.selectExpr("update_id", "day", "uf", "late", symptomatic_expr)
    measures = [
        Total("updates", "count(*)"),
        Total(SYMPTOMATIC.count.name, "count_if(ill)"),
        Total("late_updates", "count_if(late)"),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        group_keys = ["day", "uf"]
        totals_path = lake.path("totals", WINDOWS_TABLE)
        daily_totals_df = update_running_totals(
            aggregate_measures(batch_df, group_keys, measures),
            group_keys,
            totals_path,
            batch_id,
        )
        windows_df = (
            add_descriptions(daily_totals_df, [REGION], codebook)
            .selectExpr(
                "*", f"explode(sequence(day - {WINDOW_DAYS - 1}, day)) AS first_day"
            )
            .selectExpr("*", "date_from_unix_date(first_day) AS window_start")
        )
        result_df = roll_up(windows_df, measures, ["window_start", "regiao"], measures)
        write_table(result_df, lake.path(WINDOWS_TABLE))

    files.make_folder(lake.spark, lake.path(WINDOWS_TABLE))
    return start(
        deduplicate_stream(events_df),
        lake.path("checkpoints", WINDOWS_TABLE),
        process_batch,
        every,
    )
