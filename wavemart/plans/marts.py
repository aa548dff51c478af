"""Jobs that build, write and export the marts, individually or all six together."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavemart.functions.sql import literal
from wavemart.health import marts
from wavemart.health.indicators import HEADLINE_INDICATORS, SYMPTOMATIC
from wavemart.health.questionnaire import MAX_MONTHS, PERIOD
from wavemart.operators.bounded import collect_bounded
from wavemart.operators.measures import PEOPLE, Mart, Total
from wavemart.operators.union import union_by_name
from wavemart.plans.lake import Lake
from wavemart.plans.survey import Survey
from wavemart.sources.scratch import materialise

logger = logging.getLogger(__name__)


def mart_symptoms(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Aggregate symptom counts and rates by month, age band, sex and region."""
    return build_mart(spark, data_dir, marts.SYMPTOMS, out)


def mart_care(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Aggregate care seeking, hospitalisation and insurance by month, age band, sex and region."""
    return build_mart(spark, data_dir, marts.CARE, out)


def mart_economy(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Aggregate work, remote work and benefits by month, age band, sex, race and education."""
    return build_mart(spark, data_dir, marts.ECONOMY, out)


def mart_behaviour(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Aggregate distancing and working while ill by month, age band, sex, region and education."""
    return build_mart(spark, data_dir, marts.BEHAVIOUR, out)


def mart_regional(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Aggregate health, work and benefit indicators and mean age by month and state code."""
    return build_mart(spark, data_dir, marts.REGIONAL, out)


def mart_monthly(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Aggregate sixteen indicators, mean age and the hospitalisation ratio by month."""
    return build_mart(spark, data_dir, marts.MONTHLY, out)


def build_mart(
    spark: SparkSession, data_dir: str, mart: Mart, out: str | None = None
) -> DataFrame:
    """Build and return one mart from the columns it needs, overwriting its table and export."""
    mart_df = Survey(spark, data_dir).summary(mart.keys, mart.measures)
    return Lake(spark, out).store_mart(mart, mart_df)


def build_marts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build, write and export all six marts in one scan, then reconcile the stored tables.

    Returns each mart's row, respondent and symptomatic counts by month. The job fails if the
    respondent or symptomatic counts differ between marts.
    """
    lake = Lake(spark, out)
    lake.store_marts(Survey(spark, data_dir).people(*marts.CELLS.keys))
    reconciliation_df = materialise(reconcile_marts(lake), "reconciliation")
    _validate_and_log_totals(reconciliation_df)
    _log_monthly_summary(lake.mart(marts.MONTHLY))
    return reconciliation_df


def reconcile_marts(lake: Lake) -> DataFrame:
    """Return row, respondent and symptomatic counts by mart and month; absent measures are null."""
    symptomatic_measure = SYMPTOMATIC.count
    release = lake.release()
    mart_dfs = []
    for mart in marts.MARTS:
        total_measures = [
            measure for measure in mart.measures if isinstance(measure, Total)
        ]
        symptomatic_columns = [
            total.name
            for total in total_measures
            if total.aggregate == symptomatic_measure.aggregate
        ]
        mart_dfs.append(
            release.read(lake.spark, mart.name).selectExpr(
                f"{literal(mart.name)} AS tabela",
                PERIOD,
                PEOPLE.name,
                *(
                    f"{name} AS {symptomatic_measure.name}"
                    for name in symptomatic_columns
                ),
            )
        )
    return (
        union_by_name(mart_dfs)
        .groupBy("tabela", PERIOD)
        .agg(
            F.expr("count(*) AS linhas"),
            *(
                F.expr(f"sum({total.name}) AS {total.name}")
                for total in (PEOPLE, symptomatic_measure)
            ),
        )
    )


def _validate_and_log_totals(reconciliation_df: DataFrame) -> None:
    rows = collect_bounded(
        reconciliation_df, len(marts.MARTS) * MAX_MONTHS, "mart months"
    )
    for mart in marts.MARTS:
        logger.info(
            "%s: %d rows",
            mart.name,
            sum(r.linhas for r in rows if r.tabela == mart.name),
        )
    monthly_totals = {
        row[PERIOD]: row for row in rows if row.tabela == marts.MONTHLY.name
    }
    for row in rows:
        for column in (PEOPLE.name, SYMPTOMATIC.count.name):
            if row[column] not in (None, monthly_totals[row[PERIOD]][column]):
                raise RuntimeError(
                    f"{row.tabela} disagrees on {column} in {row[PERIOD]}"
                )


def _log_monthly_summary(monthly_df: DataFrame) -> None:
    rate_columns = [indicator.rate.name for indicator in HEADLINE_INDICATORS]
    summary_df = monthly_df.selectExpr(*marts.MONTH, PEOPLE.name, *rate_columns)
    for row in sorted(collect_bounded(summary_df, MAX_MONTHS, "months")):
        logger.info(
            "%s %s: %d people, %.2f%% symptomatic, %.2f%% worked, %.2f%% on aid", *row
        )
