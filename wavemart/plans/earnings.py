"""Earnings distribution and inequality, lost working hours and benefit coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavemart.functions.codes import is_true, long_code
from wavemart.functions.rates import percentage
from wavemart.health.indicators import (
    EMERGENCY_AID,
    FAMILY_BENEFIT,
    SYMPTOMATIC,
    WORKED,
)
from wavemart.health.questionnaire import (
    EARNINGS,
    HOURS_LAST_WEEK,
    HOUSEHOLD_KEY,
    PERIOD,
    WEEKLY_HOURS,
)
from wavemart.operators.distribution import (
    gini,
    histogram,
    mean_and_quantiles,
    with_ranks,
)
from wavemart.operators.measures import Rate, Total, aggregate_measures
from wavemart.plans.households import get_household_members
from wavemart.plans.survey import Survey
from wavemart.sources.scratch import materialise

DECILES = tuple(range(10, 100, 10))
HOURS_IN_A_WEEK = 168

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

_EARNINGS = f"{long_code(EARNINGS)} AS earnings"


def earnings_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact quartiles of workers' earnings by month, education and sex."""
    keys = [PERIOD, "escolaridade_desc", "sexo_desc"]
    counts = histogram(_load_earners(spark, data_dir, *keys), keys, "earnings")
    quartiles = mean_and_quantiles(
        counts, keys, "earnings", {"p25": 25, "p50": 50, "p75": 75}
    )
    return quartiles.withColumnsRenamed({"rows": "workers", "mean": "mean_earnings"})


def earnings_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly Gini coefficient of earnings by region and nationally (null region)."""
    keys = [PERIOD, "regiao"]
    counts = (
        histogram(_load_earners(spark, data_dir, "regiao"), keys, "earnings")
        .selectExpr(
            PERIOD, "explode(array(regiao, NULL)) AS regiao", "earnings", "rows"
        )
        .groupBy(*keys, "earnings")
        .agg(F.expr("sum(rows) AS rows"))
    )
    column_renames = {"rows": "workers", "total": "total_earnings"}
    return gini(counts, keys, "earnings").withColumnsRenamed(column_renames)


def approx_earnings_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate workers' earnings deciles by month and region in one pass with mergeable sketches."""
    fractions = ", ".join(f"{decile / 100}D" for decile in DECILES)
    return (
        _load_earners(spark, data_dir, "regiao")
        .groupBy(PERIOD, "regiao")
        .agg(
            F.expr("count(*) AS workers"),
            F.expr(
                f"percentile_approx(earnings, array({fractions}), {QUANTILE_ACCURACY}) AS cuts"
            ),
        )
        .selectExpr("*", "posexplode(cuts) AS (place, earnings)")
        .selectExpr(
            PERIOD,
            "regiao",
            f"array{DECILES}[place] AS percentile",
            "workers",
            "earnings",
        )
    )


def aid_by_income_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute household counts and benefit coverage by month and per capita earnings decile.

    Tied incomes share a decile, so the many zero-earnings households may leave some deciles empty.
    """
    benefits = [benefit.name for benefit in (EMERGENCY_AID, FAMILY_BENEFIT)]
    members = get_household_members(
        Survey(spark, data_dir),
        "greatest(earnings, 0) AS earnings",
        *(
            f"{is_true(benefit.condition)} AS {benefit.name}"
            for benefit in (EMERGENCY_AID, FAMILY_BENEFIT)
        ),
        keep=(_EARNINGS,),
    )
    income_histogram = (
        members.groupBy(PERIOD, *HOUSEHOLD_KEY)
        .agg(
            F.expr("sum(earnings) / count(*) AS income"),
            *(F.expr(f"bool_or({name}) AS {name}") for name in benefits),
        )
        .groupBy(PERIOD, "income")
        .agg(
            F.expr("count(*) AS rows"),
            *(F.expr(f"count_if({name}) AS {name}") for name in benefits),
        )
    )
    shares = {name: percentage(f"sum({name})", "sum(rows)") for name in benefits}
    return (
        with_ranks(materialise(income_histogram, "incomes"), [PERIOD], "income")
        .groupBy(PERIOD, F.expr("CAST(1 + (10 * below) DIV size AS INT) AS decile"))
        .agg(
            F.expr("sum(rows) AS households"),
            F.expr("sum(income * rows) / sum(rows) AS mean_income"),
            *(F.expr(f"{share} AS pct_{name}") for name, share in shares.items()),
        )
    )


def lost_work_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of usual working hours lost, by month, education and symptom status.

    Unlike the work rate, this includes people absent from work last week. Rows with missing or
    out-of-range hours are excluded. Overtime does not offset lost hours.
    """
    hours_exprs = [
        f"{long_code(WEEKLY_HOURS)} AS usual",
        f"{long_code(HOURS_LAST_WEEK)} AS worked",
    ]
    employed = (
        Survey(spark, data_dir)
        .people("escolaridade_desc", keep=hours_exprs)
        .filter(
            f"usual BETWEEN 1 AND {HOURS_IN_A_WEEK} AND worked BETWEEN 0 AND {HOURS_IN_A_WEEK}"
        )
        .selectExpr("*", f"{is_true(SYMPTOMATIC.condition)} AS sintomatico")
    )
    usual_hours = Total("horas_habituais", "sum(usual)")
    lost_hours = Total("horas_perdidas", "sum(greatest(usual - worked, 0))")
    return aggregate_measures(
        employed,
        [PERIOD, "escolaridade_desc", "sintomatico"],
        [
            Total("ocupados", "count(*)"),
            Total("afastados", "count_if(worked = 0)"),
            usual_hours,
            lost_hours,
            Rate("pct_horas_perdidas", lost_hours, usual_hours),
        ],
    )


def _load_earners(spark: SparkSession, data_dir: str, *descriptions: str) -> DataFrame:
    people = Survey(spark, data_dir).people(*descriptions, keep=[_EARNINGS])
    return people.filter(f"{WORKED.condition} AND earnings > 0")
