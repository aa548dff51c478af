"""Household income mart covering earnings and seven other income sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavemart.functions.codes import all_not_null, long_code
from wavemart.functions.rates import percentage
from wavemart.functions.sql import literal, stack
from wavemart.health.questionnaire import (
    EARNINGS,
    HOUSEHOLD_KEY,
    OTHER_INCOME,
    PERIOD,
    RECORD_KEY,
    REGION,
)
from wavemart.operators.conform import add_descriptions
from wavemart.plans.lake import Lake
from wavemart.plans.survey import Survey
from wavemart.sources.layers import read_layer, write_table

INCOME_SOURCES = (EARNINGS, *OTHER_INCOME)


def household_income_mart(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each household's monthly income and return a breakdown by month, region and source.

    A household is dependent on a source if it provides more than half of the household's income.
    """
    path = Lake(spark, out).path("household_income")
    household_incomes = _aggregate_household_incomes(Survey(spark, data_dir))
    write_table(household_incomes, path, PERIOD)

    agg_exprs = ["count(*) AS households", "sum(income) AS income"]
    for source in INCOME_SOURCES:
        agg_exprs += [
            f"count_if({source} > 0) AS receiving_{source}",
            f"count_if(2 * {source} > income) AS dependent_{source}",
            f"sum({source}) AS {source}",
        ]
    stored = read_layer(spark, path, household_incomes.schema, PERIOD)
    regional_totals = stored.groupBy(PERIOD, REGION.name).agg(*map(F.expr, agg_exprs))
    stack_rows = (
        [literal(s), f"receiving_{s}", f"dependent_{s}", s] for s in INCOME_SOURCES
    )
    columns = ["fonte", "receiving", "dependent", "amount"]
    share = percentage(
        "CAST(amount AS DECIMAL(20, 0))", "CAST(income AS DECIMAL(20, 0))"
    )
    return regional_totals.selectExpr("*", stack(columns, stack_rows)).selectExpr(
        PERIOD,
        REGION.name,
        "fonte",
        "households",
        *columns[1:],
        f"{share} AS pct_income",
    )


def _aggregate_household_incomes(survey: Survey) -> DataFrame:
    """Return the region, member count, income by source and total for each household and month.

    Repeat interviews are deduplicated to the latest record. Earnings are individual and are summed.
    Other income is reported per household and repeated for each member, so the maximum is used.
    """
    amount_exprs = [
        f"greatest(0L, {long_code(source)}) AS {source}" for source in INCOME_SOURCES
    ]
    people = survey.people(keep=[RECORD_KEY, *HOUSEHOLD_KEY, "a001", *amount_exprs])
    fallback_key = F.expr(f"IF(a001 IS NULL, {RECORD_KEY}, NULL) AS unnumbered")
    by_person = people.filter(all_not_null(HOUSEHOLD_KEY)).groupBy(
        PERIOD, *HOUSEHOLD_KEY, "a001", fallback_key
    )
    latest_values = (
        F.max_by(name, RECORD_KEY).alias(name)
        for name in (RECORD_KEY, "uf", *INCOME_SOURCES)
    )
    members = by_person.agg(*latest_values)
    households = members.groupBy(PERIOD, *HOUSEHOLD_KEY).agg(
        F.min_by("uf", RECORD_KEY).alias("uf"),
        F.count("*").alias("members"),
        F.sum(EARNINGS).alias(EARNINGS),
        *(F.max(source).alias(source) for source in OTHER_INCOME),
    )
    return add_descriptions(households, [REGION], survey.codebook([REGION])).selectExpr(
        PERIOD,
        *HOUSEHOLD_KEY,
        REGION.name,
        "members",
        *INCOME_SOURCES,
        f"{' + '.join(INCOME_SOURCES)} AS income",
    )
