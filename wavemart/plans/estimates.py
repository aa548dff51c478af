"""Population estimates: survey weights, standard errors and smoothed rates."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavemart.functions.codes import all_not_null, parse_weight
from wavemart.functions.rates import percentage
from wavemart.functions.sql import is_in, literal, over_clause, stack
from wavemart.health import indicators as on
from wavemart.health.questionnaire import (
    AGE_BANDS,
    FINAL_WEIGHT,
    IS_KNOWN_STATE,
    PERIOD,
    STRATUM,
)
from wavemart.operators.conform import add_descriptions
from wavemart.operators.estimation import (
    cluster_bootstrap,
    rake,
    empirical_bayes_rates,
    stratified_rates,
)
from wavemart.operators.measures import PEOPLE, Indicator, Rate, Total
from wavemart.plans.survey import Survey

RAKING_SWEEPS = 20
POPULATION_CELL_KEYS = ["uf", "sexo", "faixa_etaria"]

_WEIGHT = f"{parse_weight(FINAL_WEIGHT)} AS peso"
_SAMPLE_ROWS = replace(PEOPLE, name="sample_rows")
_ESTIMATED_POPULATION = Total("est_pessoas", "sum(peso)")


def weighted_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate population totals and rates by month and state code from rows with a valid weight."""
    rates = [
        _weighted_rate(indicator, indicator.rate.name)
        for indicator in on.HEADLINE_INDICATORS
    ]
    measures = [
        _SAMPLE_ROWS,
        _ESTIMATED_POPULATION,
        _weighted_count(on.SYMPTOMATIC),
        *rates,
    ]
    survey = Survey(spark, data_dir)
    return survey.summary(
        [PERIOD, "uf"], measures, keep=[_WEIGHT], where="peso IS NOT NULL"
    )


def weighting_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published, unweighted rates with weighted rates by month and region.

    Both rates use only rows with a valid weight. ``effective_rows`` is Kish's effective sample
    size: the number of equally weighted rows that would give the same precision.
    """
    measures = [
        _SAMPLE_ROWS,
        _ESTIMATED_POPULATION,
        Total("squares", "sum(peso * peso)"),
    ]
    stack_rows = []
    for indicator in on.HEADLINE_INDICATORS:
        rates = [
            replace(indicator.rate, digits=None),
            _weighted_rate(indicator, f"weighted_{indicator.name}"),
        ]
        measures += rates
        stack_rows.append([literal(indicator.name), *(rate.name for rate in rates)])
    return (
        Survey(spark, data_dir)
        .summary([PERIOD, "regiao"], measures, keep=[_WEIGHT], where="peso IS NOT NULL")
        .selectExpr(
            PERIOD,
            "regiao",
            "sample_rows",
            "try_divide(est_pessoas * est_pessoas, squares) AS effective_rows",
            stack(["indicador", "pct_unweighted", "pct_weighted"], stack_rows),
        )
        .selectExpr("*", "pct_unweighted - pct_weighted AS bias_pp")
    )


def design_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted monthly rates with standard errors for the stratified cluster design."""
    people = Survey(spark, data_dir).people(keep=[_WEIGHT, STRATUM, "upa"])
    indicators = (on.FEVER, on.SOUGHT_CARE, on.WORKED, on.EMERGENCY_AID)
    return stratified_rates(
        people.filter(all_not_null(["peso", STRATUM, "upa"])),
        [PERIOD],
        STRATUM,
        "upa",
        "peso",
        {indicator.name: indicator.condition for indicator in indicators},
    )


def bootstrap_rate_errors(
    spark: SparkSession, data_dir: str, resamples: int = 1_000, seed: int = 0
) -> DataFrame:
    """Compute regional symptomatic rates with cluster bootstrap standard errors and 95% intervals."""
    people = (
        Survey(spark, data_dir).people("regiao", keep=["upa"]).filter("upa IS NOT NULL")
    )
    rates = cluster_bootstrap(
        people, [PERIOD, "regiao"], "upa", on.SYMPTOMATIC.condition, resamples, seed
    )
    return rates.withColumnRenamed("pct", on.SYMPTOMATIC.rate.name)


def age_standardised_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crude and nationally age-standardised symptomatic rates for each known state."""
    survey = Survey(spark, data_dir)
    standard_population = (
        survey.table("population")
        .filter(is_in("faixa_etaria", AGE_BANDS.labels))
        .groupBy("faixa_etaria")
        .agg(F.expr("sum(habitantes) AS standard"))
    )
    keys = [PERIOD, "uf", "nome_uf", "faixa_etaria"]
    band_counts = survey.summary(keys, [PEOPLE, on.SYMPTOMATIC.count]).filter(
        IS_KNOWN_STATE
    )
    crude_rate = percentage("sum(qtd_sintomaticos)", "sum(total_pessoas)", digits=None)
    band_rate = percentage("qtd_sintomaticos", "total_pessoas", digits=None)
    standardised_rate = f"try_divide(sum({band_rate} * standard), sum(standard))"
    return (
        band_counts.join(standard_population, "faixa_etaria", "left")
        .groupBy(PERIOD, "uf")
        .agg(
            F.expr("sum(total_pessoas) AS total_pessoas"),
            F.expr("CAST(count(*) AS INT) AS bands"),
            F.expr(f"{crude_rate} AS pct_crude"),
            F.expr(f"{standardised_rate} AS pct_standardised"),
        )
    )


def raked_weights(
    spark: SparkSession, data_dir: str, sweeps: int = RAKING_SWEEPS
) -> DataFrame:
    """Rake each month's sample weights to the population margins by state, sex and age band."""
    cells = _build_population_grid(Survey(spark, data_dir), [PEOPLE])
    raked = rake(
        cells, [PERIOD], POPULATION_CELL_KEYS, PEOPLE.name, "habitantes", sweeps
    )
    return raked.selectExpr(PERIOD, *POPULATION_CELL_KEYS, PEOPLE.name, "weight")


def small_area_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smoothed symptom and hospitalisation rates by month, state, sex and age band.

    Empirical Bayes shrinkage pools each cell with its month, age band and sex, region and state,
    and the same cell in other months, to the extent the data support. Unsampled cells also get an
    estimate. ``pct_direct`` is the cell's observed rate, and ``est_pessoas`` is the estimated
    number of affected residents.
    """
    survey = Survey(spark, data_dir)
    indicators = (on.SYMPTOMATIC, on.HOSPITALISED)
    grid = _build_population_grid(
        survey, [PEOPLE, *(indicator.count for indicator in indicators)]
    )
    geo_descriptions = survey.profile.describing(["nome_uf", "regiao"])
    cells = add_descriptions(
        grid, geo_descriptions, survey.codebook(geo_descriptions)
    ).selectExpr(
        PERIOD,
        "uf",
        "nome_uf",
        "regiao",
        "sexo",
        "faixa_etaria",
        "habitantes",
        PEOPLE.name,
        stack(
            ["indicador", "qtd"],
            (
                [literal(indicator.name), indicator.count.name]
                for indicator in indicators
            ),
        ),
    )
    pooling_levels = [
        [PERIOD],
        ["sexo", "faixa_etaria"],
        ["regiao", PERIOD],
        ["uf"],
        ["uf", PERIOD],
        POPULATION_CELL_KEYS,
        [*POPULATION_CELL_KEYS, PERIOD],
    ]
    return empirical_bayes_rates(
        cells, ["indicador"], "qtd", PEOPLE.name, pooling_levels
    ).selectExpr(
        *cells.columns,
        f"{percentage('qtd', PEOPLE.name, digits=None)} AS pct_direct",
        "pct_estimate",
        "ci_low",
        "ci_high",
        "habitantes * pct_estimate / 100 AS est_pessoas",
    )


def compute_weighted_rates(
    survey: Survey, keys: Sequence[str], indicators: Sequence[Indicator]
) -> DataFrame:
    """Compute unrounded ``pct_<name>_weighted`` for each indicator from rows with a valid weight."""
    rates = [
        _weighted_rate(indicator, f"{indicator.rate.name}_weighted")
        for indicator in indicators
    ]
    return survey.summary(keys, rates, keep=[_WEIGHT], where="peso IS NOT NULL")


def _weighted_count(indicator: Indicator) -> Total:
    return Total(f"est_{indicator.name}", f"sum(IF({indicator.condition}, peso, 0))")


def _weighted_rate(indicator: Indicator, name: str) -> Rate:
    return Rate(name, _weighted_count(indicator), _ESTIMATED_POPULATION, digits=None)


def _build_population_grid(survey: Survey, totals: list[Total]) -> DataFrame:
    """Return totals for every surveyed month and populated cell, zero-filling unsampled cells.

    The grid has as many rows per month as the population table.
    """
    total_names = [total.name for total in totals]
    population = survey.table("population").filter("habitantes > 0")
    sample_totals = survey.summary([PERIOD, *POPULATION_CELL_KEYS], totals)
    by_month_expr = f"map_from_entries(collect_list(struct({PERIOD}, struct({', '.join(total_names)}))))"
    cell_totals = sample_totals.groupBy(*POPULATION_CELL_KEYS).agg(
        F.expr(f"{by_month_expr} AS by_month")
    )
    all_months_expr = (
        f"array_distinct(flatten(collect_set(map_keys(by_month)) {over_clause([])}))"
    )
    return (
        population.join(cell_totals, POPULATION_CELL_KEYS, "left")
        .selectExpr("*", f"{all_months_expr} AS months")
        .selectExpr("*", f"explode(months) AS {PERIOD}")
        .selectExpr(
            PERIOD,
            "CAST(uf AS INT) AS uf",
            "sexo",
            "faixa_etaria",
            "habitantes",
            *(
                f"coalesce(by_month[{PERIOD}].{name}, 0) AS {name}"
                for name in total_names
            ),
        )
    )
