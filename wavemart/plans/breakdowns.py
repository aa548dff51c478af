"""Aggregations that the marts cannot serve because they need other keys or joint conditions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavemart.functions.codes import any_of, bit_mask, code, is_true, says_yes
from wavemart.functions.rates import percentage
from wavemart.functions.sql import literal, over_clause, stack
from wavemart.health import indicators as on
from wavemart.health.questionnaire import (
    ALL_SYMPTOMS,
    CARE_PLACES,
    CHRONIC_DISEASES,
    PERIOD,
    TEST_RESULTS,
    TESTED,
    WEEK,
)
from wavemart.operators.measures import (
    PEOPLE,
    Indicator,
    Rate,
    Total,
    roll_up,
    aggregate_measures,
)
from wavemart.operators.patterns import cluster_patterns, compute_subset_totals
from wavemart.plans.survey import Survey

_SYMPTOMATIC_MEASURES = (PEOPLE, on.SYMPTOMATIC.count, on.SYMPTOMATIC.rate)
_ROW_COUNT = Total("qtd", PEOPLE.aggregate)


def weekly_symptom_trend(
    spark: SparkSession, data_dir: str, weeks: int = 4
) -> DataFrame:
    """Compute the symptomatic rate by region and interview week, and a rolling ``weeks`` rate."""
    weekly_df = Survey(spark, data_dir).summary(
        ["regiao", PERIOD, "semana"],
        _SYMPTOMATIC_MEASURES,
        keep=[f"{code(WEEK)} AS semana"],
        where="semana IN (1, 2, 3, 4)",
    )
    window = over_clause(["regiao"], [PERIOD, "semana"], f"ROWS {weeks - 1} PRECEDING")
    rolling_df = weekly_df.selectExpr(
        "*",
        f"sum(qtd_sintomaticos) {window} AS cases",
        f"sum(total_pessoas) {window} AS people",
    )
    return rolling_df.selectExpr(
        *weekly_df.columns, f"{percentage('cases', 'people')} AS pct_moving"
    )


def symptoms_by_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly symptomatic rate by education, by race and by area type in long format."""
    label_cols = {
        name: f"{name}_desc" for name in ("escolaridade", "cor_raca", "tipo_area")
    }
    counts = [PEOPLE, on.SYMPTOMATIC.count]
    summary_df = Survey(spark, data_dir).summary([PERIOD, *label_cols.values()], counts)
    stack_rows = ([literal(name), label_col] for name, label_col in label_cols.items())
    long_df = summary_df.selectExpr("*", stack(["dimensao", "categoria"], stack_rows))
    return roll_up(
        long_df, counts, [PERIOD, "dimensao", "categoria"], _SYMPTOMATIC_MEASURES
    )


def indicator_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube the main counts by month, region, age band and sex. A null key marks a subtotal.

    The data is aggregated first, so the cube's 16x expansion does not apply to respondent rows.
    """
    keys = [PERIOD, "regiao", "faixa_etaria", "sexo_desc"]
    indicators = (on.SYMPTOMATIC, on.HOSPITALISED, on.WORKED, on.EMERGENCY_AID)
    counts = [PEOPLE, *(indicator.count for indicator in indicators)]
    summary_df = Survey(spark, data_dir).summary(keys, counts)
    cube_df = summary_df.cube(*keys).agg(
        *(F.expr(f"sum({m.name}) AS {m.name}") for m in counts)
    )
    rate_expr = percentage(on.SYMPTOMATIC.count.name, PEOPLE.name)
    return cube_df.selectExpr("*", f"{rate_expr} AS {on.SYMPTOMATIC.rate.name}")


def conditional_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conditional rates by month and region.

    Each numerator only counts respondents in its denominator, so no rate exceeds 100%.
    """
    rates = {
        "remoto_entre_ocupados": (on.REMOTE, on.WORKED),
        "procurou_entre_sintomaticos": (on.SOUGHT_CARE, on.SYMPTOMATIC),
        "internado_entre_sintomaticos": (on.HOSPITALISED, on.SYMPTOMATIC),
        "trabalhou_entre_sintomaticos": (on.WORKED, on.SYMPTOMATIC),
    }
    numerators = {
        name: outcome.among(base, name).count for name, (outcome, base) in rates.items()
    }
    counts = [on.WORKED.count, on.SYMPTOMATIC.count, *numerators.values()]
    stack_rows = (
        [literal(name), base.count.name, numerators[name].name]
        for name, (_, base) in rates.items()
    )
    return (
        Survey(spark, data_dir)
        .summary([PERIOD, "regiao"], counts)
        .selectExpr(PERIOD, "regiao", stack(["indicador", "base", "qtd"], stack_rows))
        .selectExpr("*", f"{percentage('qtd', 'base')} AS pct")
    )


def hospitalisation_by_chronic_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute care-seeking and hospitalisation rates among symptomatic respondents.

    Results are grouped by age band and number of chronic diseases (0, 1 or 2+).
    """
    chronic_mask = bit_mask(map(says_yes, CHRONIC_DISEASES))
    symptomatic_count = Total(on.SYMPTOMATIC.count.name, PEOPLE.aggregate)
    outcomes = (on.SOUGHT_CARE, on.HOSPITALISED)
    return Survey(spark, data_dir).summary(
        ["faixa_etaria", "diseases"],
        [
            symptomatic_count,
            *(outcome.count for outcome in outcomes),
            *(
                Rate(outcome.rate.name, outcome.count, symptomatic_count)
                for outcome in outcomes
            ),
        ],
        keep=[f"least(bit_count({chronic_mask}), 2) AS diseases"],
        where=on.SYMPTOMATIC.condition,
    )


def positivity_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute testing counts and the test positivity rate by month and region.

    The symptomatic rate alone cannot distinguish the epidemic from other illnesses. A respondent
    is positive if any test was positive, and has a result if any test was positive or negative.
    """
    tested = Indicator("testados", "tested")
    any_positive = any_of(TEST_RESULTS, 1)
    any_negative = any_of(TEST_RESULTS, 2)
    has_result = Indicator(
        "com_resultado", f"tested AND ({any_positive} OR {any_negative})"
    )
    positive = Indicator("positivos", f"tested AND {any_positive}")
    return Survey(spark, data_dir).summary(
        [PERIOD, "regiao"],
        [
            PEOPLE,
            *(indicator.count for indicator in (tested, has_result, positive)),
            tested.rate,
            Rate("pct_positividade", positive.count, has_result.count),
            Rate(
                "pct_testados_entre_sintomaticos",
                tested.among(on.SYMPTOMATIC, "testados_sintomaticos").count,
                on.SYMPTOMATIC.count,
            ),
        ],
        keep=[
            f"{says_yes(TESTED)} AS tested",
            *(f"{code(result_col)} AS {result_col}" for result_col in TEST_RESULTS),
        ],
    )


def care_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count care seekers by place of care, month and insurance status to estimate service demand.

    ``base`` is the number of respondents who sought care. Each may have visited several places.
    """
    place_counts = {
        question: Indicator(question, question).count for question in CARE_PLACES
    }
    sought_care_df = (
        Survey(spark, data_dir)
        .people(
            keep=[f"{says_yes(question)} AS {question}" for question in CARE_PLACES]
        )
        .filter(on.SOUGHT_CARE.condition)
        .selectExpr("*", f"{is_true(on.INSURED.condition)} AS com_plano")
    )
    visits_df = aggregate_measures(
        sought_care_df, [PERIOD, "com_plano"], [PEOPLE, *place_counts.values()]
    )
    stack_rows = (
        [literal(CARE_PLACES[key]), PEOPLE.name, count.name]
        for key, count in place_counts.items()
    )
    long_df = visits_df.selectExpr(
        PERIOD, "com_plano", stack(["local", "base", "qtd"], stack_rows)
    )
    return long_df.selectExpr("*", f"{percentage('qtd', 'base')} AS pct")


def symptom_combinations(
    spark: SparkSession, data_dir: str, min_percent: int = 1
) -> DataFrame:
    """Find frequent itemsets of the 13 symptoms, with their hospitalisation counts and rates.

    ``min_percent`` is the minimum support, as a percentage of respondents with any symptom.
    """
    totals = [_ROW_COUNT, on.HOSPITALISED.count]
    patterns_df = _symptom_patterns(spark, data_dir, totals)
    itemsets_df = compute_subset_totals(
        patterns_df, len(ALL_SYMPTOMS), [total.name for total in totals]
    )
    name_exprs = ", ".join(
        f"IF((subset & {1 << ALL_SYMPTOMS.index(symptom)}) > 0, {literal(symptom)}, NULL)"
        for symptom in sorted(ALL_SYMPTOMS)
    )
    return (
        itemsets_df.selectExpr("*", f"max(qtd) {over_clause([])} AS base")
        .filter(f"subset > 0 AND 100 * qtd >= {min_percent} * base")
        .selectExpr(
            f"concat_ws('+', {name_exprs}) AS symptoms",
            "bit_count(subset) AS size",
            "qtd",
            "qtd_internados",
            f"{percentage('qtd', 'base')} AS pct_base",
            f"{percentage('qtd_internados', 'qtd')} AS pct_internados",
        )
    )


def symptom_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster the observed patterns of the 13 symptoms, as bit strings, into clinical profiles."""
    patterns_df = _symptom_patterns(spark, data_dir, [_ROW_COUNT])
    bit_string = f"reverse(lpad(bin(pattern), {len(ALL_SYMPTOMS)}, '0'))"
    clustered_df = cluster_patterns(patterns_df, len(ALL_SYMPTOMS), clusters)
    return clustered_df.selectExpr(f"{bit_string} AS pattern", "qtd", "cluster")


def _symptom_patterns(
    spark: SparkSession, data_dir: str, totals: list[Total]
) -> DataFrame:
    pattern_expr = f"{bit_mask(map(says_yes, ALL_SYMPTOMS))} AS pattern"
    patterns_df = Survey(spark, data_dir).summary(
        ["pattern"], totals, keep=[pattern_expr]
    )
    # A filter on the pattern alone would be pushed down to the scan and read all 13 answers twice.
    return patterns_df.filter("pattern * qtd > 0")
