"""Household and person counts, outcomes and panel analysis across months.

Records are first aggregated to one row per household or person and month. Any later grouping by
household or person is therefore bounded in size by the number of months.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavemart.functions.codes import all_not_null, bit_mask, is_true, long_code
from wavemart.functions.rates import percentage
from wavemart.functions.sql import literal, over_clause, stack
from wavemart.health.indicators import HEADLINE_INDICATORS, SYMPTOMATIC
from wavemart.health.questionnaire import HOUSEHOLD_KEY, PERIOD, PERSON_KEY, RECORD_KEY
from wavemart.operators.measures import Rate, Total, aggregate_measures
from wavemart.plans.lake import prepare_derived_raw_path
from wavemart.plans.survey import Survey
from wavemart.sources.layers import read_layer, write_table

MAX_HOUSEHOLD_SIZE_BUCKET = 6

# 2^14 buckets per sketch gives a standard error under 1%, and negligible error at low cardinality.
HLL_PRECISION = 14


def get_household_members(
    survey: Survey, *exprs: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Return deduplicated valid records with their month, household key and ``exprs`` columns."""
    people = survey.people(keep=[RECORD_KEY, *HOUSEHOLD_KEY, *keep]).filter(
        all_not_null(HOUSEHOLD_KEY)
    )
    return people.selectExpr(RECORD_KEY, PERIOD, *HOUSEHOLD_KEY, *exprs).distinct()


def household_symptom_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count households with cases and compute the secondary attack rate by month and size."""
    households = (
        get_household_members(
            Survey(spark, data_dir), f"{is_true(SYMPTOMATIC.condition)} AS ill"
        )
        .groupBy(PERIOD, *HOUSEHOLD_KEY)
        .agg(F.expr("count(*) AS size"), F.expr("count_if(ill) AS cases"))
        .selectExpr(
            "*", f"CAST(least(size, {MAX_HOUSEHOLD_SIZE_BUCKET}) AS INT) AS size_class"
        )
    )
    secondary_cases = Total("further_cases", "sum(IF(cases > 0, cases - 1, 0))")
    household_contacts = Total("housemates", "sum(IF(cases > 0, size - 1, 0))")
    return aggregate_measures(
        households,
        [PERIOD, "size_class"],
        [
            Total("households", "count(*)"),
            Total("with_case", "count_if(cases > 0)"),
            Total("with_several", "count_if(cases > 1)"),
            Rate("pct_secondary", secondary_cases, household_contacts),
        ],
    )


def panel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transitions in illness, work and aid status between consecutive interviews."""
    person_window = over_clause(PERSON_KEY, [PERIOD])
    transitions = (
        Survey(spark, data_dir)
        .people(keep=[RECORD_KEY, *PERSON_KEY])
        .filter(all_not_null(PERSON_KEY))
        .groupBy(*PERSON_KEY, PERIOD)
        .agg(
            F.expr(
                f"max_by({bit_mask(indicator.condition for indicator in HEADLINE_INDICATORS)}, {RECORD_KEY}) AS states"
            )
        )
        .selectExpr(
            f"{PERIOD} AS from_month",
            f"lead({PERIOD}) {person_window} AS to_month",
            "states AS from_states",
            f"lead(states) {person_window} AS to_states",
        )
        .filter("to_month IS NOT NULL")
        .groupBy("from_month", "to_month", "from_states", "to_states")
        .agg(F.expr("count(*) AS persons"))
    )
    stack_rows = (
        [
            literal(indicator.name),
            f"getbit(from_states, {bit}) = 1",
            f"getbit(to_states, {bit}) = 1",
        ]
        for bit, indicator in enumerate(HEADLINE_INDICATORS)
    )
    origin_keys = ["indicador", "from_month", "to_month", "from_state"]
    return (
        transitions.selectExpr(
            "*", stack(["indicador", "from_state", "to_state"], stack_rows)
        )
        .groupBy(*origin_keys, "to_state")
        .agg(F.expr("sum(persons) AS persons"))
        .selectExpr("*", f"sum(persons) {over_clause(origin_keys)} AS base")
        .selectExpr(
            *origin_keys,
            "to_state",
            "persons",
            f"{percentage('persons', 'base')} AS pct",
        )
    )


def panel_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained households by entry cohort and month, and those with no missed months."""
    visits = (
        Survey(spark, data_dir)
        .raw.filter(all_not_null(HOUSEHOLD_KEY))
        .groupBy(*HOUSEHOLD_KEY)
        .agg(F.expr(f"sort_array(collect_set({PERIOD})) AS months"))
        .selectExpr("months[0] AS cohort", f"posexplode(months) AS (visit, {PERIOD})")
        .groupBy("cohort", PERIOD, "visit")
        .agg(F.expr("count(*) AS households"))
    )
    # At most one row per (cohort, month, visit) remains, so an unpartitioned window can rank months.
    cohort_window = over_clause(["cohort"])
    return (
        visits.selectExpr("*", f"dense_rank() {over_clause([], [PERIOD])} AS month_no")
        .selectExpr(
            "*",
            f"month_no - min(month_no) {cohort_window} AS months_since",
            f"sum(IF(visit = 0, households, 0)) {cohort_window} AS entered",
        )
        .groupBy("cohort", PERIOD, "entered")
        .agg(
            F.expr("sum(households) AS households"),
            F.expr("sum(IF(visit = months_since, households, 0)) AS unbroken"),
        )
        .selectExpr(
            "cohort",
            PERIOD,
            "households",
            "unbroken",
            f"{percentage('households', 'entered')} AS pct_retained",
        )
    )


def approx_distinct_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct households and persons across all months, by state code and overall.

    One pass builds HyperLogLog sketches by state; the overall row is their union.
    """
    entity_keys = {"households": HOUSEHOLD_KEY, "persons": PERSON_KEY}
    state_sketches = (
        Survey(spark, data_dir)
        .raw.filter(all_not_null(PERSON_KEY))
        .groupBy(F.expr(f"{long_code('uf')} AS uf"))
        .agg(
            F.expr("count(*) AS row_count"),
            *(
                F.expr(
                    f"hll_sketch_agg(xxhash64({', '.join(key)}), {HLL_PRECISION}) AS {name}"
                )
                for name, key in entity_keys.items()
            ),
        )
    )
    by_state = state_sketches.selectExpr(
        "FALSE AS is_total",
        "uf",
        "row_count",
        *(f"{_hll_estimate_expr(name)} AS {name}" for name in entity_keys),
    )
    overall = state_sketches.selectExpr(
        "TRUE AS is_total",
        "CAST(NULL AS INT) AS uf",
        "coalesce(sum(row_count), 0) AS row_count",
        *(
            f"{_hll_estimate_expr(f'hll_union_agg({name})')} AS {name}"
            for name in entity_keys
        ),
    )
    return by_state.unionByName(overall)


def household_sample(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write all raw rows of a deterministic household sample; count them by household and month.

    Sampling uses only a seeded hash of the household key, so it needs no shuffle and is stable as
    months are added. Rows are written as the raw layer of ``out``, making it a valid data directory.
    """
    survey = Survey(spark, data_dir)
    raw = survey.raw_as_stored()
    path = prepare_derived_raw_path(survey, out, "household_sample")
    hash_fraction = f"shiftrightunsigned(xxhash64({seed}L, {', '.join(HOUSEHOLD_KEY)}), 11) / {2**53}D"
    sampled = raw.filter(
        f"{all_not_null(HOUSEHOLD_KEY)} AND {hash_fraction} < {literal(float(share))}"
    )
    write_table(sampled, path, PERIOD)
    stored = read_layer(spark, path, raw.schema, PERIOD)
    return stored.groupBy(*HOUSEHOLD_KEY, PERIOD).agg(F.expr("count(*) AS row_count"))


def _hll_estimate_expr(sketch: str) -> str:
    # A sketch built by a single task gives an order-dependent estimate. A self-union forces it to
    # use only the bucket values, so the result is independent of input order and partitioning.
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"
