"""Standard reports: trends, comparisons and rankings over the six marts.

A report's ``source`` is either a data directory or a
:class:`~wavemart.plans.published.Published`. For a database, or a lake that has released
the required mart, the report rolls up that mart, so a lake and its database return the same rows.
For any other directory, it aggregates only the raw columns it needs.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wavemart.functions.rates import delta_pp
from wavemart.functions.sql import literal, over_clause, stack
from wavemart.health import indicators as on
from wavemart.health import marts
from wavemart.health.marts import MONTH, STATE
from wavemart.health.questionnaire import (
    IS_KNOWN_STATE,
    NOVEMBER,
    OCTOBER,
    PERIOD,
    SEPTEMBER,
)
from wavemart.operators.audit import count_table_rows
from wavemart.operators.compare import (
    filter_periods,
    add_period_change,
    pivot_indicators,
    pivot_periods,
)
from wavemart.operators.measures import PEOPLE, Indicator, Mart, Measure, Rate, roll_up
from wavemart.operators.ranking import rank_by, top_k
from wavemart.plans.published import Published
from wavemart.plans.survey import Source, Survey

QUARTER = (SEPTEMBER, OCTOBER, NOVEMBER)

_SYMPTOMATIC_MEASURES = (PEOPLE, on.SYMPTOMATIC.count, on.SYMPTOMATIC.rate)
_PCT_SYMPTOMATIC = on.SYMPTOMATIC.rate.name


def mart_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in each of the six marts."""
    mart_dfs = _read_stored_marts(spark, source, marts.MARTS)
    if mart_dfs:
        return count_table_rows(
            {mart.name: df for mart, df in zip(marts.MARTS, mart_dfs)}
        )
    cells_df = Survey(spark, source).summary(marts.CELLS.keys, [PEOPLE])
    counts_df = cells_df.selectExpr(
        *(
            f"count(DISTINCT struct({', '.join(mart.keys)})) AS {mart.name}"
            for mart in marts.MARTS
        )
    )
    rows = ([literal(mart.name), mart.name] for mart in marts.MARTS)
    return counts_df.selectExpr(stack(["tabela", "linhas"], rows))


def loaded_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return the loaded months and the number of people in each."""
    return _summarise_by_month(spark, source, [PEOPLE])


def fever_by_period(spark: SparkSession, source: Source) -> DataFrame:
    """Count people and fever cases per month."""
    counts = [replace(PEOPLE, name="total"), replace(on.FEVER.count, name="febre")]
    return summary(spark, source, marts.MONTHLY, [PERIOD], counts).orderBy(PERIOD)


def symptom_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly rates of each symptom and of hospitalisation."""
    rates = _get_rates(on.SYMPTOMATIC, *on.SYMPTOMS, on.HOSPITALISED)
    return _summarise_by_month(spark, source, [PEOPLE, *rates, on.HOSPITAL_RATIO])


def symptom_trend_short(spark: SparkSession, source: Source) -> DataFrame:
    """Return the main symptom rates for charting, in month order with only the month name."""
    rates = _get_rates(
        on.SYMPTOMATIC, on.FEVER, on.COUGH, on.HARD_BREATHING, on.LOST_SMELL
    )
    return _summarise_by_month(spark, source, [*rates, on.HOSPITAL_RATIO]).drop(PERIOD)


def symptom_monthly_change(spark: SparkSession, source: Source) -> DataFrame:
    """Return the month-over-month symptomatic rate change, in percentage points and percent."""
    monthly_df = summary(spark, source, marts.MONTHLY, MONTH, [on.SYMPTOMATIC.rate])
    return (
        add_period_change(monthly_df, PERIOD, _PCT_SYMPTOMATIC)
        .drop("mes_anterior")
        .orderBy(PERIOD)
    )


def symptoms_by_age(spark: SparkSession, source: Source) -> DataFrame:
    """Return the symptomatic rate by age band over all months, highest first."""
    by_age_df = summary(
        spark, source, marts.SYMPTOMS, ["faixa_etaria"], _SYMPTOMATIC_MEASURES
    )
    return rank_by(by_age_df, _PCT_SYMPTOMATIC, ["faixa_etaria"])


def symptoms_by_sex(spark: SparkSession, source: Source) -> DataFrame:
    """Return the symptomatic rate by sex over all months, highest first."""
    by_sex_df = summary(
        spark, source, marts.SYMPTOMS, ["sexo_desc"], _SYMPTOMATIC_MEASURES
    )
    return rank_by(by_sex_df, _PCT_SYMPTOMATIC, ["sexo_desc"])


def symptoms_by_region_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return the symptomatic rate by month and region."""
    regions_df = summary(
        spark, source, marts.REGIONAL, [*MONTH, "regiao"], _SYMPTOMATIC_MEASURES
    )
    return regions_df.orderBy(PERIOD, "regiao")


def region_period_delta(
    spark: SparkSession, source: Source, earlier: str = OCTOBER, later: str = NOVEMBER
) -> DataFrame:
    """Rank regions by symptomatic rate increase between two months (``pct_out``, ``pct_nov``)."""
    periods = {"pct_out": earlier, "pct_nov": later}
    regions_df = _compare_periods(spark, source, ["regiao"], on.SYMPTOMATIC, periods)
    return rank_by(regions_df, "delta_pp", ["regiao"])


def region_alerts(
    spark: SparkSession,
    source: Source,
    earlier: str = OCTOBER,
    later: str = NOVEMBER,
    red_from: float = 0.30,
) -> DataFrame:
    """Assign regional alerts: red for a rise of at least ``red_from`` points, yellow for less."""
    return region_period_delta(spark, source, earlier, later).selectExpr(
        "*",
        f"CASE WHEN delta_pp >= {literal(float(red_from))} THEN 'red' "
        "WHEN delta_pp > 0 THEN 'yellow' WHEN delta_pp <= 0 THEN 'green' END AS alerta",
    )


def region_rates_unrounded(spark: SparkSession, source: Source) -> DataFrame:
    """Return symptomatic and hospitalised rates by month and region, unrounded for reuse."""
    rates = [
        Rate("pct_sint", on.SYMPTOMATIC.count, digits=None),
        Rate("pct_int", on.HOSPITALISED.count, digits=None),
    ]
    keys = [PERIOD, "regiao"]
    return summary(spark, source, marts.REGIONAL, keys, rates).orderBy(*keys)


def care_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly care-seeking and hospitalisation rates.

    The hospitalisation ratio is null when nobody is symptomatic.
    """
    rates = _get_rates(on.SOUGHT_CARE, on.HOSPITALISED.named("internado"))
    return _summarise_by_month(
        spark, source, [*rates, replace(on.HOSPITAL_RATIO, on_zero=None)], marts.CARE
    )


def insurance_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly share of people with health insurance."""
    return _summarise_by_month(spark, source, [on.INSURED.rate], marts.CARE)


def work_by_schooling(spark: SparkSession, source: Source) -> DataFrame:
    """Rank schooling levels by work rate over all months, with remote work and emergency aid."""
    remote_ratio = replace(
        on.REMOTE_RATIO, name="pct_remoto_entre_ocupados", on_zero=None
    )
    measures = [PEOPLE, on.WORKED.rate, remote_ratio, on.EMERGENCY_AID.rate]
    by_schooling_df = summary(
        spark, source, marts.ECONOMY, ["escolaridade_desc"], measures
    )
    return rank_by(by_schooling_df, on.WORKED.rate.name, ["escolaridade_desc"])


def work_aid_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly rates of work, emergency aid and the family benefit."""
    return _summarise_by_month(
        spark, source, _get_rates(on.WORKED, on.EMERGENCY_AID, on.FAMILY_BENEFIT)
    )


def behaviour_by_rate_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up the rate of working while symptomatic, grouping cells by month and contact rates.

    Returns multiple rows per month; use :func:`behaviour_trend` for one row per month.
    """
    contact_rates = _get_rates(*on.CONTACT_LEVELS)
    cell_measures = [PEOPLE, on.WORKING_SYMPTOMATIC.count, *contact_rates]
    cells_df = summary(
        spark, source, marts.BEHAVIOUR, marts.BEHAVIOUR.keys, cell_measures
    )
    keys = [*MONTH, *(rate.name for rate in contact_rates)]
    return roll_up(
        cells_df, cell_measures, keys, [on.WORKING_SYMPTOMATIC.rate]
    ).orderBy(*keys)


def top_working_symptomatic(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Return the top ``k`` cells by rate of working while symptomatic, regardless of cell size."""
    keys = [*MONTH, "regiao", "faixa_etaria", "sexo_desc", "escolaridade_desc"]
    measures = [PEOPLE, on.WORKING_SYMPTOMATIC.count, on.WORKING_SYMPTOMATIC.rate]
    cells_df = summary(spark, source, marts.BEHAVIOUR, keys, measures)
    return top_k(cells_df, on.WORKING_SYMPTOMATIC.rate.name, k, keys)


def behaviour_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly contact rates and the relative change in working while symptomatic."""
    rates = _get_rates(*on.CONTACT_LEVELS, on.WORKING_SYMPTOMATIC)
    monthly_df = summary(spark, source, marts.BEHAVIOUR, MONTH, rates)
    changes_df = add_period_change(monthly_df, PERIOD, on.WORKING_SYMPTOMATIC.rate.name)
    return changes_df.selectExpr(*monthly_df.columns, "variacao_pct").orderBy(PERIOD)


def monthly_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return one dashboard row per month with the main health and economic rates."""
    health_rates = [
        *_get_rates(on.SYMPTOMATIC, on.HOSPITALISED),
        on.HOSPITAL_RATIO,
        on.SOUGHT_CARE.rate,
    ]
    return _summarise_by_month(
        spark, source, [PEOPLE, *health_rates, *_get_rates(on.WORKED, on.EMERGENCY_AID)]
    )


def run_digest(spark: SparkSession, source: Source) -> DataFrame:
    """Return the run summary: people and three headline rates by month name, in month order."""
    return _summarise_by_month(
        spark, source, [PEOPLE, *_get_rates(*on.HEADLINE_INDICATORS)]
    ).drop(PERIOD)


def state_symptom_ranking(
    spark: SparkSession, source: Source, period: str = NOVEMBER
) -> DataFrame:
    """Rank all states by symptomatic rate in one month, highest first."""
    return _rank_states(spark, source, on.SYMPTOMATIC.rate, period)


def state_hospital_ranking(
    spark: SparkSession, source: Source, period: str = NOVEMBER
) -> DataFrame:
    """Rank all states by hospitalisation rate in one month, to three decimals as rates are low."""
    return _rank_states(spark, source, replace(on.HOSPITALISED.rate, digits=3), period)


def top_states(
    spark: SparkSession, source: Source, period: str = NOVEMBER, k: int = 10
) -> DataFrame:
    """Return the top ``k`` known states by symptomatic rate in one month, numbered from 1."""
    states_df = summary(
        spark, source, marts.REGIONAL, STATE, [on.SYMPTOMATIC.rate], [period]
    )
    top_df = top_k(states_df.filter(IS_KNOWN_STATE), _PCT_SYMPTOMATIC, k, ["uf"])
    rank_expr = f"row_number() {over_clause([], [f'{_PCT_SYMPTOMATIC} DESC', 'uf'])}"
    return top_df.selectExpr(f"{rank_expr} AS posicao", "*")


def vulnerable_states(
    spark: SparkSession, source: Source, period: str = NOVEMBER, k: int = 8
) -> DataFrame:
    """Return the ``k`` known states with the lowest insurance rate, with symptom and aid rates."""
    rates = _get_rates(on.INSURED, on.SYMPTOMATIC, on.EMERGENCY_AID)
    states_df = summary(spark, source, marts.REGIONAL, STATE, rates, [period]).filter(
        IS_KNOWN_STATE
    )
    return top_k(states_df, on.INSURED.rate.name, k, ["uf"], lowest_first=True)


def state_aid_growth(
    spark: SparkSession, source: Source, first: str = SEPTEMBER, last: str = NOVEMBER
) -> DataFrame:
    """Rank known states by aid rate increase between two months (``pct_set``, ``pct_nov``)."""
    states_df = _compare_periods(
        spark, source, STATE, on.EMERGENCY_AID, {"pct_set": first, "pct_nov": last}
    )
    return rank_by(states_df.filter(IS_KNOWN_STATE), "delta_pp", ["uf"])


def state_monthly_change(spark: SparkSession, source: Source) -> DataFrame:
    """Return the change in four indicators per known state since its previous month with data."""
    indicators = [on.SYMPTOMATIC, on.SOUGHT_CARE, on.WORKED, on.EMERGENCY_AID]
    states_df = summary(
        spark,
        source,
        marts.REGIONAL,
        ["uf", "nome_uf", PERIOD],
        _get_rates(*indicators),
    )
    rows = ([literal(indicator.name), indicator.rate.name] for indicator in indicators)
    unpivoted_df = states_df.filter(IS_KNOWN_STATE).selectExpr(
        "uf", PERIOD, stack(["indicador", "pct"], rows)
    )
    return add_period_change(unpivoted_df, PERIOD, "pct", ["uf", "indicador"]).drop(
        "pct_mes_anterior"
    )


def state_change_significance(
    spark: SparkSession,
    source: Source,
    earlier: str = OCTOBER,
    later: str = NOVEMBER,
    critical_z: float = 1.96,
) -> DataFrame:
    """Run a two-proportion z-test on each known state's change in symptomatic rate.

    ``n_`` columns count all people and ``k_`` columns count symptomatic people, in the earlier
    (``_out``) and later (``_nov``) month. The months are treated as independent samples.
    """
    counts = [replace(PEOPLE, name="n"), replace(on.SYMPTOMATIC.count, name="k")]
    keys = ["uf", "nome_uf", PERIOD]
    monthly_df = summary(spark, source, marts.REGIONAL, keys, counts, [earlier, later])
    pivoted_df = pivot_periods(
        monthly_df.filter(IS_KNOWN_STATE),
        ["uf"],
        PERIOD,
        "struct(n, k)",
        {"a": earlier, "b": later},
    )
    pooled_rate = "((k_out + k_nov) / (n_out + n_nov))"
    standard_error = (
        f"sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / n_out + 1 / n_nov))"
    )
    return (
        pivoted_df.filter("a IS NOT NULL AND b IS NOT NULL")
        .selectExpr(
            "uf", "a.n AS n_out", "a.k AS k_out", "b.n AS n_nov", "b.k AS k_nov"
        )
        .selectExpr(
            "*", f"try_divide(k_nov / n_nov - k_out / n_out, {standard_error}) AS z"
        )
        .selectExpr(
            "*",
            f"coalesce(abs(z) > {literal(float(critical_z))}, FALSE) AS significant",
        )
    )


def indicator_change(
    spark: SparkSession, source: Source, quarter: Sequence[str] = QUARTER
) -> DataFrame:
    """Pivot the economic indicators over three months and add the change from first to last."""
    indicators = [on.WORKED, on.REMOTE, on.EMERGENCY_AID, on.FAMILY_BENEFIT]
    pivoted_df = _pivot_by_month(spark, source, indicators, quarter)
    return pivoted_df.selectExpr(
        "*", f"{delta_pp('pct_nov', 'pct_set')} AS variacao_pp"
    )


def trend_labels(
    spark: SparkSession,
    source: Source,
    quarter: Sequence[str] = QUARTER,
    tolerance: float = 0.05,
) -> DataFrame:
    """Label each symptom's latest change as rebound, fall or stable within ``tolerance`` points."""
    threshold = literal(float(tolerance))
    return (
        _pivot_by_month(spark, source, [*on.SYMPTOMS, on.SYMPTOMATIC], quarter)
        .selectExpr("*", f"{delta_pp('pct_nov', 'pct_out')} AS delta_pp")
        .selectExpr(
            "*",
            f"CASE WHEN delta_pp > {threshold} THEN 'Retomada' WHEN delta_pp < -{threshold} THEN 'Queda' "
            "WHEN delta_pp IS NOT NULL THEN 'Estável' END AS tendencia",
        )
    )


def summary(
    spark: SparkSession,
    source: Source,
    mart: Mart,
    keys: Sequence[str],
    measures: Sequence[Measure],
    periods: Iterable[str] | None = None,
) -> DataFrame:
    """Aggregate measures of ``mart`` by a subset of its keys, optionally filtering by period."""
    mart_dfs = _read_stored_marts(spark, source, [mart])
    if mart_dfs:
        return roll_up(
            filter_periods(mart_dfs[0], PERIOD, periods), mart.measures, keys, measures
        )
    return Survey(spark, source).summary(keys, measures, periods=periods)


def _read_stored_marts(
    spark: SparkSession, source: Source, wanted: Sequence[Mart]
) -> list[DataFrame] | None:
    if isinstance(source, Published):
        return [source.mart(spark, mart) for mart in wanted]
    release = Survey(spark, source).release()
    if release and all(mart.name in release.tables for mart in wanted):
        return [release.read(spark, mart.name) for mart in wanted]
    return None


def _get_rates(*indicators: Indicator) -> list[Rate]:
    return [indicator.rate for indicator in indicators]


def _summarise_by_month(
    spark: SparkSession,
    source: Source,
    measures: Sequence[Measure],
    mart: Mart = marts.MONTHLY,
) -> DataFrame:
    return summary(spark, source, mart, MONTH, measures).orderBy(PERIOD)


def _rank_states(
    spark: SparkSession, source: Source, rate: Rate, period: str
) -> DataFrame:
    keys = ["nome_uf", "regiao"]
    return rank_by(
        summary(spark, source, marts.REGIONAL, keys, [rate], [period]), rate.name, keys
    )


def _compare_periods(
    spark: SparkSession,
    source: Source,
    keys: Sequence[str],
    indicator: Indicator,
    periods: Mapping[str, str],
) -> DataFrame:
    """Compare a rate between two months. Locations found only in other months still get a row."""
    monthly_df = summary(
        spark, source, marts.REGIONAL, [*keys, PERIOD], [indicator.rate]
    )
    earlier, later = periods
    pivoted_df = pivot_periods(monthly_df, keys, PERIOD, indicator.rate.name, periods)
    return pivoted_df.selectExpr("*", f"{delta_pp(later, earlier)} AS delta_pp")


def _pivot_by_month(
    spark: SparkSession,
    source: Source,
    indicators: Sequence[Indicator],
    quarter: Sequence[str],
) -> DataFrame:
    monthly_df = summary(
        spark, source, marts.MONTHLY, [PERIOD], _get_rates(*indicators), quarter
    )
    period_columns = dict(zip(["pct_set", "pct_out", "pct_nov"], quarter, strict=True))
    rate_columns = {indicator.name: indicator.rate.name for indicator in indicators}
    return pivot_indicators(monthly_df, PERIOD, rate_columns, period_columns)
