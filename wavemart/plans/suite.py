"""The monthly report pack: every standing report, answered from the registered marts and saved."""

import re
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wavemart.functions.sql import literal
from wavemart.health.marts import CELLS
from wavemart.operators.union import union_by_name
from wavemart.plans import reports
from wavemart.plans.lake import Lake, require_marts
from wavemart.plans.published import Published
from wavemart.plans.survey import Survey
from wavemart.session import run_concurrently
from wavemart.sources import catalog
from wavemart.sources.exports import read_export, write_export

# In reading order: sanity, trend, demographics, regions, care, economy, behaviour, dashboard.
REPORT_PACK = (
    reports.mart_row_counts,
    reports.loaded_periods,
    reports.symptom_trend,
    reports.symptom_monthly_change,
    reports.symptoms_by_age,
    reports.symptoms_by_sex,
    reports.symptoms_by_region_month,
    reports.region_period_delta,
    reports.care_trend,
    reports.insurance_trend,
    reports.work_by_schooling,
    reports.work_aid_trend,
    reports.behaviour_by_rate_profile,
    reports.top_working_symptomatic,
    reports.monthly_kpis,
    reports.state_symptom_ranking,
    reports.state_hospital_ranking,
)


def run_report_suite(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build and register the marts, then answer and save the 17 reports of the pack."""
    lake = Lake(spark, out)
    lake.store_marts(Survey(spark, data_dir).people(*CELLS.keys))
    return save_reports(lake, lake.register_marts(database))


def save_reports(
    lake: Lake,
    published: Published,
    own_sql: Mapping[str, str] | None = None,
    one_file: bool = True,
) -> DataFrame:
    """Save the pack as CSV under ``reports/``, once all six marts are seen to be registered.

    ``own_sql`` adds reports by name, as SELECT statements over the database's tables. Returns
    each report's place in the pack, its name, its columns and the rows found in its saved file.
    Each report is one file; for own SQL with a large result, ask for parts with ``one_file=False``.
    The reports replace the earlier ones together, so if one fails, none does.
    """
    spark = lake.spark
    for name in own_sql or ():
        if not re.fullmatch(r"[\w-]+", name):
            raise ValueError(
                f"A report's name becomes a folder, so it cannot be {name!r}"
            )
    require_marts(spark, published)
    pack = {
        report.__name__: partial(report, spark, published) for report in REPORT_PACK
    }
    if own_sql:
        catalog.use_database(spark, published.database)
        pack |= {
            name: partial(spark.sql, statement) for name, statement in own_sql.items()
        }

    def save(name: str, report: Callable[[], DataFrame]) -> DataFrame:
        result = report()
        write_export(result, change.replace(lake.path("reports", name)), one_file)
        return result

    with lake.change() as change:
        results = run_concurrently(
            spark, (partial(save, *each) for each in pack.items())
        )
    index = (
        read_export(spark, lake.path("reports", name), result.schema).selectExpr(
            f"{place} AS posicao",
            f"{literal(name)} AS relatorio",
            f"{literal(', '.join(result.columns))} AS colunas",
            "count(*) AS linhas",
        )
        for place, (name, result) in enumerate(zip(pack, results), start=1)
    )
    return union_by_name(index).orderBy("posicao")
