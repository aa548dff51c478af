"""Jobs that write, preview, query and publish the conformed layer."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wavemart.functions.sql import identifier, literal
from wavemart.health.indicators import WORKING_SYMPTOMATIC
from wavemart.health.marts import MARTS
from wavemart.health.questionnaire import NOVEMBER, PERIOD, RECORD_KEY
from wavemart.operators.audit import count_rows_per_period, count_table_rows
from wavemart.operators.compare import filter_periods
from wavemart.operators.conform import require_columns
from wavemart.operators.union import union_by_name
from wavemart.plans.lake import (
    PREVIEW_ROWS,
    Lake,
    get_conformed_preview_rows,
    get_raw_preview_rows,
    require_marts,
)
from wavemart.plans.published import CONFORMED_TABLE, RAW_TABLE
from wavemart.plans.rules import ConformRules, compute_content_version
from wavemart.plans.survey import Survey
from wavemart.session import run_concurrently
from wavemart.sources import catalog

logger = logging.getLogger(__name__)


def conform_survey(
    spark: SparkSession, data_dir: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the typed, labelled 42-column layer and its previews, and return the stored layer.

    Rows without a valid age are rejected and counted. Malformed codes become null. If ``strict``,
    they fail the job instead, leaving the existing layer and previews unchanged.
    """
    survey = Survey(spark, data_dir)
    lake = Lake(spark, out)
    raw_df = survey.raw_as_stored()
    require_columns(raw_df, [RECORD_KEY, *survey.profile.input_columns])
    rules = survey.rules

    def stage_previews() -> None:
        preview_df = get_conformed_preview_rows(
            raw_df, survey.path("survey_raw"), rules, PREVIEW_ROWS
        )
        lake.preview(change, CONFORMED_TABLE, preview_df)

    with lake.change() as change:
        stage_layer = partial(lake.conform_layer, change, survey, raw_df, rules, strict)
        (row_counts, rejected_count), _ = run_concurrently(
            spark, [stage_layer, stage_previews]
        )
    conformed_df = lake.conformed()
    logger.info("Rejected %d rows for their age", rejected_count)
    for period, row_count in row_counts.items():
        logger.info("%s: %d rows", period, row_count)
    layer_stats = (sum(row_counts.values()), len(row_counts), len(conformed_df.columns))
    logger.info("The conformed layer has %d rows, %d months, %d columns", *layer_stats)
    return conformed_df


def month_previews(
    spark: SparkSession, data_dir: str, out: str | None = None, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Export each month's first conformed rows as CSV, and return their main columns."""
    survey = Survey(spark, data_dir)
    preview_df = get_conformed_preview_rows(
        survey.raw, survey.path("survey_raw"), survey.rules, rows
    )
    _write_previews(Lake(spark, out), CONFORMED_TABLE, preview_df)
    display_columns = [
        "nome_uf",
        "idade",
        "faixa_etaria",
        "sexo_desc",
        "sintoma_febre_desc",
    ]
    return preview_df.selectExpr(PERIOD, "posicao", RECORD_KEY, *display_columns)


def raw_previews(
    spark: SparkSession, data_dir: str, out: str | None = None, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Export each month's first raw rows as CSV, and return them with their positions."""
    survey = Survey(spark, data_dir)
    preview_df = get_raw_preview_rows(survey.raw, survey.path("survey_raw"), rows)
    _write_previews(Lake(spark, out), RAW_TABLE, preview_df)
    data_columns = (identifier(name) for name in survey.raw.columns if name != PERIOD)
    return preview_df.selectExpr(PERIOD, "posicao", *data_columns)


def working_symptomatic_extract(
    spark: SparkSession, data_dir: str, out: str | None = None, period: str = NOVEMBER
) -> DataFrame:
    """Return respondents who worked with a fever or cough in the given month, for follow-up.

    Reads that month's partition of the conformed layer in ``out``, building it first unless it is
    complete and up to date. If there is no raw table, a complete partition is used as is.
    """
    survey = Survey(spark, data_dir)
    lake = Lake(spark, out)
    version = survey.raw_version(period)
    if version is not None or lake.receipt(lake.conformed_path, period) is None:
        _conform_month(survey, lake, period, version)
    return (
        filter_periods(lake.conformed(), PERIOD, [period])
        .filter(WORKING_SYMPTOMATIC.condition)
        .selectExpr(
            PERIOD,
            "nome_uf",
            "regiao",
            "idade",
            "sexo_desc",
            "sintoma_febre_desc",
            "sintoma_tosse_desc",
            "trabalho_remoto_desc",
        )
    )


def publish_catalog(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write both layers and the marts, register them in a database and set it as current.

    All eight are plain external tables, readable by any engine that shares the catalog. Returns
    each table's row and partition counts, as read through the catalog.
    """
    survey = Survey(spark, data_dir)
    lake = Lake(spark, out)
    write_layers(survey, lake, survey.rules)
    published_db = lake.register(database, plain_tables=True)
    catalog.use_database(spark, published_db.database)
    require_marts(spark, published_db)
    layer_count_dfs = [
        count_rows_per_period(spark.table(name), PERIOD).selectExpr(
            f"{literal(name)} AS tabela",
            "coalesce(sum(row_count), 0) AS linhas",
            "count(*) AS particoes",
        )
        for name in (RAW_TABLE, CONFORMED_TABLE)
    ]
    mart_counts_df = count_table_rows(
        {mart.name: spark.table(mart.name) for mart in MARTS}
    )
    return union_by_name(
        [*layer_count_dfs, mart_counts_df.selectExpr("*", "0L AS particoes")]
    )


def write_layers(survey: Survey, lake: Lake, rules: ConformRules) -> None:
    """Write a survey's raw layer, conformed layer, rules and marts to the lake."""

    def write_conformed_and_marts() -> None:
        with lake.change() as change:
            lake.conform_layer(change, survey, survey.raw, rules)
        lake.store_marts(
            lake.conformed(),
            compute_content_version(survey.raw_versions(), rules.version),
        )

    run_concurrently(
        lake.spark, [partial(lake.store_raw, survey), write_conformed_and_marts]
    )


def _conform_month(survey: Survey, lake: Lake, period: str, version: str) -> None:
    """Conform one month, or rebuild the layer if other stored months use different rules."""
    other_periods = set(lake.months(lake.conformed_path)).difference([period])
    with lake.change() as change:
        if other_periods and lake.stored_rules.version() != survey.rules.version:
            lake.conform_layer(change, survey, survey.raw, survey.rules)
        else:
            lake.stored_rules.replace(change, survey.rules)
            raw_df = filter_periods(survey.raw, PERIOD, [period])
            lake.conform_month(change, raw_df, period, version, survey.rules)


def _write_previews(lake: Lake, table: str, preview_df: DataFrame) -> None:
    with lake.change() as change:
        lake.preview(change, table, preview_df)
