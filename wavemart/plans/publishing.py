"""Export the six marts and both layers' monthly previews to one CSV directory for distribution."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wavemart.functions.codes import long_code
from wavemart.functions.sql import literal, over_clause
from wavemart.health.marts import CELLS, MARTS
from wavemart.health.questionnaire import PERIOD
from wavemart.operators.bounded import create_local_table
from wavemart.plans.lake import (
    PREVIEW_ROWS,
    Lake,
    get_conformed_preview_rows,
    get_raw_preview_rows,
)
from wavemart.plans.survey import Survey
from wavemart.session import run_concurrently
from wavemart.sources import files
from wavemart.sources.exports import (
    build_csv_headers,
    to_csv_lines,
    publish_files,
    with_headers,
)

logger = logging.getLogger(__name__)

PUBLISHED_FOLDER = "published"

# A file's control total is the sum of the first of these columns present in it.
_CONTROL_TOTAL_COLUMNS = ("total_pessoas", "idade", "a002")


def publish_exports(
    spark: SparkSession, data_dir: str, out: str | None = None, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Publish each mart and monthly preview as one CSV file; return stats read back from each file.

    The ``published`` directory is staged and then swapped in as a whole with its manifest, so it
    never exposes partial output or retains previews of removed months. File names and layout are
    deterministic and independent of data volume.
    """
    survey = Survey(spark, data_dir)
    lake = Lake(spark, out)
    raw_df = survey.raw
    raw_path = survey.path("survey_raw")
    rules = survey.rules

    def build_mart_lines() -> list[DataFrame]:
        release = lake.store_marts(survey.people(*CELLS.keys))
        line_dfs = []
        for mart in MARTS:
            mart_df = release.read(spark, mart.name)
            file_name = f"{mart.name}_preview.csv"
            row_number_expr = f"row_number() {over_clause([], mart.order)}"
            line_dfs += [
                build_csv_headers(spark, [file_name], mart_df.columns),
                to_csv_lines(
                    mart_df, literal(file_name), row_number_expr, mart_df.columns
                ),
            ]
        return line_dfs

    def build_raw_preview_lines() -> list[DataFrame]:
        return _build_preview_lines(
            get_raw_preview_rows(raw_df, raw_path, rows), "sor", raw_df.columns[1:]
        )

    def build_conformed_preview_lines() -> list[DataFrame]:
        preview_df = get_conformed_preview_rows(raw_df, raw_path, rules, rows)
        return _build_preview_lines(preview_df, "sot", rules.profile.schema.names)

    export_groups = run_concurrently(
        spark,
        [build_mart_lines, build_raw_preview_lines, build_conformed_preview_lines],
    )
    folder = lake.path(PUBLISHED_FOLDER)
    file_names = publish_files([df for group in export_groups for df in group], folder)
    file_stats = run_concurrently(
        spark, (partial(_read_export_stats, spark, folder, name) for name in file_names)
    )
    return create_local_table(
        spark, file_stats, "file_name string, linhas bigint, colunas int, soma bigint"
    )


def _build_preview_lines(
    preview_df: DataFrame, layer: str, columns: list[str]
) -> list[DataFrame]:
    file_name_expr = f"concat('{layer}_preview_', {PERIOD}, '.csv')"
    return [
        with_headers(
            to_csv_lines(preview_df, file_name_expr, "posicao", columns), columns
        )
    ]


def _read_export_stats(spark: SparkSession, folder: str, name: str) -> tuple:
    export_df = spark.read.csv(
        files.join(folder, name), header=True, escape='"', multiLine=True
    )
    sum_column = next(
        column for column in _CONTROL_TOTAL_COLUMNS if column in export_df.columns
    )
    value_expr = (
        f"BIGINT({sum_column})"
        if sum_column == _CONTROL_TOTAL_COLUMNS[0]
        else f"greatest(0, {long_code(sum_column)})"
    )
    row_count, control_total = export_df.selectExpr(
        "count(*)", f"coalesce(sum({value_expr}), 0)"
    ).first()
    logger.info("%s: %d rows", name, row_count)
    return name, row_count, len(export_df.columns), control_total
