"""Data quality checks on the monthly source files, before or after they are loaded."""

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavemart.functions.codes import is_blank
from wavemart.functions.fields import digest, field_count, split_fields
from wavemart.functions.sql import literal, over_clause
from wavemart.health.questionnaire import PERIOD, PERSON_KEY, QUESTIONS
from wavemart.operators.bounded import create_local_table
from wavemart.operators.union import union_by_name
from wavemart.plans.survey import Survey
from wavemart.sources.headers import BYTE_ORDER_MARK
from wavemart.sources.waves import LandedWave, ingest_waves

_HEADER_WITHOUT_BOM = f"trim(LEADING {literal(BYTE_ORDER_MARK)} FROM header)"


def unify_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each month's current file into one raw table, aligned by column name."""
    return ingest_waves(spark, Survey(spark, data_dir).waves(), PERIOD, QUESTIONS)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify files as missing, superseded or current; count blank, malformed and duplicate lines."""
    survey = Survey(spark, data_dir)
    latest_file_id = f"max(IF(header IS NULL, NULL, file_id)) {over_clause([PERIOD])}"
    manifest = survey.table("wave_files").selectExpr(
        "file_id",
        PERIOD,
        f"CASE WHEN header IS NULL THEN 'missing' WHEN file_id = {latest_file_id} THEN 'current' "
        "ELSE 'superseded' END AS status",
        f"{field_count(_HEADER_WITHOUT_BOM)} AS header_fields",
    )
    line_stats = (
        survey.table("wave_lines")
        .selectExpr(
            "file_id",
            f"IF({is_blank('line')}, NULL, {field_count('line')}) AS fields",
            f"{digest('line')} AS text",
        )
        .groupBy("file_id", "fields", "text")
        .agg(F.expr("count(*) AS lines"))
        .groupBy("file_id", "fields")
        .agg(F.expr("sum(lines) AS lines"), F.expr("sum(lines - 1) AS repeats"))
    )
    metrics = {
        "line_count": ("TRUE", "lines"),
        "blank_lines": ("fields IS NULL", "lines"),
        "short_lines": ("fields < header_fields", "lines"),
        "long_lines": ("fields > header_fields", "lines"),
        "repeated_lines": ("fields IS NOT NULL", "repeats"),
    }
    return (
        manifest.join(line_stats, "file_id", "left")
        .groupBy(*manifest.columns)
        .agg(
            *(
                F.expr(
                    f"sum(IF(status <> 'missing' AND {condition}, nvl({column}, 0), 0)) AS {name}"
                )
                for name, (condition, column) in metrics.items()
            )
        )
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's position and non-empty count for every column in any file."""
    survey = Survey(spark, data_dir)
    column_names_expr = (
        f"transform({split_fields(_HEADER_WITHOUT_BOM)}, name -> lower(name))"
    )
    column_positions = (
        survey.table("wave_files")
        .filter("header IS NOT NULL")
        .selectExpr("file_id", PERIOD, f"{column_names_expr} AS names")
        .selectExpr("*", f"collect_set(names) {over_clause([])} AS layouts")
        .selectExpr("*", "explode(array_distinct(flatten(layouts))) AS column_name")
        .selectExpr(
            "file_id",
            PERIOD,
            "column_name",
            "CAST(nullif(array_position(names, column_name), 0) AS INT) AS position",
            "forall(layouts, layout -> array_contains(layout, column_name)) AS in_all_files",
        )
    )
    non_empty_counts = (
        survey.table("wave_lines")
        .filter(f"NOT {is_blank('line')}")
        .selectExpr("file_id", f"posexplode({split_fields('line')}) AS (place, field)")
        .filter("field <> ''")
        .groupBy("file_id", F.expr("place + 1 AS position"))
        .agg(F.expr("count(*) AS filled"))
    )
    return column_positions.join(
        non_empty_counts, ["file_id", "position"], "left"
    ).selectExpr(
        "file_id",
        PERIOD,
        "column_name",
        "position",
        "coalesce(filled, 0) AS filled",
        "in_all_files",
    )


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persons added, removed or changed between each month's two latest files.

    Records are compared by content, regardless of line and column order. Only a digest of each
    record is shuffled.
    """
    delivered = [
        wave for wave in Survey(spark, data_dir).waves() if wave.header is not None
    ]
    delivered.sort(key=lambda wave: (wave.period, wave.file_id))
    monthly_waves = [
        list(waves) for _, waves in groupby(delivered, lambda wave: wave.period)
    ]
    fingerprints = [
        _compute_fingerprints(spark, wave, is_new=wave is waves[-1])
        for waves in monthly_waves
        if len(waves) > 1
        for wave in waves[-2:]
    ]
    keys = [PERIOD, *PERSON_KEY]
    if not fingerprints:
        string_columns_ddl = ", ".join(f"{name} string" for name in (*keys, "change"))
        return create_local_table(
            spark, [], f"{string_columns_ddl}, old_rows bigint, new_rows bigint"
        )
    return (
        union_by_name(fingerprints)
        .groupBy(*keys, "content")
        .agg(
            F.expr("count_if(NOT is_new) AS old_rows"),
            F.expr("count_if(is_new) AS new_rows"),
        )
        .groupBy(*keys)
        .agg(
            F.expr("bool_or(old_rows <> new_rows) AS differs"),
            F.expr("sum(old_rows) AS old_rows"),
            F.expr("sum(new_rows) AS new_rows"),
        )
        .filter("differs")
        .selectExpr(
            *keys,
            "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' "
            "ELSE 'changed' END AS change",
            "old_rows",
            "new_rows",
        )
    )


def _compute_fingerprints(
    spark: SparkSession, wave: LandedWave, is_new: bool
) -> DataFrame:
    wave_columns = set(wave.columns)
    column_exprs = {
        name: name if name in wave_columns else "CAST(NULL AS STRING)"
        for name in QUESTIONS
    }
    # Fields never contain newlines and empty fields are always null, so this encoding is unambiguous.
    serialised_record = (
        f"array_join(array({', '.join(column_exprs.values())}), chr(10), '')"
    )
    return wave.records(spark).selectExpr(
        f"{literal(wave.period)} AS {PERIOD}",
        *(f"{column_exprs[name]} AS {name}" for name in PERSON_KEY),
        f"{digest(serialised_record)} AS content",
        f"{literal(is_new)} AS is_new",
    )
