"""Raw ingestion with schema evolution: start with no question columns and add them on arrival."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wavemart.functions.sql import identifier, literal
from wavemart.health.questionnaire import PERIOD
from wavemart.operators.bounded import create_local_table
from wavemart.plans import loading
from wavemart.plans.lake import Lake, prepare_derived_raw_path
from wavemart.plans.published import RAW_TABLE
from wavemart.plans.survey import ADDED_QUESTIONS, Survey
from wavemart.session import run_concurrently
from wavemart.sources import catalog, files
from wavemart.sources.headers import deduplicate_column_names
from wavemart.sources.waves import Wave, filter_delivered_waves

_LOAD_REPORT_SCHEMA = (
    f"file_id bigint, {PERIOD} string, loaded boolean, file_rows bigint, file_columns int, "
    "new_columns string, table_rows bigint, table_columns int, table_values bigint"
)
_HEADER_MAPPING_SCHEMA = f"{PERIOD} string, file_id bigint, posicao int, name string, stored_as string, filled bigint"


def ingest_new_questions(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load the listed files sequentially, reporting file and raw table statistics after each."""
    survey = Survey(spark, data_dir)
    lake = Lake(spark, out, presumed=())
    prepare_derived_raw_path(survey, lake.root, "ingest_new_questions")
    return load_waves_sequentially(lake, survey.waves(), database)


def load_waves_sequentially(
    lake: Lake, waves: Sequence[Wave], database: str | None = None
) -> DataFrame:
    """Load files by ascending id into an initially empty raw table, each overwriting its month.

    Load reports are saved in a checkpoint. If the checkpointed deliveries are a prefix of the
    current list, the run resumes after them; otherwise it restarts from an empty table.
    """
    spark = lake.spark
    checkpoint_path = lake.path("load_log")
    waves, delivered = sorted(
        waves, key=lambda wave: wave.file_id
    ), filter_delivered_waves(spark, waves)
    sources = [
        [w.file_id, w.period, w.version(spark) if w in delivered else None]
        for w in waves
    ]
    checkpoint = files.read_receipt(spark, checkpoint_path)
    if (
        checkpoint is None
        or checkpoint["started"] != sources[: len(checkpoint["started"])]
    ):
        checkpoint = {"started": [], "reports": [], "names": [], "values": {}}
        with lake.change() as change:
            change.withdraw(lake.path(ADDED_QUESTIONS))
            change.withdraw(lake.raw_path)
            files.write_receipt(spark, change.replace(checkpoint_path), checkpoint)

    table = catalog.table_name(lake.register_raw(database).database, RAW_TABLE)
    for index in range(len(checkpoint["reports"]), len(waves)):
        wave, file_stats = waves[index], [False, 0, 0, ""]
        checkpoint["started"] = sources[: index + 1]
        files.write_receipt(spark, checkpoint_path, checkpoint)
        if wave in delivered:
            receipt = loading.load_wave(lake, wave)
            lake.register_raw(database, loaded=[wave.period])
            columns = sorted(set(receipt["header"]))
            new_columns = [name for name in columns if name not in checkpoint["names"]]
            file_stats = [True, receipt["rows"], len(columns), ",".join(new_columns)]
            checkpoint["names"] += new_columns
            # Only this month has changed, so avoid rescanning the others.
            month_df = spark.table(table).filter(
                f"{PERIOD} <=> {literal(wave.period or None)}"
            )
            checkpoint["values"][wave.period] = sum(
                _count_non_null(month_df, deduplicate_column_names(columns, [PERIOD]))
            )
        table_stats = [
            spark.table(table).count(),
            len(checkpoint["names"]),
            sum(checkpoint["values"].values()),
        ]
        checkpoint["reports"].append(
            [wave.file_id, wave.period, *file_stats, *table_stats]
        )
    files.write_receipt(spark, checkpoint_path, checkpoint)
    return create_local_table(spark, checkpoint["reports"], _LOAD_REPORT_SCHEMA)


def column_mapping(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load each month's file and map every header field to its raw column.

    Names that are empty, duplicated or reserved by the loader get a suffix in ``stored_as``; all
    others are unchanged. ``filled`` is the column's non-null count in the stored month.
    """
    lake = Lake(spark, out)
    delivered = filter_delivered_waves(spark, Survey(spark, data_dir).waves())
    if delivered:
        loading.load_raw(lake, delivered)
    periods = sorted({wave.period for wave in delivered})
    mappings = run_concurrently(
        spark, (partial(_get_header_mapping, lake, period) for period in periods)
    )
    return create_local_table(
        spark,
        (field for mapping in mappings for field in mapping),
        _HEADER_MAPPING_SCHEMA,
    )


def _get_header_mapping(lake: Lake, period: str) -> list[tuple]:
    receipt = lake.receipt(lake.raw_path, period)
    header = receipt["header"]
    columns = deduplicate_column_names(receipt["header"], [PERIOD])
    fields = zip(header, columns, _count_non_null(lake.raw_month(period), columns))
    return [
        (period, receipt["file_id"], position, *field)
        for position, field in enumerate(fields, 1)
    ]


def _count_non_null(rows: DataFrame, columns: Sequence[str]) -> Sequence[int]:
    return rows.selectExpr(
        *(f"count({identifier(column)})" for column in columns)
    ).first()
