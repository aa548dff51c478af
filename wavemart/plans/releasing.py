"""Publish corrections to the six marts as a release, and compare releases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavemart.functions.sql import literal
from wavemart.health.marts import CELLS, MARTS
from wavemart.health.questionnaire import PERIOD, RECORD_KEY
from wavemart.health.tables import IS_DELETE, UPDATE_ORDER
from wavemart.operators.bounded import create_local_table, broadcast_if_fits
from wavemart.operators.compare import filter_periods
from wavemart.operators.conform import add_descriptions, filter_valid, cast_variables
from wavemart.operators.measures import PEOPLE, Mart, Total, aggregate_measures
from wavemart.operators.union import union_by_name
from wavemart.operators.versions import get_latest_by_key
from wavemart.plans.corrections import refresh_months
from wavemart.plans.lake import Lake, write_marts
from wavemart.plans.published import Published
from wavemart.plans.rules import compute_content_version, digest
from wavemart.plans.survey import Survey
from wavemart.sources import files
from wavemart.sources.exports import read_export
from wavemart.sources.layers import read_layer
from wavemart.sources.releases import Draft, Release
from wavemart.sources.scratch import materialise

_SNAPSHOT_COLUMNS = ("linhas", PEOPLE.name, "qtd_sum", "exported_rows")


def release_corrected_marts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    database: str | None = None,
    stop_after: int = 3,
) -> DataFrame:
    """Publish the marts, apply corrections in two runs, and report what readers see at each stage.

    The first correction run stops after ``stop_after`` marts; the second resumes and publishes.
    After each of the three stages, every mart is read by its registered table name, along with
    its export. Release numbers are relative to this job, starting at 1.
    """
    lake = Lake(spark, out)

    def create_builder() -> RecordMarts:
        return RecordMarts(Survey(spark, data_dir), Lake(spark, lake.root))

    release_offset = create_builder().draft(corrected=False).publish().number - 1
    published = lake.register_marts(database)
    snapshots = {"first": get_reader_snapshot(spark, published)}
    create_builder().draft(marts=MARTS[:stop_after])
    snapshots["stopped"] = get_reader_snapshot(spark, published)
    create_builder().draft().publish()
    snapshots["finished"] = get_reader_snapshot(spark, lake.register_marts(database))

    rows = [
        (stage, name, release_number - release_offset, *metrics)
        for stage, snapshot in snapshots.items()
        for name, release_number, *metrics in snapshot
    ]
    metrics_schema = ", ".join(f"{name} bigint" for name in _SNAPSHOT_COLUMNS)
    return create_local_table(
        spark, rows, f"stage string, tabela string, release_no int, {metrics_schema}"
    )


def release_changes(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the marts before and after all corrections, and report changes by mart and month."""
    lake = Lake(spark, out)
    builder = RecordMarts(Survey(spark, data_dir), lake)
    before, after = (builder.draft(corrected).publish() for corrected in (False, True))
    lake.register_marts(database)
    return compare_releases(spark, before, after)


class RecordMarts:
    """Builds marts from deduplicated records, as first delivered or with their latest updates.

    All marts roll up from additive cells. Cells for the delivered records are stored once per
    version of a month. Corrections are applied incrementally, by subtracting the old records and
    adding their new versions, so a release shuffles only the updated records.
    """

    def __init__(self, survey: Survey, lake: Lake):
        self.survey, self.lake = survey, lake

    def draft(self, corrected: bool = True, marts: Sequence[Mart] = MARTS) -> Draft:
        """Write the given marts to a draft, which is not visible to readers until published.

        Reuses output completed by an earlier run with the same records, updates and rules.
        """
        survey = self.survey
        content_version = compute_content_version(
            survey.raw_versions(), survey.rules.version
        )
        updates_version = corrected and files.fingerprint(
            survey.spark, survey.path("survey_updates")
        )
        draft = self.lake.draft(digest(content_version, updates_version))
        write_marts(
            draft, self._corrected_cells if corrected else self._delivered_cells, marts
        )
        return draft

    def _delivered_cells(self) -> DataFrame:
        survey = self.survey
        path = self.lake.path("record_cells")
        versions = {
            period: digest(version, survey.rules.version, CELLS)
            for period, version in survey.raw_versions().items()
        }

        def build_month_cells(period: str) -> DataFrame:
            return self._cells(
                self._each_once(filter_periods(survey.raw, PERIOD, [period]))
            )

        refresh_months(self.lake, path, {"raw": versions}, build_month_cells)
        return read_layer(
            survey.spark, path, CELLS.schema(survey.profile.schema), PERIOD
        )

    def _corrected_cells(self) -> DataFrame:
        survey = self.survey
        updates_df = cast_variables(
            survey.updates(), survey.profile, [RECORD_KEY, "op", *UPDATE_ORDER]
        )
        latest_df = materialise(
            get_latest_by_key(updates_df, RECORD_KEY, UPDATE_ORDER), "updates"
        )
        replaced_df = survey.raw.join(
            broadcast_if_fits(latest_df.select(RECORD_KEY)), RECORD_KEY, "left_semi"
        )
        negated_measures = {total.name: -F.col(total.name) for total in CELLS.measures}
        cell_dfs = [
            self._delivered_cells(),
            self._cells(self._each_once(replaced_df)).withColumns(negated_measures),
            self._cells(latest_df.filter(f"NOT {IS_DELETE}")),
        ]
        cells_df = CELLS.build_from(union_by_name(cell_dfs), CELLS)
        return materialise(cells_df.filter(f"{PEOPLE.name} > 0"), "cells")

    def _each_once(self, raw: DataFrame) -> DataFrame:
        return cast_variables(raw, self.survey.profile, [RECORD_KEY]).distinct()

    def _cells(self, typed_df: DataFrame) -> DataFrame:
        profile = self.survey.profile
        codebook = self.survey.rules.codebook
        valid_df = filter_valid(typed_df, profile)
        return CELLS.build(
            add_descriptions(valid_df, profile.describing(CELLS.keys), codebook)
        )


def compare_releases(
    spark: SparkSession, before: Release, after: Release, marts: Sequence[Mart] = MARTS
) -> DataFrame:
    """Count added, removed and changed rows, and people before and after, by mart and month."""
    diff_measures = [
        Total("rows_added", "count_if(old IS NULL)"),
        Total("rows_removed", "count_if(new IS NULL)"),
        Total("rows_changed", "count_if(old <> new)"),
        Total("pessoas_before", f"coalesce(sum(old.{PEOPLE.name}), 0)"),
        Total("pessoas_after", f"coalesce(sum(new.{PEOPLE.name}), 0)"),
    ]
    diff_dfs = []
    for mart in marts:
        measures_struct = (
            f"struct({', '.join(measure.name for measure in mart.measures)})"
        )
        combined_df = union_by_name(
            release.read(spark, mart.name).selectExpr(
                *mart.keys, f"{measures_struct} AS {side}"
            )
            for side, release in (("old", before), ("new", after))
        )
        paired_df = aggregate_measures(
            combined_df, mart.keys, [Total("old", "max(old)"), Total("new", "max(new)")]
        )
        diff_df = aggregate_measures(paired_df, [PERIOD], diff_measures)
        diff_dfs.append(diff_df.selectExpr(f"{literal(mart.name)} AS tabela", "*"))
    return union_by_name(diff_dfs)


def get_reader_snapshot(spark: SparkSession, published: Published) -> list[tuple]:
    """Return (name, release number, row count, people, summed counts, exported rows) per mart."""
    release, metric_dfs = published.release(spark), []
    for mart in MARTS:
        mart_df, name_expr = (
            published.mart(spark, mart),
            f"{literal(mart.name)} AS tabela",
        )
        sum_expr = " + ".join(
            column for column in mart_df.columns if column.startswith("qtd_")
        )
        export_df = read_export(spark, release.export_path(mart.name), mart_df.schema)
        metric_dfs += [
            mart_df.selectExpr(
                name_expr, "1L AS linhas", PEOPLE.name, f"{sum_expr} AS qtd_sum"
            ),
            export_df.selectExpr(name_expr, "1L AS exported_rows"),
        ]
    sums = [
        Total(column, f"coalesce(sum({column}), 0)") for column in _SNAPSHOT_COLUMNS
    ]
    totals_df = aggregate_measures(union_by_name(metric_dfs), ["tabela"], sums)
    totals_by_mart = {row.tabela: row[1:] for row in totals_df.collect()}
    return [
        (mart.name, release.number, *totals_by_mart.get(mart.name, [0] * len(sums)))
        for mart in MARTS
    ]
