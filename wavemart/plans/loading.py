"""Incremental pipeline from monthly files to marts, safe to interrupt at any point.

Each monthly partition has a receipt recording its lineage: the source file's content, the profile,
the labels and the mart definitions. A stage processes only months whose receipt is missing or
stale, so restarts, late files, corrections and profile changes are all handled the same way, and
up-to-date partitions are never rewritten. A failed stage leaves its previous output intact.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavemart.functions.sql import literal
from wavemart.health.indicators import HEADLINE_INDICATORS, SYMPTOMATIC, WORKED
from wavemart.health.marts import CELLS, MONTHLY
from wavemart.health.questionnaire import PERIOD, PROFILES
from wavemart.operators.audit import count_rows_per_period
from wavemart.operators.bounded import create_local_table
from wavemart.operators.codebook import Codebook
from wavemart.operators.compare import filter_periods
from wavemart.operators.conform import Profile, require_column_names
from wavemart.operators.union import union_by_name
from wavemart.plans.intake import Checks, RefusedFileError, ingest_wave
from wavemart.plans.lake import (
    PREVIEW_ROWS,
    Lake,
    get_conformed_preview_rows,
    month_folder,
    get_raw_preview_rows,
    write_marts,
)
from wavemart.plans.plausibility import Tolerance
from wavemart.plans.published import CONFORMED_TABLE, RAW_TABLE
from wavemart.plans.rules import ConformRules, compute_content_version, digest
from wavemart.plans.survey import Survey
from wavemart.session import run_concurrently
from wavemart.sources import files
from wavemart.sources.headers import deduplicate_column_names
from wavemart.sources.layers import write_folder
from wavemart.sources.releases import Release
from wavemart.sources.staging import Change
from wavemart.sources.waves import NoWavesError, Wave, filter_delivered_waves, in_force

logger = logging.getLogger(__name__)

# Monthly mart counts that depend on a variable whose mapping differs between profiles.
_PROFILE_DEPENDENT_INDICATORS = (
    "internados",
    "plano_saude",
    "ficou_em_casa",
    "remoto",
    "bolsa_familia",
    "auxilio",
)


class IncompleteMonthError(RuntimeError):
    """Raised when a stage requires a month that its upstream stage has not completed."""


def run(
    spark: SparkSession,
    waves: Iterable[Wave],
    out: str | None = None,
    codebook: Codebook | None = None,
    database: str | None = None,
    on_missing: str = "skip",
    strict: bool = False,
    profile: Profile | None = None,
    quarantine: bool = False,
    tolerance: Tolerance | None = None,
) -> DataFrame:
    """Load the listed files into all layers, previews and the catalog; return the monthly summary.

    Rerun with the same ``out`` to resume an interrupted run, ingest new files or switch the
    ``profile`` or ``codebook``. Both default to the ones stored in the lake.

    With ``strict``, files with a missing variable or a malformed code are rejected. With
    ``quarantine``, only a missing variable rejects a file, and invalid records are quarantined.
    Files whose row count or answers drift from the stored data beyond ``tolerance`` are rejected.
    A rejected file leaves its month unchanged; the remaining files are processed, and all
    rejections are then raised as one error.
    """
    lake = Lake(spark, out, profile)
    checks = Checks.of(strict, quarantine)
    try:
        rejections = load_raw(lake, waves, on_missing, checks, tolerance=tolerance)
        if lake.months(lake.raw_path):
            refresh_downstream_layers(lake, codebook)
            lake.register(database)
    except Exception:
        # Refresh the tables, since months committed before the failure have new files.
        lake.refresh_tables(database)
        raise
    if rejections:
        raise RefusedFileError("\n".join(rejections.values()))
    return build_monthly_summary(lake)


def refresh_downstream_layers(lake: Lake, codebook: Codebook | None = None) -> None:
    """Propagate changes in the raw layer or the rules to all downstream layers and exports."""
    conform_months(lake, codebook)
    run_concurrently(
        lake.spark, [partial(refresh_marts, lake), partial(refresh_previews, lake)]
    )


def build_lake_from_survey(survey: Survey, out: str | None = None) -> Lake:
    """Build both layers and the marts from a survey's raw table, using the survey's rules."""
    lake = Lake(survey.spark, out, survey.profile)
    lake.store_raw(survey)
    conform_with_rules(lake, survey.rules)
    refresh_marts(lake)
    return lake


def resume_from_raw(lake: Lake, codebook: Codebook | None = None) -> DataFrame:
    """Complete the conformed layer and marts from the stored raw layer, without the source CSVs."""
    conform_months(lake, codebook)
    refresh_marts(lake)
    return get_stored_counts(lake).drop("qtd_trabalhou")


def apply_deliveries(
    lake: Lake, waves: Iterable[Wave], codebook: Codebook | None = None
) -> list[Wave]:
    """Load files sequentially, each overwriting its month's partition, then refresh the marts.

    Returns the delivered waves. A file with no records empties its partition.
    """
    delivered_waves = filter_delivered_waves(lake.spark, waves)
    for wave in delivered_waves:
        load_wave(lake, wave)
        conform_months(lake, codebook, [wave.period])
    refresh_marts(lake)
    return delivered_waves


def reload_corrected_month(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load all landed files in delivery order and return each month's final file ID and counts."""
    survey = Survey(spark, data_dir)
    lake = Lake(spark, out)
    periods = [
        wave.period
        for wave in apply_deliveries(lake, survey.waves(), survey.codebook())
    ]
    rows = (
        (period, lake.receipt(lake.raw_path, period)["file_id"], periods.count(period))
        for period in set(periods)
    )
    current_files_df = create_local_table(
        spark, rows, f"{PERIOD} string, file_id bigint, deliveries bigint"
    )
    counts_df = get_stored_counts(lake).drop("conformed_rows")
    return current_files_df.join(counts_df, PERIOD, "left").fillna(0).orderBy(PERIOD)


def switch_profile(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run the pipeline with the in-use mapping, then the documented one, and compare their counts.

    The raw layer is loaded once. The lake and its tables end up using the documented mapping.
    """
    survey = Survey(spark, data_dir)
    lake = Lake(spark, out)
    waves = survey.waves()
    codebook = survey.codebook()
    count_columns = [
        "total_pessoas",
        *(f"qtd_{name}" for name in _PROFILE_DEPENDENT_INDICATORS),
    ]
    if not any(wave.has_arrived(spark) for wave in waves):
        counts_ddl = ", ".join(f"{name} bigint" for name in count_columns)
        return create_local_table(
            spark, [], f"profile string, {PERIOD} string, {counts_ddl}"
        )
    results = []
    for name, profile in PROFILES.items():
        run(spark, waves, lake.root, codebook, database, profile=profile)
        monthly_df = lake.mart(MONTHLY)
        results.append(
            monthly_df.selectExpr(f"{literal(name)} AS profile", PERIOD, *count_columns)
        )
    return union_by_name(results)


def load_raw(
    lake: Lake,
    waves: Iterable[Wave],
    on_missing: str = "skip",
    checks: Checks = Checks.LENIENT,
    force: bool = False,
    tolerance: Tolerance | None = None,
) -> dict[str, str]:
    """Stage 1: ingest each month's latest delivered file as strings, unless already loaded.

    Returns rejection reasons by month for files that fail ``checks`` or exceed ``tolerance``.
    A rejection leaves the lake unchanged and does not block other files. With ``force``, a file
    overwrites its month even if a later delivery is already loaded.
    """
    latest_waves = in_force(filter_delivered_waves(lake.spark, waves, on_missing))
    if not latest_waves and not lake.months(lake.raw_path):
        raise NoWavesError("None of the listed files has been delivered")

    def try_ingest(wave: Wave) -> str | None:
        try:
            ingest_wave(lake, wave, checks, force, tolerance)
        except RefusedFileError as error:
            logger.error("%s", error)
            return str(error)
        return None

    if tolerance:
        # Load sequentially: a new month's drift check needs the previous month to be loaded first.
        reasons = [try_ingest(wave) for wave in latest_waves]
    else:
        reasons = run_concurrently(
            lake.spark, (partial(try_ingest, wave) for wave in latest_waves)
        )
    _merge_layer_schema(lake, [wave.period for wave in latest_waves])
    return {
        wave.period: reason for wave, reason in zip(latest_waves, reasons) if reason
    }


def load_wave(lake: Lake, wave: Wave) -> dict:
    """Overwrite a month's raw partition with one delivered file, and return its receipt."""
    receipt = ingest_wave(lake, wave)
    _merge_layer_schema(lake, [wave.period])
    return receipt


def conform_months(
    lake: Lake,
    codebook: Codebook | None = None,
    periods: Sequence[str] | None = None,
    strict: bool = False,
) -> None:
    """Stage 2: conform stale months from the raw layer, optionally limited to ``periods``.

    A malformed code becomes null, or fails its month if ``strict``.
    """
    conform_with_rules(lake, lake.rules(codebook), periods, strict)


def conform_with_rules(
    lake: Lake,
    rules: ConformRules,
    periods: Sequence[str] | None = None,
    strict: bool = False,
) -> None:
    """Conform months as in :func:`conform_months`, using ``rules`` and storing them with the layer.

    If the rules are unchanged, each month is committed as soon as it completes. New rules affect
    every month, so all months are committed together with them and the layer never mixes mappings.
    """
    stored_version = lake.stored_rules.version()
    needs_full_refresh = stored_version != rules.version and bool(
        stored_version or lake.months(lake.conformed_path)
    )
    months = (
        lake.months(lake.raw_path) if periods is None or needs_full_refresh else periods
    )
    _merge_layer_schema(lake, months)
    require_column_names(lake.raw_schema().names, rules.profile.input_columns)

    def stage_month(change: Change, period: str) -> None:
        version = _get_raw_version(lake, period)
        lake.conform_month(
            change, lake.raw_month(period), period, version, rules, strict
        )

    def publish_month(period: str) -> None:
        with lake.change() as change:
            stage_month(change, period)

    with lake.change() as change:
        lake.stored_rules.replace(change, rules)
        _drop_orphaned_months(lake, change, lake.conformed_path)
        if needs_full_refresh:
            _run_months_concurrently(lake, partial(stage_month, change), months)
    if not needs_full_refresh:
        _run_months_concurrently(lake, publish_month, months)
    files.make_folder(lake.spark, lake.conformed_path)


def refresh_marts(lake: Lake) -> Release:
    """Stage 3: aggregate changed months and publish all six marts from the pre-aggregated cells.

    A month's records are scanned once per delivery, however often the marts are rebuilt. If nothing
    has changed, the current release is kept.
    """
    # Layers with no partitions must still be readable.
    for layer in (lake.raw_path, lake.conformed_path, lake.cells_path):
        files.make_folder(lake.spark, layer)
    versions = _run_months_concurrently(lake, partial(count_month, lake))
    with lake.change() as change:
        _drop_orphaned_months(lake, change, lake.cells_path)
    draft = lake.draft(compute_content_version(versions, lake.stored_rules.version()))
    write_marts(draft, lake.cells)
    return draft.publish()


def count_month(lake: Lake, period: str, anew: bool = False) -> str:
    """Recompute a month's cells if they are stale or ``anew`` is set; return its raw data version."""
    expected_receipt = _require_conformed_receipt(lake, period) | {
        "cells": digest(CELLS)
    }
    if anew or lake.receipt(lake.cells_path, period) != expected_receipt:
        with lake.change() as change:
            staging_dir = change.replace(month_folder(lake.cells_path, period))
            write_folder(
                CELLS.build(lake.conformed_month(period)).drop(PERIOD), staging_dir
            )
            files.write_receipt(lake.spark, staging_dir, expected_receipt)
    return expected_receipt["version"]


def refresh_previews(lake: Lake) -> None:
    """Export the first rows of both layers for the months that changed."""
    conformed_state = _run_months_concurrently(
        lake, partial(_require_conformed_receipt, lake)
    )
    questions = lake.questions()
    raw_state = {
        period: [receipt["version"], questions]
        for period, receipt in conformed_state.items()
    }

    def refresh_table_previews(table: str, current_state: dict) -> None:
        preview_dir = lake.path("previews", table)
        exported_state = files.read_receipt(lake.spark, preview_dir) or {}
        changed_periods = [
            period
            for period, state in current_state.items()
            if exported_state.get(period) != state
        ]
        if not changed_periods:
            return
        raw_df = filter_periods(lake.raw(), PERIOD, changed_periods)
        if table == RAW_TABLE:
            preview_df = get_raw_preview_rows(
                raw_df, lake.raw_path, PREVIEW_ROWS, changed_periods
            )
        else:
            rules = ConformRules(
                lake.stored_rules.profile(), lake.stored_rules.codebook()
            )
            preview_df = get_conformed_preview_rows(
                raw_df, lake.raw_path, rules, PREVIEW_ROWS, changed_periods
            )
        with lake.change() as change:
            lake.preview(change, table, preview_df, changed_periods)
        files.write_receipt(lake.spark, preview_dir, current_state)

    layer_states = {RAW_TABLE: raw_state, CONFORMED_TABLE: conformed_state}
    run_concurrently(
        lake.spark,
        (partial(refresh_table_previews, *layer) for layer in layer_states.items()),
    )


def build_monthly_summary(lake: Lake) -> DataFrame:
    """Return raw and rejected row counts and headline rates for each month with respondents."""
    raw_counts_df = count_rows_per_period(lake.raw(), PERIOD, "linhas_brutas")
    return (
        lake.mart(MONTHLY)
        .join(raw_counts_df, PERIOD)
        .selectExpr(
            PERIOD,
            "mes_desc",
            "linhas_brutas",
            "linhas_brutas - total_pessoas AS rejeitadas",
            "total_pessoas",
            *(indicator.rate.name for indicator in HEADLINE_INDICATORS),
        )
        .orderBy(PERIOD)
    )


def get_stored_counts(lake: Lake) -> DataFrame:
    """Return both layers' row counts and the monthly mart's counts for each month with raw rows."""
    count_columns = ["total_pessoas", SYMPTOMATIC.count.name, WORKED.count.name]
    count_dfs = [
        lake.raw().selectExpr(PERIOD, "1L AS raw_rows"),
        lake.conformed().selectExpr(PERIOD, "1L AS conformed_rows"),
        lake.mart(MONTHLY).selectExpr(PERIOD, *count_columns),
    ]
    sum_exprs = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ["raw_rows", "conformed_rows", *count_columns]
    )
    return union_by_name(count_dfs).groupBy(PERIOD).agg(*sum_exprs).orderBy(PERIOD)


def _merge_layer_schema(lake: Lake, periods: Sequence[str]) -> None:
    """Merge the columns of the given stored months into the raw layer's schema."""
    for period in periods:
        receipt = lake.receipt(lake.raw_path, period) or {}
        new_columns = lake.admit_questions(
            deduplicate_column_names(receipt.get("header", []), [PERIOD])
        )
        if new_columns:
            logger.warning(
                "%s brings new columns: %s", receipt["file"], ", ".join(new_columns)
            )


def _drop_orphaned_months(lake: Lake, change: Change, layer: str) -> None:
    raw_path = lake.raw_path
    for period in set(lake.months(layer)).difference(lake.months(raw_path)):
        if not files.exists(lake.spark, raw_path) or files.file_sizes(
            lake.spark, raw_path
        ):
            raise IncompleteMonthError(
                f"{raw_path} is not a layer by month, so {period} has no source"
            )
        change.withdraw(month_folder(layer, period))


def _get_raw_version(lake: Lake, period: str) -> str:
    receipt = lake.receipt(lake.raw_path, period)
    if receipt is None:
        raise IncompleteMonthError(f"{period} is not fully loaded; load its file again")
    return receipt["version"]


def _require_conformed_receipt(lake: Lake, period: str) -> dict:
    receipt = lake.receipt(lake.conformed_path, period)
    if receipt is None or receipt["version"] != _get_raw_version(lake, period):
        raise IncompleteMonthError(
            f"{period} has not been conformed since it was loaded"
        )
    return receipt


def _run_months_concurrently(
    lake: Lake, task: Callable, periods: Sequence[str] | None = None
) -> dict:
    if periods is None:
        periods = lake.months(lake.raw_path)
    return dict(
        zip(
            periods,
            run_concurrently(lake.spark, (partial(task, period) for period in periods)),
        )
    )
