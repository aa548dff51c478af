"""Verify that everything stored in a lake is consistent with its raw layer, and repair it if not.

Receipts and manifests record what was written. They cannot detect later file corruption, a file
lost while copying the lake, or another job appending to a month. The audit reads every row,
recomputes the expected output from the raw layer using the stored rules, and compares the two. A
repair then rewrites only the months, marts and previews that differ.
"""

import logging
from collections.abc import Iterable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wavemart.functions.codes import is_true
from wavemart.functions.sql import is_in, literal
from wavemart.health.marts import CELLS, MARTS
from wavemart.health.questionnaire import MAX_MONTHS, PERIOD
from wavemart.health.tables import QUARANTINE_SCHEMA
from wavemart.operators.audit import count_rows_per_period
from wavemart.operators.bounded import collect_bounded, create_local_table
from wavemart.operators.conform import conform
from wavemart.operators.digests import (
    compare_hashes,
    compute_content_digests,
    match_hashes,
    compute_row_hashes,
)
from wavemart.operators.measures import Mart
from wavemart.operators.union import union_by_name
from wavemart.plans import loading
from wavemart.plans.intake import Checks, force_reload_month
from wavemart.plans.lake import (
    PREVIEW_ROWS,
    Lake,
    drop_ordering_columns,
    get_conformed_preview_rows,
    has_stats_mismatch,
    compute_raw_stats,
    get_raw_preview_rows,
    write_marts,
)
from wavemart.plans.published import CONFORMED_TABLE, QUARANTINE_TABLE, RAW_TABLE
from wavemart.plans.rules import ConformRules, compute_content_version, digest
from wavemart.plans.survey import Survey
from wavemart.session import run_concurrently
from wavemart.sources import files
from wavemart.sources.exports import read_export
from wavemart.sources.layers import apply_layer_schema
from wavemart.sources.releases import Release
from wavemart.sources.scratch import materialise
from wavemart.sources.waves import Wave, filter_delivered_waves, in_force

logger = logging.getLogger(__name__)

IS_CORRUPT = "missing_rows > 0 OR unexpected_rows > 0"

_INGESTED_TABLES = (RAW_TABLE, QUARANTINE_TABLE)
_LAYER_TABLES = (*_INGESTED_TABLES, CONFORMED_TABLE, CELLS.name)


class LostMonthError(LookupError):
    """Raised when a corrupt or missing raw month can only be recovered from its source file."""


def audit_layers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all layers, marts and exports, then check each row by row against the raw layer."""
    return audit(loading.build_lake_from_survey(Survey(spark, data_dir), out))


def audit(lake: Lake) -> DataFrame:
    """Return expected, stored, missing and unexpected row counts per ``tabela`` and month.

    Unreadable rows count as missing. The raw layer and the quarantine are fully scanned and checked
    against the counts in their receipts. The raw layer is also checked against its load-time
    checksum. A checksum cannot tell how many rows were modified, so any mismatch counts as one
    missing and one unexpected row. Everything else is compared with rows recomputed from raw.

    Mart exports and layer previews are reported as the table name plus ``.csv``. A mart released
    from another source, such as corrections, is omitted, and its export is compared with the stored
    mart. Previews are expected to have the default row count.
    """
    tasks = (
        partial(audit_fn, lake)
        for audit_fn in (_audit_derived_tables, _audit_ingested_tables)
    )
    derived_audit_df, ingested_audit_df = run_concurrently(lake.spark, tasks)
    return ingested_audit_df.unionByName(derived_audit_df).orderBy("tabela", PERIOD)


def repair(lake: Lake, waves: Iterable[Wave] = ()) -> DataFrame:
    """Rewrite everything the audit flags as corrupt and return the pre-repair audit.

    A corrupt raw month is reloaded from its source file in ``waves``. If any such file is missing,
    nothing is changed, since the other layers may hold the last good copy of that month's data.
    Rebuilt marts are published in a single new release, in which intact marts keep their files.
    """
    audit_df = remaining_df = audit(lake)
    periods_to_reload = {
        period
        for table, period in _collect_corrupt_months(audit_df)
        if table in _INGESTED_TABLES or lake.receipt(lake.raw_path, period) is None
    }
    if periods_to_reload:
        _reload_months(lake, periods_to_reload, waves)
        remaining_df = audit(lake)

    corrupt_months = _collect_corrupt_months(remaining_df)
    rules = _load_stored_rules(lake)
    rebuild_steps = {
        CONFORMED_TABLE: partial(_rebuild_conformed_month, lake, rules),
        CELLS.name: partial(loading.count_month, lake, anew=True),
    }
    for layer, step in rebuild_steps.items():
        run_concurrently(
            lake.spark,
            (
                partial(step, period)
                for table, period in corrupt_months
                if table == layer
            ),
        )

    corrupt_tables = {
        row.tabela
        for row in remaining_df.filter(IS_CORRUPT)[["tabela"]].distinct().collect()
    }
    up_to_date_marts = _get_up_to_date_marts(lake)
    corrupt_marts = [
        mart
        for mart in up_to_date_marts
        if corrupt_tables & {mart.name, _export_file_name(mart.name)}
    ]
    if corrupt_marts:
        draft = lake.draft(_get_content_version(lake), corrupt_marts, anew=True)
        write_marts(draft, lake.cells, corrupt_marts)
        draft.publish()
    corrupt_previews = [
        table
        for table in _list_previewed_tables(lake)
        if _export_file_name(table) in corrupt_tables
    ]
    with lake.change() as change:
        for table in corrupt_previews:
            lake.preview(
                change, table, _get_preview_rows(lake, table, lake.raw(), rules)
            )
    logger.info(
        "Rewrote %d months of layers and %d marts",
        len(periods_to_reload) + len(corrupt_months),
        len(corrupt_marts),
    )
    return audit_df


def _audit_derived_tables(lake: Lake) -> DataFrame:
    """Audit everything derived from the raw layer."""
    rules = _load_stored_rules(lake)
    release = lake.release()
    raw = _read_recoverable_rows(lake.spark, lake.raw_path, lake.raw_schema())
    conformed_audit_df, conformed_df = _audit_conformed_layer(
        lake, conform(raw, rules.profile, rules.codebook)
    )
    cells = materialise(CELLS.build(conformed_df), "cells")
    expected_hashes, stored_hashes = [], []
    for table, expected_df, stored_df in _iter_downstream_tables(
        lake, release, rules, raw, cells
    ):
        group_keys = [f"{literal(table)} AS tabela", PERIOD]
        expected_hashes.append(compute_row_hashes(expected_df, group_keys))
        stored_hashes.append(compute_row_hashes(stored_df, group_keys))
    downstream_audit_df = compare_hashes(
        union_by_name(expected_hashes), union_by_name(stored_hashes)
    )
    return conformed_audit_df.selectExpr(
        f"{literal(CONFORMED_TABLE)} AS tabela", "*"
    ).unionByName(downstream_audit_df)


def _audit_conformed_layer(
    lake: Lake, expected_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the conformed layer's audit, and the expected rows read from their cheapest source.

    A month whose row count differs from its receipt goes straight to row-level matching, since
    checksums would only confirm the mismatch. A month that matches the expected rows exactly is
    read from storage instead of being conformed again.
    """
    stored_df = _read_recoverable_rows(
        lake.spark, lake.conformed_path, expected_df.schema
    )
    # These counts come from Parquet footers.
    row_counts = dict(
        collect_bounded(count_rows_per_period(stored_df, PERIOD), MAX_MONTHS, "months")
    )
    mismatched_periods = [
        period
        for period in lake.months(lake.conformed_path)
        if (lake.receipt(lake.conformed_path, period) or {}).get("accepted")
        != row_counts.get(period, 0)
    ]

    def compute_hashes(period_filter: str) -> list[DataFrame]:
        return [
            compute_row_hashes(df.filter(period_filter), [PERIOD])
            for df in (expected_df, stored_df)
        ]

    comparisons = [
        partial(
            compare_hashes,
            *compute_hashes(f"NOT {_period_filter_expr(mismatched_periods)}"),
        )
    ]
    if mismatched_periods:
        comparisons.append(
            partial(
                match_hashes, *compute_hashes(_period_filter_expr(mismatched_periods))
            )
        )
    audit_df = union_by_name(run_concurrently(lake.spark, comparisons))
    matching_df = audit_df.filter(f"NOT ({IS_CORRUPT})").select(PERIOD, "stored_rows")
    # A file that was skipped as corrupt could still return rows when fewer columns are read.
    scanned_counts = collect_bounded(matching_df, MAX_MONTHS, "months")
    is_intact = _period_filter_expr(
        period for period, count in scanned_counts if count == row_counts.get(period)
    )
    return audit_df, stored_df.filter(is_intact).unionByName(
        expected_df.filter(f"NOT {is_intact}")
    )


def _period_filter_expr(periods: Iterable[str]) -> str:
    return is_true(is_in(PERIOD, list(periods)))


def _iter_downstream_tables(
    lake: Lake, release: Release, rules: ConformRules, raw: DataFrame, cells: DataFrame
) -> Iterator[tuple[str, DataFrame, DataFrame]]:
    """Yield (name, expected rows, stored rows) for the cells and each mart, export and preview."""
    spark = lake.spark
    # Cells are not persisted when the marts are built in a single pass.
    if files.exists(spark, lake.cells_path):
        yield CELLS.name, cells, _read_recoverable_rows(
            spark, lake.cells_path, cells.schema
        )
    up_to_date_marts = _get_up_to_date_marts(lake)
    for mart in MARTS:
        expected_df = mart.build_from(cells, CELLS)
        mart_df = _read_recoverable_rows(
            spark, release.table_path(mart.name), expected_df.schema
        )
        export_df = _read_recoverable_rows(
            spark, release.export_path(mart.name), expected_df.schema
        )
        if mart in up_to_date_marts:
            yield mart.name, expected_df, mart_df
        yield _export_file_name(mart.name), (
            expected_df if mart in up_to_date_marts else mart_df
        ), export_df
    for layer in _list_previewed_tables(lake):
        expected_df = drop_ordering_columns(_get_preview_rows(lake, layer, raw, rules))
        folder = lake.path("previews", layer)
        options = {"recursiveFileLookup": True, "ignoreCorruptFiles": True}
        yield _export_file_name(layer), expected_df, read_export(
            spark, folder, expected_df.schema, **options
        )


def _list_previewed_tables(lake: Lake) -> list[str]:
    folders = files.list_names(lake.spark, lake.path("previews"))
    return [table for table in (RAW_TABLE, CONFORMED_TABLE) if table in folders]


def _get_preview_rows(
    lake: Lake, table: str, raw: DataFrame, rules: ConformRules
) -> DataFrame:
    if table == RAW_TABLE:
        return get_raw_preview_rows(raw, lake.raw_path, PREVIEW_ROWS)
    return get_conformed_preview_rows(raw, lake.raw_path, rules, PREVIEW_ROWS)


def _audit_ingested_tables(lake: Lake) -> DataFrame:
    """Audit the raw layer and the quarantine, which have no upstream table in the lake."""
    spark, rows = lake.spark, []
    raw_stats = compute_raw_stats(
        _read_recoverable_rows(spark, lake.raw_path, lake.raw_schema())
    )
    # The digest forces every value to be read. A plain count would rely on Parquet footers.
    digests_df = compute_content_digests(
        _read_recoverable_rows(spark, lake.quarantine_path, QUARANTINE_SCHEMA), [PERIOD]
    )
    quarantine_counts = {
        row[PERIOD]: row.rows
        for row in collect_bounded(digests_df, MAX_MONTHS, "months")
    }
    for period in {*raw_stats, *quarantine_counts, *lake.months(lake.raw_path)}:
        receipt = lake.receipt(lake.raw_path, period) or {}
        stats = raw_stats.get(period)
        for table, expected_count, stored_count in (
            (RAW_TABLE, receipt.get("rows", 0), stats["rows"] if stats else 0),
            (
                QUARANTINE_TABLE,
                receipt.get("quarantined", 0),
                quarantine_counts.get(period, 0),
            ),
        ):
            if expected_count or stored_count:
                is_modified = (
                    table == RAW_TABLE
                    and expected_count == stored_count
                    and has_stats_mismatch(receipt, stats)
                )
                rows.append(
                    (table, period, expected_count, stored_count, int(is_modified))
                )
    schema_ddl = (
        f"tabela string, {PERIOD} string, expected_rows bigint, stored_rows bigint"
    )
    audit_df = create_local_table(spark, rows, f"{schema_ddl}, edited int").selectExpr(
        "*",
        "greatest(expected_rows - stored_rows, edited) AS missing_rows",
        "greatest(stored_rows - expected_rows, edited) AS unexpected_rows",
    )
    return audit_df.drop("edited")


def _read_recoverable_rows(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a table or export, skipping corrupt files. A missing path gives an empty DataFrame."""
    if not files.exists(spark, path):
        return create_local_table(spark, [], schema.toNullable().toDDL())
    if path.endswith(".csv"):
        return read_export(spark, path, schema, ignoreCorruptFiles=True)
    df = spark.read.schema(schema).option("ignoreCorruptFiles", True).parquet(path)
    return apply_layer_schema(df, path, schema, PERIOD)


def _collect_corrupt_months(audit_df: DataFrame) -> list[tuple[str, str]]:
    corrupt_df = audit_df.filter(IS_CORRUPT).filter(
        audit_df.tabela.isin(*_LAYER_TABLES)
    )
    return collect_bounded(
        corrupt_df.select("tabela", PERIOD), len(_LAYER_TABLES) * MAX_MONTHS, "months"
    )


def _reload_months(lake: Lake, periods: set[str], waves: Iterable[Wave]) -> None:
    wave_by_period = {
        wave.period: wave
        for wave in in_force(filter_delivered_waves(lake.spark, waves))
    }
    periods_without_file = ", ".join(sorted(periods.difference(wave_by_period)))
    if periods_without_file:
        raise LostMonthError(
            f"Raw rows of {periods_without_file} are damaged; name the file of each month"
        )

    def reload_month(period: str) -> None:
        was_validated = bool((lake.receipt(lake.raw_path, period) or {}).get("checked"))
        force_reload_month(
            lake, wave_by_period[period], Checks.of(quarantine=was_validated)
        )

    run_concurrently(lake.spark, (partial(reload_month, period) for period in periods))
    # A file that differs from the one previously loaded counts as a new delivery.
    if _get_month_versions(lake, lake.raw_path) != _get_month_versions(
        lake, lake.conformed_path
    ):
        loading.refresh_downstream_layers(lake)


def _rebuild_conformed_month(lake: Lake, rules: ConformRules, period: str) -> None:
    version = lake.receipt(lake.raw_path, period)["version"]
    with lake.change() as change:
        lake.conform_month(
            change, lake.raw_month(period), period, version, rules, anew=True
        )


def _get_up_to_date_marts(lake: Lake) -> list[Mart]:
    """Return the marts in the current release that were built from the current layer versions."""
    release = lake.release()
    content_version = _get_content_version(lake)
    return [
        mart
        for mart in MARTS
        if release.table(mart.name).source == digest(content_version, mart)
    ]


def _get_content_version(lake: Lake) -> str:
    return compute_content_version(
        _get_month_versions(lake, lake.raw_path), lake.stored_rules.version()
    )


def _get_month_versions(lake: Lake, layer: str) -> dict[str, str | None]:
    return {
        period: (lake.receipt(layer, period) or {}).get("version")
        for period in lake.months(layer)
    }


def _load_stored_rules(lake: Lake) -> ConformRules:
    return ConformRules(lake.stored_rules.profile(), lake.stored_rules.codebook())


def _export_file_name(table: str) -> str:
    return f"{table}.csv"
