"""Ingest one source file into the raw layer, overwriting its month's partition, or reject it.

With validation enabled, the pass that writes the file also routes invalid records to a separate
folder. A record is invalid if any of the profile's variables is neither blank nor an integer. The
month, its receipt and its quarantine are then committed atomically. If a tolerance is given, the
staged month must also pass the drift checks; see :mod:`wavemart.plans.plausibility`.
"""

import logging
from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wavemart.functions.codes import is_malformed
from wavemart.functions.sql import identifier, literal
from wavemart.health.questionnaire import PERIOD, RECORD_KEY
from wavemart.health.tables import QUARANTINE_SCHEMA, raw_schema
from wavemart.operators.digests import checksum
from wavemart.plans.lake import (
    Lake,
    has_stats_mismatch,
    month_folder,
    compute_raw_stats,
    record_hash_expr,
)
from wavemart.plans.plausibility import Tolerance, find_drift_violations
from wavemart.plans.rules import digest
from wavemart.session import default_settings
from wavemart.sources import files
from wavemart.sources.headers import deduplicate_column_names
from wavemart.sources.layers import partition_folder, read_table, write_folder
from wavemart.sources.staging import Change, list_backups_by_change
from wavemart.sources.waves import STABLE_SPLIT_SETTINGS, Wave, raw_rows

logger = logging.getLogger(__name__)

_BAD, _HASH = "_bad", "_hash"


class Checks(Enum):
    """Validation mode for a load. All modes except LENIENT require every variable in the header."""

    LENIENT = "malformed codes are stored, and read as null"
    STRICT = "a malformed code refuses its file"
    QUARANTINE = "records with malformed codes are set aside"

    @classmethod
    def of(cls, strict: bool = False, quarantine: bool = False) -> "Checks":
        if strict and quarantine:
            raise ValueError(
                "A bad record either refuses its file or is set aside, not both"
            )
        return cls.STRICT if strict else cls.QUARANTINE if quarantine else cls.LENIENT


class RefusedFileError(ValueError):
    """Raised when a file fails validation. Stored data is left unchanged."""


def ingest_wave(
    lake: Lake,
    wave: Wave,
    checks: Checks = Checks.LENIENT,
    force: bool = False,
    tolerance: Tolerance | None = None,
) -> dict:
    """Load a file into its month's partition and return the partition's receipt.

    The load is skipped if the partition is already up to date, or if it holds a later delivery
    and ``force`` is not set. A rejection lists all missing and all malformed variables.
    """
    source_metadata = _build_source_metadata(lake, wave)
    stored_receipt = lake.receipt(lake.raw_path, wave.period)
    if stored_receipt and stored_receipt["file_id"] > wave.file_id and not force:
        logger.info("Skipped %s: the month holds a later delivery", wave)
        return stored_receipt
    if (
        stored_receipt
        and source_metadata.items() <= stored_receipt.items()
        and _is_already_validated(lake, stored_receipt, checks)
    ):
        logger.info("Skipped %s: the month holds it", wave)
        return stored_receipt
    return _store(lake, wave, checks, source_metadata, tolerance)


def force_reload_month(lake: Lake, wave: Wave, checks: Checks = Checks.LENIENT) -> dict:
    """Load a file like :func:`ingest_wave`, ignoring the stored receipt, to fix a corrupt month."""
    return _store(lake, wave, checks, _build_source_metadata(lake, wave))


def _build_source_metadata(lake: Lake, wave: Wave) -> dict:
    return {"file_id": wave.file_id, "delivery": wave.version(lake.spark)}


def _store(
    lake: Lake,
    wave: Wave,
    checks: Checks,
    source_metadata: dict,
    tolerance: Tolerance | None = None,
) -> dict:
    profile_columns = lake.profile.raw_columns
    checked_columns = [] if checks is Checks.LENIENT else profile_columns
    header = wave.column_names(lake.spark)
    columns = deduplicate_column_names(header, [PERIOD])
    missing_columns = [column for column in profile_columns if column not in columns]
    present_columns = [column for column in checked_columns if column in columns]
    with lake.change() as change:
        month_path = change.replace(month_folder(lake.raw_path, wave.period))
        quarantine_path = change.replace(
            month_folder(lake.quarantine_path, wave.period)
        )
        stats, invalid_df = _write_valid_records(
            lake, wave, change, month_path, present_columns
        )
        quarantine_df = (
            None
            if invalid_df is None
            else _build_quarantine_rows(invalid_df, wave, columns, present_columns)
        )
        if (checked_columns and missing_columns) or (
            checks is Checks.STRICT and quarantine_df is not None
        ):
            raise RefusedFileError(
                _format_rejection_message(wave, missing_columns, quarantine_df)
            )
        if tolerance:
            staged_df = read_table(lake.spark, month_path, raw_schema(profile_columns))
            if violations := find_drift_violations(
                lake, wave.period, staged_df, tolerance
            ):
                raise RefusedFileError(f"Refused {wave}. {'; '.join(violations)}")
        if quarantine_df is not None:
            write_folder(quarantine_df, quarantine_path)
        file_metadata = {
            "file": str(wave),
            "header": header,
            "checked": checked_columns,
        }
        # Quarantining changes the month's rows just as a new file would, so it affects the version.
        version = digest(
            source_metadata, checked_columns if stats["quarantined"] else []
        )
        receipt = source_metadata | stats | file_metadata | {"version": version}
        files.write_receipt(lake.spark, month_path, receipt)

    logger.info("Loaded %s: %d rows, %d columns", wave, stats["rows"], len(set(header)))
    if missing_columns:
        logger.warning(
            "%s lacks columns of the profile: %s", wave, ", ".join(missing_columns)
        )
    if stats["quarantined"]:
        logger.warning("%s: %d records were set aside", wave, stats["quarantined"])
    elif not stats["rows"]:
        logger.warning("%s has no records", wave)
    return receipt


def restore_earlier_delivery(lake: Lake, period: str) -> dict:
    """Roll a month back to its previous delivery and return that delivery's receipt.

    The data and its quarantine are copied from a backup, so no CSV file is needed. If the copy
    does not match the records originally loaded, the current delivery is left in place.
    """
    spark = lake.spark
    current_receipt = lake.receipt(lake.raw_path, period)
    month_path, quarantine_path = (
        month_folder(layer, period) for layer in (lake.raw_path, lake.quarantine_path)
    )
    for month_backup, quarantine_backup in list_backups_by_change(
        spark, lake.root, [month_path, quarantine_path]
    ):
        receipt = files.read_receipt(spark, month_backup)
        if receipt and current_receipt and _is_superseded(receipt, current_receipt):
            break
    else:
        raise LookupError(f"No earlier delivery of {period} is kept in {lake.root}")
    with lake.change() as change:
        staged_month_path = change.replace(month_path)
        staged_quarantine_path = change.replace(quarantine_path)
        write_folder(
            read_table(spark, month_backup, lake.raw_schema()).drop(PERIOD),
            staged_month_path,
        )
        restored_df = read_table(
            spark, staged_month_path, lake.raw_schema()
        ).withColumn(PERIOD, F.lit(period))
        if has_stats_mismatch(receipt, compute_raw_stats(restored_df).get(period)):
            raise RefusedFileError(
                f"The earlier delivery of {period} in {month_backup} is damaged"
            )
        files.write_receipt(spark, staged_month_path, receipt)
        if receipt.get("quarantined"):
            write_folder(
                read_table(spark, quarantine_backup, QUARANTINE_SCHEMA).drop(PERIOD),
                staged_quarantine_path,
            )
    logger.warning("%s is back at file %d", period, receipt["file_id"])
    return receipt


def read_delivered_records(lake: Lake, period: str) -> DataFrame:
    """Return all records of a loaded month, including quarantined ones, under the file's header.

    Rows are in load order, and column names are those of the source file, lowercased.
    """
    header = lake.receipt(lake.raw_path, period)["header"]
    columns = deduplicate_column_names(header, [PERIOD])
    accepted_df = lake.raw_month(period).select(RECORD_KEY, *map(identifier, columns))
    quarantine_df = lake.quarantine().filter(f"{PERIOD} = {literal(period)}")
    records_df = accepted_df.union(
        quarantine_df.select(RECORD_KEY, *(F.col("record")[name] for name in columns))
    )
    return records_df.orderBy(RECORD_KEY).drop(RECORD_KEY).toDF(*header)


def _is_already_validated(lake: Lake, stored_receipt: dict, checks: Checks) -> bool:
    """Return whether reloading the same file with these checks would leave the month unchanged."""
    if stored_receipt["quarantined"] and checks is not Checks.QUARANTINE:
        return False
    return (
        checks is Checks.LENIENT
        or stored_receipt["checked"] == lake.profile.raw_columns
    )


def _is_superseded(receipt: dict, current_receipt: dict) -> bool:
    return (
        receipt["file_id"] <= current_receipt["file_id"]
        and receipt["version"] != current_receipt["version"]
    )


def _write_valid_records(
    lake: Lake,
    wave: Wave,
    change: Change,
    month_path: str,
    checked_columns: Sequence[str],
) -> tuple[dict, DataFrame | None]:
    """Write valid records to ``month_path``. Return the load stats and invalid records, if any."""
    spark = lake.spark
    observation = Observation()
    workspace_path = change.workspace()
    valid_path, invalid_path = (
        partition_folder(workspace_path, _BAD, value) for value in ("false", "true")
    )
    valid_key_expr, valid_hash_expr = (
        f"IF({_BAD}, NULL, {column})" if checked_columns else column
        for column in (RECORD_KEY, _HASH)
    )
    metrics = [
        F.expr(f"count({valid_key_expr}) AS rows"),
        F.expr(f"count(*) - count({valid_key_expr}) AS quarantined"),
        F.expr(f"min({valid_key_expr}) AS first"),
        F.expr(f"max({valid_key_expr}) AS last"),
        F.expr(f"{checksum(valid_hash_expr).aggregate} AS checksum"),
    ]
    with default_settings(spark, STABLE_SPLIT_SETTINGS):
        records_df = raw_rows(spark, wave, PERIOD, lake.presumed).drop(PERIOD)
        hashed_df = records_df.selectExpr(
            "*", f"{record_hash_expr(records_df)} AS {_HASH}"
        )
        if checked_columns:
            flagged_df = hashed_df.withColumn(
                _BAD, F.expr(" OR ".join(map(is_malformed, checked_columns)))
            )
            write_folder(
                flagged_df.observe(observation, *metrics).drop(_HASH),
                workspace_path,
                _BAD,
            )
        else:
            write_folder(
                hashed_df.observe(observation, *metrics).drop(_HASH), valid_path
            )
    stats = {"rows": 0, "quarantined": 0, "first": None, "last": None} | observation.get
    if files.exists(spark, valid_path):
        files.rename(spark, valid_path, month_path)
    else:
        write_folder(records_df.limit(0), month_path)
    return stats, (
        read_table(spark, invalid_path, records_df.schema)
        if files.exists(spark, invalid_path)
        else None
    )


def _build_quarantine_rows(
    invalid_df: DataFrame,
    wave: Wave,
    columns: Sequence[str],
    checked_columns: Sequence[str],
) -> DataFrame:
    """Convert invalid records to the quarantine schema."""

    def build_map_expr(names: Sequence[str]) -> str:
        return f"map({', '.join(f'{literal(name)}, {identifier(name)}' for name in names)})"

    quarantine_df = invalid_df.selectExpr(
        RECORD_KEY,
        f"{wave.file_id}L AS file_id",
        f"{literal(str(wave))} AS file",
        f"map_filter({build_map_expr(checked_columns)}, (_name, _text) -> {is_malformed('_text')}) AS malformed",
        f"{build_map_expr(columns)} AS record",
    )
    reason_expr = "concat('Malformed code in ', array_join(map_keys(malformed), ', '))"
    return quarantine_df.withColumn("reason", F.expr(reason_expr))


def _format_rejection_message(
    wave: Wave, missing_columns: Sequence[str], quarantine_df: DataFrame | None
) -> str:
    reasons = (
        [f"Its header lacks {', '.join(missing_columns)}"] if missing_columns else []
    )
    if quarantine_df is not None:
        by_variable = quarantine_df.selectExpr(
            "explode(malformed) AS (variable, value)"
        ).groupBy("variable")
        # Safe to collect: there is at most one row per profile variable.
        summary_rows = by_variable.agg(
            F.expr("min(left(value, 40))"), F.count("*")
        ).collect()
        reasons += [
            f"Malformed code in {variable}: {example} ({record_count} in all)"
            for variable, example, record_count in sorted(summary_rows)
        ]
    return f"Refused {wave}. {'; '.join(reasons)}"
