"""Interview deduplication and incremental merging of corrections, deletes and late arrivals."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wavemart.functions.codes import all_not_null, is_true
from wavemart.health.indicators import SYMPTOMATIC
from wavemart.health.questionnaire import MAX_MONTHS, PERIOD, PERSON_KEY, RECORD_KEY
from wavemart.health.tables import IS_DELETE, RECORD_FIELDS, SCHEMAS, UPDATE_ORDER
from wavemart.operators.bounded import (
    MAX_BROADCAST_BYTES,
    collect_bounded,
    broadcast_if_fits,
)
from wavemart.operators.compare import filter_periods
from wavemart.operators.conform import Profile, cast_variables
from wavemart.operators.union import union_by_name
from wavemart.operators.versions import (
    keep_latest,
    get_latest_by_key,
    locate_latest_records,
)
from wavemart.plans.lake import Lake, prepare_derived_raw_path
from wavemart.plans.rules import digest
from wavemart.plans.survey import Survey
from wavemart.session import run_concurrently
from wavemart.sources import files
from wavemart.sources.layers import (
    read_layer,
    read_table,
    stored_partitions,
    write_folder,
    write_partition,
    write_table,
)
from wavemart.sources.scratch import materialise

logger = logging.getLogger(__name__)

_UPDATES_SCHEMA = SCHEMAS["survey_updates"]

# The stored counts by month and state, and each typed record's contribution to them.
_COUNT_EXPRESSIONS = {
    "total": "1L",
    "sintomaticos": f"IF({SYMPTOMATIC.condition}, 1L, 0L)",
}
_COUNTS_SCHEMA = f"{PERIOD} string, uf int, total bigint, sintomaticos bigint"
_CONTRIBUTION_SCHEMA = f"{RECORD_KEY} bigint, {_COUNTS_SCHEMA}"
_CONTRIBUTION_COLUMNS = (
    RECORD_KEY,
    PERIOD,
    "uf",
    *(f"{sql} AS {name}" for name, sql in _COUNT_EXPRESSIONS.items()),
)


def deduplicate_interviews(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Write the last-loaded raw record per person and month; return its row and interview counts.

    A record with a null in its person key cannot be matched, so it is deduplicated by record key.
    The retained records are written as the raw layer of ``out``, making it a valid data directory.
    """
    survey = Survey(spark, data_dir)
    raw = survey.raw_as_stored()
    path = prepare_derived_raw_path(survey, out, "deduplicate_interviews")
    keys = [PERIOD, *PERSON_KEY]
    dedup_keys = {key: key for key in keys}
    dedup_keys["unmatched"] = f"IF({all_not_null(keys)}, NULL, {RECORD_KEY})"
    latest_records = materialise(
        locate_latest_records(raw, dedup_keys, RECORD_KEY), "chosen"
    )
    write_table(
        keep_latest(raw, latest_records, dedup_keys, RECORD_KEY, max_broadcast_bytes),
        path,
        PERIOD,
    )
    return latest_records.selectExpr(
        RECORD_KEY, *keys, "source_rows", "records AS interviews"
    )


def merge_survey_updates(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge all corrections, deletes and late arrivals into the store and return its records."""
    store = RecordStore(Lake(spark, out))
    store.merge(Survey(spark, data_dir))
    return store.read()


def refresh_state_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Refresh the stored counts by month and state, and return them before and after updates."""
    counts = StateCounts(Lake(spark, out))
    counts.refresh(Survey(spark, data_dir))
    snapshots = {"before": counts.uncorrected(), "after": counts.corrected()}
    combined = union_by_name(
        table.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in _COUNT_EXPRESSIONS}
        )
        for suffix, table in snapshots.items()
    )
    return _sum_by_month_and_state(
        combined,
        [f"{name}_{suffix}" for name in _COUNT_EXPRESSIONS for suffix in snapshots],
    )


class RecordStore:
    """Survey records, partitioned by month, with each record's latest update applied.

    A month's receipt holds its raw data version and digests of the records that updates remove or
    add. When the receipt is missing or stale, the partition is rebuilt from the raw layer and the
    updates, never from its own stored rows, so a run can safely be interrupted at any point.
    """

    SCHEMA = StructType(
        [_UPDATES_SCHEMA[name] for name in (RECORD_KEY, "update_id", *RECORD_FIELDS)]
    )

    def __init__(self, lake: Lake):
        self.lake = lake
        self.path = lake.path("records")

    def read(self) -> DataFrame:
        return read_layer(self.lake.spark, self.path, self.SCHEMA, PERIOD)

    def merge(self, survey: Survey) -> list[str]:
        """Merge the raw layer and all updates into the store, and return the rebuilt months."""
        versions = survey.raw_versions()
        updates = survey.table("survey_updates")
        latest_updates = materialise(
            get_latest_by_key(updates.drop("received_at"), RECORD_KEY, UPDATE_ORDER),
            "updates",
        )
        updated_keys = broadcast_if_fits(latest_updates.select(RECORD_KEY))
        upserts = latest_updates.filter(f"NOT {IS_DELETE}").select(*self.SCHEMA.names)
        superseded = survey.raw.select(RECORD_KEY, PERIOD).join(
            updated_keys, RECORD_KEY, "left_semi"
        )
        change_digests = {
            "in": _compute_monthly_digests(upserts),
            "out": _compute_monthly_digests(superseded),
        }

        def build_partition(period: str) -> DataFrame:
            unchanged_raw = filter_periods(survey.raw, PERIOD, [period]).join(
                updated_keys, RECORD_KEY, "left_anti"
            )
            unchanged = unchanged_raw.selectExpr(
                RECORD_KEY, "BIGINT(NULL) AS update_id", *RECORD_FIELDS
            )
            return unchanged.distinct().unionByName(
                filter_periods(upserts, PERIOD, [period])
            )

        rebuilt_months = refresh_months(
            self.lake, self.path, {"raw": versions} | change_digests, build_partition
        )
        logger.info("Rebuilt the months %s", rebuilt_months)
        return rebuilt_months


class StateCounts:
    """Counts by month and state, maintained incrementally without re-aggregating the raw layer.

    Each raw record's contribution is stored once per version of its month. A refresh compares the
    latest updates with those previously applied and adds only the delta. Checkpoints alternate
    between two directories, so the previous one survives an interrupted run.
    """

    def __init__(self, lake: Lake):
        self.lake, self.spark = lake, lake.spark
        self.contributions_path = lake.path("state_contributions")
        self.uncorrected_path = lake.path("state_counts_uncorrected")
        self.corrected_path = lake.path("state_counts")
        self.state_path = lake.path("state_counts_applied")

    def uncorrected(self) -> DataFrame:
        return read_table(self.spark, self.uncorrected_path, _COUNTS_SCHEMA)

    def corrected(self) -> DataFrame:
        return read_table(self.spark, self.corrected_path, _COUNTS_SCHEMA)

    def refresh(self, survey: Survey) -> None:
        profile_json = survey.profile.to_json()
        versions = {
            period: digest(raw_version, profile_json)
            for period, raw_version in survey.raw_versions().items()
        }
        originals = self._originals(survey, versions)
        checkpoint = files.read_receipt(self.spark, self.state_path) or {
            "slot": 1,
            "raw": None,
        }
        slot = 1 - checkpoint["slot"]
        current_dir, previous_dir = (
            files.join(self.state_path, str(index)) for index in (slot, 1 - slot)
        )
        latest_contributions = _get_latest_contributions(
            survey.updates(), survey.profile
        )
        write_folder(latest_contributions, files.join(current_dir, "updates"))
        counts = self.uncorrected()
        signed_updates = self._applied(current_dir, sign=1)
        if checkpoint["raw"] == versions:
            counts = read_table(
                self.spark, files.join(previous_dir, "counts"), _COUNTS_SCHEMA
            )
            signed_updates = signed_updates.union(self._applied(previous_dir, sign=-1))

        # Retract a record's original contribution on its first update; restore it if no updates remain.
        original_signs = (
            signed_updates.groupBy(RECORD_KEY)
            .agg(F.expr("-sum(sign) AS sign"))
            .filter("sign <> 0")
        )
        signed_originals = originals.join(
            broadcast_if_fits(materialise(original_signs, "flips")), RECORD_KEY
        )
        delta_exprs = (f"sign * {name} AS {name}" for name in _COUNT_EXPRESSIONS)
        deltas = signed_updates.unionByName(signed_originals).selectExpr(
            PERIOD, "uf", *delta_exprs
        )
        refreshed = _sum_by_month_and_state(
            counts.unionByName(deltas), list(_COUNT_EXPRESSIONS)
        )
        error_expr = (
            "raise_error('Stored counts went negative; refresh into a new folder')"
        )
        validated = refreshed.filter(
            f"IF(least(total, sintomaticos) < 0, {error_expr}, total > 0)"
        )
        write_folder(validated, files.join(current_dir, "counts"))
        files.write_receipt(
            self.spark, self.state_path, {"slot": slot, "raw": versions}
        )
        stored = read_table(
            self.spark, files.join(current_dir, "counts"), _COUNTS_SCHEMA
        )
        write_table(stored, self.corrected_path)

    def _originals(self, survey: Survey, versions: dict[str, str]) -> DataFrame:
        """Return each valid raw record's contribution, refreshing the uncorrected counts if stale."""

        def build_contributions(period: str) -> DataFrame:
            people = survey.people(keep=[RECORD_KEY], periods=[period])
            return people.selectExpr(*_CONTRIBUTION_COLUMNS).distinct()

        refresh_months(
            self.lake, self.contributions_path, {"raw": versions}, build_contributions
        )
        schema = StructType.fromDDL(_CONTRIBUTION_SCHEMA)
        originals = read_layer(self.spark, self.contributions_path, schema, PERIOD)
        if files.read_receipt(self.spark, self.uncorrected_path) != versions:
            write_table(
                _sum_by_month_and_state(originals, list(_COUNT_EXPRESSIONS)),
                self.uncorrected_path,
            )
            files.write_receipt(self.spark, self.uncorrected_path, versions)
        return originals

    def _applied(self, folder: str, sign: int) -> DataFrame:
        updates = read_table(
            self.spark, files.join(folder, "updates"), _CONTRIBUTION_SCHEMA
        )
        return updates.withColumn("sign", F.lit(sign))


def refresh_months(
    lake: Lake,
    path: str,
    source_versions: Mapping[str, dict],
    build_partition: Callable[[str], DataFrame],
) -> list[str]:
    """Rebuild the partitions for which any source changed or was removed; return their months."""
    files.make_folder(lake.spark, path)
    periods = set(stored_partitions(lake.spark, path, PERIOD)).union(
        *source_versions.values()
    )
    receipts = {
        period: {
            name: by_month.get(period) for name, by_month in source_versions.items()
        }
        for period in sorted(periods)
    }
    stale_periods = [
        period for period in receipts if lake.receipt(path, period) != receipts[period]
    ]

    def refresh_partition(period: str) -> None:
        write_partition(build_partition(period), path, PERIOD, period)
        lake.mark_finished(path, period, receipts[period])

    run_concurrently(
        lake.spark, (partial(refresh_partition, period) for period in stale_periods)
    )
    return stale_periods


def _compute_monthly_digests(rows: DataFrame) -> dict[str, str]:
    """Return an order-independent checksum of each month's rows for change detection."""
    checksum = F.expr(
        "CAST(sum(CAST(xxhash64(to_json(struct(*))) AS DECIMAL(38, 0))) AS STRING)"
    )
    return dict(
        collect_bounded(rows.groupBy(PERIOD).agg(checksum), MAX_MONTHS, "months")
    )


def _get_latest_contributions(updates: DataFrame, profile: Profile) -> DataFrame:
    """Return the contribution of each record's latest update, or zero if deleted or invalid."""
    is_counted = f"{is_true(profile.valid)} AND NOT {IS_DELETE}"
    contribution_exprs = (
        f"IF({is_counted}, {sql}, 0L) AS {name}"
        for name, sql in _COUNT_EXPRESSIONS.items()
    )
    typed = cast_variables(updates, profile, [RECORD_KEY, "op", *UPDATE_ORDER])
    versions = typed.selectExpr(
        RECORD_KEY, PERIOD, "uf", *contribution_exprs, *UPDATE_ORDER
    )
    return get_latest_by_key(versions, RECORD_KEY, UPDATE_ORDER).drop(*UPDATE_ORDER)


def _sum_by_month_and_state(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    sums = (F.expr(f"coalesce(sum({column}), 0) AS {column}") for column in columns)
    return rows.groupBy(PERIOD, "uf").agg(*sums)
