"""Layout of a run's output folder, with readers and writers for each layer, mart and export.

    survey_raw.parquet/ano_mes=.../         all columns as strings      table sor_survey
    survey_conformed.parquet/ano_mes=.../   typed and labelled          table sot_survey
    quarantine/ano_mes=.../                 quarantined records         table quarantine_survey
    rules/                                  the profile and labels of the conformed layer
    questions/                              columns added by source files so far
    cells/ano_mes=.../                      base aggregates for all marts
    releases/                               the marts and their CSVs    tables spec_*
    previews/<table>/mes=.../               each month's first rows as CSV
    reports/<report>/<report>.csv           saved reports as CSV

The raw layer uses the name that jobs expect, so a lake is also a data folder for any analysis.
Each completed month has a receipt recording everything its rows depend on. Stored data is not
modified until its replacement is fully written; see :mod:`wavemart.sources.staging` for the layers
and :mod:`wavemart.sources.releases` for the marts.
"""

import hashlib
import logging
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wavemart.functions.sql import identifier
from wavemart.health.marts import CELLS, MARTS
from wavemart.health.questionnaire import MAX_MONTHS, PERIOD, QUESTIONS, RECORD_KEY
from wavemart.health.tables import QUARANTINE_SCHEMA, raw_schema
from wavemart.operators.audit import count_rows_per_period
from wavemart.operators.bounded import collect_bounded
from wavemart.operators.codebook import Codebook, override_labels
from wavemart.operators.conform import (
    Profile,
    finalize_conformed,
    require_columns,
    prepare_valid_rows,
)
from wavemart.operators.digests import checksum, non_null_row_hash
from wavemart.operators.measures import Mart, Total, aggregate_measures
from wavemart.operators.ranking import head_per_group_pruned
from wavemart.plans.published import (
    CONFORMED_TABLE,
    MART_PREFIX,
    QUARANTINE_TABLE,
    RAW_TABLE,
    Published,
)
from wavemart.plans.rules import ConformRules, RulesStore, digest
from wavemart.plans.survey import (
    ADDED_QUESTIONS,
    RELEASES,
    Survey,
    get_added_columns,
    get_record_ranges,
)
from wavemart.session import run_concurrently
from wavemart.sources import catalog, files
from wavemart.sources.exports import export_previews
from wavemart.sources.layers import (
    mark_finished,
    read_partition_receipt,
    partition_folder,
    read_layer,
    read_partition,
    read_table,
    stored_partitions,
    write_folder,
)
from wavemart.sources.releases import Draft, NoReleaseError, Release, Releases
from wavemart.sources.scratch import new_scratch_path, materialise
from wavemart.sources.staging import Change, roll_back_incomplete_commits

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 100

# Stats in a raw month's receipt: the record key range for previews, and a checksum for audits.
_RECEIPT_STATS = (
    Total("rows", "count(*)"),
    Total("first", f"min({RECORD_KEY})"),
    Total("last", f"max({RECORD_KEY})"),
    checksum("content"),
)


class Lake:
    """A writable data lake at ``root``, or at a new path in the shared scratch folder.

    Data is conformed using ``profile``, which defaults to the stored profile. The raw schema always
    includes the ``presumed`` questions, and evolves as source files add new ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        profile: Profile | None = None,
        presumed: Sequence[str] = QUESTIONS,
    ):
        self.spark = spark
        self.presumed = presumed
        self.root = str(root) if root else new_scratch_path(spark, "lake")
        self.raw_path = self.path("survey_raw.parquet")
        self.conformed_path = self.path("survey_conformed.parquet")
        self.quarantine_path = self.path("quarantine")
        self.cells_path = self.path("cells")
        self.stored_rules = RulesStore(spark, self.root)
        self.releases = Releases(spark, self.path(RELEASES))
        self._profile = profile
        roll_back_incomplete_commits(spark, self.root)

    @property
    def profile(self) -> Profile:
        return self._profile or self.stored_rules.profile()

    def rules(self, codebook: Codebook | None = None) -> ConformRules:
        """Return rules using the given or stored codebook. Extra questions keep their stored labels."""
        profile = self.profile
        stored_rules = self.stored_rules
        if codebook is None:
            return ConformRules(profile, stored_rules.codebook())
        retained_extras = [
            extra.name
            for extra in stored_rules.profile().extras
            if extra in profile.extras
        ]
        return ConformRules(
            profile,
            (
                override_labels(codebook, stored_rules.labels(), retained_extras)
                if retained_extras
                else codebook
            ),
        )

    def path(self, *parts: str) -> str:
        return files.join(self.root, *parts)

    def change(self) -> Change:
        """Start a transaction that replaces a set of this lake's folders together."""
        return Change(self.spark, self.root)

    def is_folder_of(self, survey: Survey) -> bool:
        """Return whether the survey is read from this lake's own raw layer."""
        lake_raw_path = self.raw_path
        survey_raw_path = survey.path("survey_raw")
        return files.qualify_path(self.spark, lake_raw_path) == files.qualify_path(
            self.spark, survey_raw_path
        )

    def months(self, layer: str) -> list[str]:
        return stored_partitions(self.spark, layer, PERIOD)

    def receipt(self, layer: str, period: str) -> dict | None:
        return read_partition_receipt(self.spark, layer, PERIOD, period)

    def mark_finished(self, layer: str, period: str, receipt: dict) -> None:
        mark_finished(self.spark, layer, PERIOD, period, receipt)

    def questions(self) -> list[str]:
        """Return the raw layer's question columns in first-seen order."""
        return list(
            dict.fromkeys([*self.presumed, *get_added_columns(self.spark, self.root)])
        )

    def admit_questions(self, names: Iterable[str]) -> list[str]:
        """Permanently add columns to the raw schema and return those that are new."""
        existing_columns = set(self.questions())
        new_columns = [
            name for name in dict.fromkeys(names) if name not in existing_columns
        ]
        if new_columns:
            receipt = {"names": get_added_columns(self.spark, self.root) + new_columns}
            with self.change() as change:
                files.write_receipt(
                    self.spark, change.replace(self.path(ADDED_QUESTIONS)), receipt
                )
        return new_columns

    def raw_schema(self) -> StructType:
        return raw_schema(self.questions())

    def raw(self) -> DataFrame:
        return read_layer(self.spark, self.raw_path, self.raw_schema(), PERIOD)

    def raw_month(self, period: str) -> DataFrame:
        return read_partition(
            self.spark, self.raw_path, self.raw_schema(), PERIOD, period
        )

    def quarantine(self) -> DataFrame:
        """Read the quarantined records with their original values, source file and reason."""
        files.make_folder(self.spark, self.quarantine_path)
        return read_layer(self.spark, self.quarantine_path, QUARANTINE_SCHEMA, PERIOD)

    def conformed(self) -> DataFrame:
        return read_layer(self.spark, self.conformed_path, self.profile.schema, PERIOD)

    def conformed_month(self, period: str) -> DataFrame:
        return read_partition(
            self.spark, self.conformed_path, self.profile.schema, PERIOD, period
        )

    def cells(self) -> DataFrame:
        return read_layer(
            self.spark, self.cells_path, CELLS.schema(self.profile.schema), PERIOD
        )

    def release(self) -> Release:
        """Return the current release. Use it to read several marts or exports from one snapshot."""
        release = self.releases.in_force()
        if release is None:
            raise NoReleaseError(f"No marts have been released in {self.root}")
        return release

    def mart(self, mart: Mart) -> DataFrame:
        return self.release().read(self.spark, mart.name)

    def mart_path(self, mart: Mart) -> str:
        return self.release().table_path(mart.name)

    def export_path(self, mart: Mart) -> str:
        """Return the path of a mart's CSV export in the current release."""
        return self.release().export_path(mart.name)

    def store_raw(self, survey: Survey) -> None:
        """Overwrite the raw layer from a data folder unless up to date. Files can be loaded later."""
        source_versions = survey.raw_versions()
        stored_versions = {
            month: (self.receipt(self.raw_path, month) or {}).get("version")
            for month in self.months(self.raw_path)
        }
        if self.is_folder_of(survey) or (
            stored_versions and stored_versions == source_versions
        ):
            return
        self.admit_questions(get_added_columns(self.spark, survey.data_dir))
        with self.change() as change:
            staging_path = change.replace(self.raw_path)
            write_folder(survey.raw, staging_path, PERIOD)
            staged_df = read_layer(self.spark, staging_path, survey.raw.schema, PERIOD)
            for period, stats in compute_raw_stats(staged_df).items():
                receipt = {"file_id": 0, "version": source_versions[period]}
                self.mark_finished(staging_path, period, receipt | stats)
            change.withdraw(self.quarantine_path)

    def conform_layer(
        self,
        change: Change,
        survey: Survey,
        raw_df: DataFrame,
        rules: ConformRules,
        strict: bool = False,
    ) -> tuple[dict[str, int], int]:
        """Stage a full overwrite of the conformed layer and its rules in ``change``.

        Return the accepted row count per month and the total number of rejected rows.
        """
        conformed_df, observation = _conform_with_observation(raw_df, rules, strict)
        staging_path = change.replace(self.conformed_path)
        write_tasks = [
            partial(write_folder, conformed_df, staging_path, PERIOD),
            partial(self.stored_rules.replace, change, rules),
        ]
        run_concurrently(self.spark, write_tasks)
        # These counts come from Parquet footers.
        counts_df = count_rows_per_period(
            read_layer(self.spark, staging_path, conformed_df.schema, PERIOD), PERIOD
        )
        accepted_counts = dict(sorted(collect_bounded(counts_df, MAX_MONTHS, "months")))
        for period, row_count in accepted_counts.items():
            source_metadata = _build_source_metadata(survey.raw_version(period), rules)
            self.mark_finished(
                staging_path,
                period,
                source_metadata | _build_outcome_metadata(strict, row_count),
            )
        return accepted_counts, observation.get.get("rows", 0) - sum(
            accepted_counts.values()
        )

    def conform_month(
        self,
        change: Change,
        raw_df: DataFrame,
        period: str,
        version: str,
        rules: ConformRules,
        strict: bool = False,
        anew: bool = False,
    ) -> None:
        """Stage a month's conformed rows in ``change``. Skip if up to date, unless ``anew`` is set."""
        source_metadata = _build_source_metadata(version, rules)
        stored_receipt = None if anew else self.receipt(self.conformed_path, period)
        if (
            stored_receipt
            and source_metadata.items() <= stored_receipt.items()
            and stored_receipt["strict"] >= strict
        ):
            return
        conformed_df, observation = _conform_with_observation(raw_df, rules, strict)
        staging_path = change.replace(month_folder(self.conformed_path, period))
        write_folder(conformed_df.drop(PERIOD), staging_path)
        accepted_count = read_table(
            self.spark, staging_path, conformed_df.schema
        ).count()
        files.write_receipt(
            self.spark,
            staging_path,
            source_metadata | _build_outcome_metadata(strict, accepted_count),
        )
        rejected_count = observation.get.get("rows", 0) - accepted_count
        logger.info(
            "%s: %d rows accepted, %d rejected", period, accepted_count, rejected_count
        )

    def draft(
        self,
        content_version: str | None = None,
        marts: Sequence[Mart] = MARTS,
        anew: bool = False,
    ) -> Draft:
        """Start a draft release of the marts. It is resumable if ``content_version`` is given."""
        source_versions = {
            mart.name: content_version and digest(content_version, mart)
            for mart in marts
        }
        return self.releases.draft(source_versions, anew)

    def store_mart(self, mart: Mart, df: DataFrame) -> DataFrame:
        """Publish a new version of one mart and its CSV export, and return the stored mart."""
        draft = self.draft(marts=[mart])
        draft.write(mart.name, df, mart.order)
        return draft.publish().read(self.spark, mart.name)

    def store_marts(
        self, conformed_df: DataFrame, content_version: str | None = None
    ) -> Release:
        """Build and publish all six marts in one pass over the conformed rows."""
        draft = self.draft(content_version)
        write_marts(draft, lambda: materialise(CELLS.build(conformed_df), "cells"))
        return draft.publish()

    def preview(
        self,
        change: Change,
        table: str,
        preview_df: DataFrame,
        periods: Sequence[str] | None = None,
    ) -> None:
        """Stage a layer's preview export in ``change``, for all months or only ``periods``."""
        columns = drop_ordering_columns(preview_df).columns
        export_previews(
            change, preview_df, self.path("previews", table), PERIOD, columns, periods
        )

    def register(
        self, database: str | None = None, plain_tables: bool = False
    ) -> Published:
        """Register both layers and the marts in a database. This is idempotent."""
        self.register_layers(database)
        return self.register_marts(database, plain_tables)

    def register_layers(self, database: str | None = None) -> Published:
        """Register both layers, and the quarantine if it exists, as external tables."""
        published = self._database(database)
        table_specs = [
            (RAW_TABLE, self.raw_path, self.raw_schema()),
            (CONFORMED_TABLE, self.conformed_path, self.stored_rules.profile().schema),
        ]
        if files.exists(self.spark, self.quarantine_path):
            table_specs.append(
                (QUARANTINE_TABLE, self.quarantine_path, QUARANTINE_SCHEMA)
            )
        register = partial(catalog.register_table, self.spark, published.database)
        run_concurrently(
            self.spark,
            (partial(register, *table_spec, PERIOD) for table_spec in table_specs),
        )
        logger.info(
            "Registered %d layers in the database %s",
            len(table_specs),
            published.database,
        )
        return published

    def register_raw(
        self, database: str | None = None, loaded: Sequence[str] | None = None
    ) -> Published:
        """Register only the raw layer, with its schema and all partitions or those in ``loaded``."""
        published = self._database(database)
        files.make_folder(self.spark, self.raw_path)
        table_spec = (RAW_TABLE, self.raw_path, self.raw_schema(), PERIOD)
        catalog.register_table(self.spark, published.database, *table_spec, loaded)
        return published

    def register_marts(
        self, database: str | None = None, plain_tables: bool = False
    ) -> Published:
        """Register the current release under the mart names, which is all that reports need.

        By default the marts are views that switch atomically between releases. Use ``plain_tables``
        when other engines share the catalog. A database keeps the kind it already uses.
        """
        release = self.release()
        published = self._database(database)
        existing_tables = catalog.list_tables(self.spark, published.database)
        use_plain_tables = plain_tables or any(
            name in existing_tables for name in release.tables
        )
        if use_plain_tables and catalog.RELEASE_VIEW not in existing_tables:
            catalog.pin_release(self.spark, published.database, release)
        else:
            catalog.switch_release(self.spark, published.database, release)
        logger.info(
            "The database %s shows release %d", published.database, release.number
        )
        return published

    def refresh_tables(self, database: str | None = None) -> None:
        """Invalidate this session's cached file listings for the registered layers."""
        for table in (RAW_TABLE, CONFORMED_TABLE, QUARANTINE_TABLE):
            name = catalog.table_name(self._database_name(database), table)
            if self.spark.catalog.tableExists(name):
                self.spark.catalog.refreshTable(name)

    def _database(self, database: str | None) -> Published:
        published = Published(self._database_name(database))
        catalog.create_database(self.spark, published.database, self.path("database"))
        return published

    def _database_name(self, database: str | None) -> str:
        # Derive the default name from the lake's root so that two lakes never share tables.
        return (
            database or f"survey_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )


def month_folder(layer: str, period: str) -> str:
    return partition_folder(layer, PERIOD, period)


def record_hash_expr(raw_df: DataFrame) -> str:
    """Build a raw record hash expression that is the same for partition and full-layer reads."""
    return non_null_row_hash(name for name in raw_df.columns if name != PERIOD)


def compute_raw_stats(raw_df: DataFrame) -> dict[str, dict]:
    """Compute the receipt stats for each month of a raw table."""
    hashed_df = raw_df.selectExpr(
        PERIOD, RECORD_KEY, f"{record_hash_expr(raw_df)} AS content"
    )
    stats_rows = collect_bounded(
        aggregate_measures(hashed_df, [PERIOD], _RECEIPT_STATS), MAX_MONTHS, "months"
    )
    return {
        row[PERIOD]: {stat.name: row[stat.name] for stat in _RECEIPT_STATS}
        for row in stats_rows
    }


def has_stats_mismatch(receipt: dict, stats: dict | None) -> bool:
    """Return whether a month's :func:`compute_raw_stats` (None if empty) differ from its receipt."""
    actual_stats = stats or {"rows": 0}
    return any(
        receipt.get(name, value) != value for name, value in actual_stats.items()
    )


def write_marts(
    draft: Draft, load_cells: Callable[[], DataFrame], marts: Sequence[Mart] = MARTS
) -> None:
    """Roll up and write the marts missing from a draft. ``load_cells`` is called only if needed."""
    missing_marts = [mart for mart in marts if not draft.has(mart.name)]
    if missing_marts:
        cells_df = load_cells()
        table_specs = [
            (mart.name, mart.build_from(cells_df, CELLS), mart.order)
            for mart in missing_marts
        ]
        run_concurrently(
            cells_df.sparkSession,
            (partial(draft.write, *table_spec) for table_spec in table_specs),
        )


def get_raw_preview_rows(
    raw_df: DataFrame, layer: str, num_rows: int, periods: Sequence[str] | None = None
) -> DataFrame:
    """Return each month's first rows, numbered in load order, optionally only for ``periods``.

    ``raw_df`` is read from the folder ``layer``, whose receipts may give each month's key range.
    """
    return head_per_group_pruned(
        raw_df,
        PERIOD,
        RECORD_KEY,
        num_rows,
        get_record_ranges(raw_df.sparkSession, layer, periods),
    )


def get_conformed_preview_rows(
    raw_df: DataFrame,
    layer: str,
    rules: ConformRules,
    num_rows: int,
    periods: Sequence[str] | None = None,
) -> DataFrame:
    """Return each month's first conformed rows, built from raw since only raw keeps load order."""
    preview_df = get_raw_preview_rows(
        prepare_valid_rows(raw_df, rules.profile, [RECORD_KEY]),
        layer,
        num_rows,
        periods,
    )
    return finalize_conformed(
        preview_df, rules.profile, rules.codebook, keep=[RECORD_KEY, "posicao"]
    )


def drop_ordering_columns(preview_df: DataFrame) -> DataFrame:
    """Drop the columns used only to order preview rows."""
    return preview_df.drop(RECORD_KEY, "posicao")


def prepare_derived_raw_path(survey: Survey, out: str | None, job: str) -> str:
    """Prepare a path for a job's own raw table, refusing to overwrite one it did not write.

    A table derived from a lake inherits that lake's rules and questions, so it is read the same way.
    """
    lake = Lake(survey.spark, out)
    ownership_marker = {"raw_layer_by": job}
    is_owned_by_job = files.read_receipt(
        lake.spark, lake.root
    ) == ownership_marker and not lake.is_folder_of(survey)
    if files.exists(lake.spark, lake.raw_path) and not is_owned_by_job:
        raise FileExistsError(f"{job} would replace the raw layer at {lake.raw_path}")
    files.write_receipt(lake.spark, lake.root, ownership_marker)
    lake.admit_questions(get_added_columns(lake.spark, survey.data_dir))
    if survey.is_lake:
        with lake.change() as change:
            lake.stored_rules.replace(change, survey.rules)
    return lake.raw_path


def require_marts(spark: SparkSession, published: Published) -> list[str]:
    """List the marts in the database, raising ``LookupError`` if any of the six is missing."""
    registered_marts = catalog.list_tables(spark, published.database, MART_PREFIX)
    missing_marts = [mart.name for mart in MARTS if mart.name not in registered_marts]
    if missing_marts:
        raise LookupError(f"{published.database} lacks {', '.join(missing_marts)}")
    logger.info("%s holds %s", published.database, ", ".join(registered_marts))
    return registered_marts


def _conform_with_observation(
    raw_df: DataFrame, rules: ConformRules, strict: bool
) -> tuple[DataFrame, Observation]:
    """Return the conformed rows and an observation that counts raw input rows during the write."""
    profile = rules.profile
    observation = Observation()
    require_columns(raw_df, profile.input_columns)
    input_df = raw_df.select(*map(identifier, profile.input_columns))
    valid_df = prepare_valid_rows(
        input_df.observe(observation, F.expr("count(*) AS rows")),
        profile,
        strict=strict,
    )
    return finalize_conformed(valid_df, profile, rules.codebook), observation


def _build_source_metadata(version: str, rules: ConformRules) -> dict:
    return {"version": version, "rules": rules.version}


def _build_outcome_metadata(strict: bool, accepted_count: int) -> dict:
    return {"strict": strict, "accepted": accepted_count}
