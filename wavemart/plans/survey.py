"""Read survey tables from a data directory or a registered database."""

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wavemart.functions.sql import is_in, literal, stack
from wavemart.health.labels import DEFAULT_CODEBOOK
from wavemart.health.questionnaire import (
    MAX_MONTHS,
    PERIOD,
    QUESTIONS,
    REGION,
    STATE_NAME,
)
from wavemart.health.tables import RAW_SCHEMA, SCHEMAS, raw_schema
from wavemart.operators.bounded import collect_bounded
from wavemart.operators.codebook import Codebook, Label, load_codebook
from wavemart.operators.compare import filter_periods
from wavemart.operators.conform import (
    Bands,
    Profile,
    conform,
    add_descriptions,
    filter_valid,
    cast_variables,
    add_missing_variables,
)
from wavemart.operators.measures import Measure, aggregate_measures
from wavemart.operators.ranking import Spans
from wavemart.operators.union import union_by_name
from wavemart.plans.published import CONFORMED_TABLE, RAW_TABLE, Published
from wavemart.plans.rules import ConformRules, RulesStore
from wavemart.sources import files
from wavemart.sources.layers import (
    apply_layer_schema,
    read_partition_receipt,
    partition_folder,
    read_layer,
    read_table,
    stored_partitions,
)
from wavemart.sources.releases import Release, Releases
from wavemart.sources.staging import wait_for_pending_commits
from wavemart.sources.waves import LandedWave

MAX_LISTED_FILES = 50_000
ADDED_QUESTIONS = "questions"
RELEASES = "releases"

Source = str | Published

_STATE_LABELS = (STATE_NAME.variable, REGION.variable)
_IS_STATE_LABEL = is_in("variable", _STATE_LABELS)


class Survey:
    """Lazy access to the tables of a data directory or of the lake backing a database.

    Responses are parsed with ``profile``, falling back to the stored profile and then the built-in
    one. Labels come from the directory's lookup tables, with the same fallback order.
    """

    def __init__(
        self, spark: SparkSession, source: Source, profile: Profile | None = None
    ):
        self.spark = spark
        self._published = source if isinstance(source, Published) else None
        self.data_dir = source.folder(spark) if self._published else str(source)
        wait_for_pending_commits(spark, self.data_dir)
        self._stored = RulesStore(spark, self.data_dir)
        self.is_lake = self._stored.version() is not None
        self.profile = profile or self._stored.profile()

    @cached_property
    def rules(self) -> ConformRules:
        return ConformRules(self.profile, self.codebook())

    def path(self, table: str) -> str:
        return files.join(self.data_dir, f"{table}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(self.spark, self.path(name), SCHEMAS[name])

    def updates(self) -> DataFrame:
        """Read the record updates, filling missing profile variables with nulls."""
        return add_missing_variables(self.table("survey_updates"), self.profile)

    @cached_property
    def raw(self) -> DataFrame:
        """The raw layer. Question columns missing from its files are read as null."""
        schema = raw_schema([*QUESTIONS, *get_added_columns(self.spark, self.data_dir)])
        return self._layer("survey_raw", RAW_TABLE, schema)

    def raw_as_stored(self) -> DataFrame:
        """Read the raw layer with its physical schema, for validation and copy jobs."""
        path = self.path("survey_raw")
        inferred = self.spark.read.parquet(path).schema
        schema = StructType(
            [
                RAW_SCHEMA[PERIOD] if field.name == PERIOD else field
                for field in inferred
            ]
        )
        # Spark infers the schema from a single file, which may predate newly added columns.
        for name in get_added_columns(self.spark, self.data_dir):
            if name not in schema.names:
                schema.add(name, "string")
        return read_layer(self.spark, path, schema, PERIOD)

    def conformed(self) -> DataFrame:
        """Read the lake's conformed layer if it exists; otherwise conform the raw rows on read."""
        if self.is_lake and files.exists(self.spark, self.path("survey_conformed")):
            return self._layer("survey_conformed", CONFORMED_TABLE, self.profile.schema)
        return conform(self.raw, self.profile, self.codebook())

    def release(self) -> Release | None:
        """Return the current release of marts and exports for a lake or a marts-only directory.

        Marts next to a raw table with no stored rules are ignored: they may come from other data.
        """
        if not self.is_lake and files.exists(self.spark, self.path("survey_raw")):
            return None
        return Releases(self.spark, files.join(self.data_dir, RELEASES)).in_force()

    def raw_version(self, period: str) -> str | None:
        """Return a month's raw data version for change detection, or ``None`` without a raw table.

        Months written by the loader use the version in their receipt. If the table is not
        partitioned by month, all months share one version.
        """
        if period not in self._partitions:
            return self._table_version
        folder = partition_folder(self.path("survey_raw"), PERIOD, period)
        receipt = files.read_receipt(self.spark, folder)
        return receipt["version"] if receipt else files.fingerprint(self.spark, folder)

    def raw_versions(self) -> dict[str, str]:
        """Return the version of each month in the raw layer."""
        return {
            period: self.raw_version(period)
            for period in self._partitions or self._periods
        }

    @cached_property
    def _periods(self) -> list[str]:
        period_rows = collect_bounded(
            self.raw.select(PERIOD).distinct(), MAX_MONTHS, "months"
        )
        return sorted(row[PERIOD] for row in period_rows)

    @cached_property
    def _partitions(self) -> list[str]:
        return stored_partitions(self.spark, self.path("survey_raw"), PERIOD)

    @cached_property
    def _table_version(self) -> str | None:
        return files.fingerprint(self.spark, self.path("survey_raw"))

    def waves(self) -> list[LandedWave]:
        """Return the listed monthly files in delivery order, including undelivered ones."""
        file_rows = collect_bounded(
            self.table("wave_files"), MAX_LISTED_FILES, "listed files"
        )
        lines_df = self.table("wave_lines")
        waves = [
            LandedWave(row[PERIOD], row.file_id, row.header, lines_df)
            for row in file_rows
        ]
        return sorted(waves, key=lambda wave: wave.file_id)

    def codebook(
        self, descriptions: Iterable[Label | Bands] | None = None
    ) -> Codebook | None:
        """Load the full codebook, or only the lookup tables that ``descriptions`` need, if any."""
        if descriptions is None:
            return load_codebook(
                self._state_labels().unionByName(self.question_labels())
            )
        variables = {spec.variable for spec in descriptions if isinstance(spec, Label)}
        label_dfs = []
        if variables.intersection(_STATE_LABELS):
            label_dfs.append(self._state_labels())
        if variables.difference(_STATE_LABELS):
            label_dfs.append(self.question_labels())
        return load_codebook(union_by_name(label_dfs)) if label_dfs else None

    def question_labels(self) -> DataFrame:
        """Return all question labels. Questions added by a data dictionary keep its labels."""
        if not files.exists(self.spark, self.path("codebook")):
            return self._known_labels.filter(f"NOT ({_IS_STATE_LABEL})")
        if not self.profile.extras:
            return self.table("codebook")
        is_extra = is_in("variable", [extra.name for extra in self.profile.extras])
        base_labels_df = self.table("codebook").filter(f"NOT ({is_extra})")
        return base_labels_df.unionByName(self._known_labels.filter(is_extra))

    def people(
        self,
        *descriptions: str,
        keep: Sequence[str] = (),
        periods: Iterable[str] | None = None,
    ) -> DataFrame:
        """Return valid rows with conformed codes, the requested descriptions and ``keep`` columns.

        ``keep`` holds expressions over the raw columns. Columns unused downstream are pruned, so
        they are neither read nor parsed.
        """
        specs = self.profile.describing(descriptions)
        return add_descriptions(self._valid(keep, periods), specs, self.codebook(specs))

    def summary(
        self,
        keys: Sequence[str],
        measures: Sequence[Measure],
        keep: Sequence[str] = (),
        periods: Iterable[str] | None = None,
        where: str | None = None,
    ) -> DataFrame:
        """Aggregate measures over valid rows by codes, descriptions or ``keep`` columns."""
        specs = self.profile.describing(keys)
        codebook = self.codebook(specs)
        # A description derived from another key cannot split a group, so add it after aggregation.
        post_agg_specs = [spec for spec in specs if spec.column in keys]
        pre_agg_specs = [spec for spec in specs if spec not in post_agg_specs]
        group_keys = [
            key for key in keys if key not in {spec.name for spec in post_agg_specs}
        ]
        df = self._valid(keep, periods)
        if where:
            df = df.filter(where)
        agg_df = aggregate_measures(
            add_descriptions(df, pre_agg_specs, codebook), group_keys, measures
        )
        if not post_agg_specs:
            return agg_df
        measure_names = [measure.name for measure in measures]
        return add_descriptions(agg_df, post_agg_specs, codebook).selectExpr(
            *keys, *measure_names
        )

    def _valid(self, keep: Sequence[str], periods: Iterable[str] | None) -> DataFrame:
        raw_df = filter_periods(self.raw, PERIOD, periods)
        return filter_valid(cast_variables(raw_df, self.profile, keep), self.profile)

    def _layer(self, folder: str, table: str, schema: StructType) -> DataFrame:
        if self._published is None:
            return read_layer(self.spark, self.path(folder), schema, PERIOD)
        return apply_layer_schema(
            self._published.table(self.spark, table), self.path(folder), schema, PERIOD
        )

    def _state_labels(self) -> DataFrame:
        if not files.exists(self.spark, self.path("states")):
            return self._known_labels.filter(_IS_STATE_LABEL)
        rows = ([literal(variable), "uf", variable] for variable in _STATE_LABELS)
        return self.table("states").selectExpr(
            stack(["variable", "code", "label"], rows)
        )

    @cached_property
    def _known_labels(self) -> DataFrame:
        return (
            self._stored.labels()
            if self.is_lake
            else DEFAULT_CODEBOOK.as_table(self.spark)
        )


def get_added_columns(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the raw columns introduced by loaded files, in the order they were added."""
    return (files.read_receipt(spark, files.join(data_dir, ADDED_QUESTIONS)) or {}).get(
        "names", []
    )


def get_record_ranges(
    spark: SparkSession, layer: str, periods: Sequence[str] | None
) -> Spans | None:
    """Return the record number range of the given raw months (or all), if the loader saved it."""
    if periods is None:
        periods = stored_partitions(spark, layer, PERIOD)
    receipts = {
        period: read_partition_receipt(spark, layer, PERIOD, period) or {}
        for period in periods
    }
    if not receipts or any("first" not in receipt for receipt in receipts.values()):
        return None
    return {
        period: (r["first"], r["last"]) for period, r in receipts.items() if r["rows"]
    }
