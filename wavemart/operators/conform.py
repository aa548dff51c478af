"""Conform raw string data into typed, labeled and validated rows according to a profile."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from wavemart.functions.codes import code, long_code, parse_code_strict
from wavemart.functions.labels import bucketize
from wavemart.functions.sql import identifier
from wavemart.operators.codebook import Codebook, Label


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


@dataclass(frozen=True)
class Bands:
    """Spec for a column ``name`` that buckets ``column``; each edge starts the next bucket."""

    name: str
    column: str
    edges: Sequence[int]
    labels: Sequence[str]
    default: str | None = None

    @property
    def sql(self) -> str:
        return bucketize(self.column, self.edges, self.labels, self.default)


@dataclass(frozen=True)
class Extra:
    """An additional survey variable, stored as a code under its raw column name.

    Setting ``default``, the label for null and unmapped codes, also adds a ``<name>_desc`` column.
    """

    name: str
    default: str | None = None

    @property
    def labels(self) -> list[Label]:
        if self.default is None:
            return []
        return [Label(f"{self.name}_desc", self.name, self.name, self.default)]

    @property
    def fields(self) -> list[StructField]:
        label_fields = [StructField(label.name, StringType()) for label in self.labels]
        return [StructField(self.name, IntegerType()), *label_fields]


@dataclass(frozen=True)
class Profile:
    """Configuration for selecting, casting and labeling the variables of a questionnaire.

    ``variables`` maps raw columns to integer code columns. ``descriptions`` are the label and band
    columns derived from those, and ``valid`` is the predicate a row must satisfy. ``several_digits``
    lists raw columns with multi-digit codes and is only a performance hint. ``switched`` overrides
    the source columns given in ``variables``. ``extras`` are appended after all other columns and
    are never validated: malformed values become null.
    """

    period: str
    variables: Mapping[str, str]
    descriptions: Sequence[Label | Bands]
    valid: str
    several_digits: Sequence[str] = ()
    switched: Mapping[str, Sequence[str]] = field(default_factory=dict)
    extras: Sequence[Extra] = ()

    def to_json(self) -> dict:
        """Return a JSON-serializable dict, to store alongside the data or edit in a file."""
        return asdict(self) | {"switched": dict(sorted(self.switched.items()))}

    @classmethod
    def from_json(cls, data: Mapping) -> "Profile":
        def parse_description(entry: dict) -> Label | Bands:
            if "edges" not in entry:
                return Label(**entry)
            return Bands(
                **entry | {name: tuple(entry[name]) for name in ("edges", "labels")}
            )

        base_profile = cls(
            data["period"],
            data["variables"],
            tuple(map(parse_description, data["descriptions"])),
            data["valid"],
            tuple(data.get("several_digits", ())),
            extras=tuple(Extra(**entry) for entry in data.get("extras", ())),
        )
        return base_profile.reading(**data.get("switched", {}))

    def extended(self, extras: Iterable[Extra]) -> "Profile":
        """Return a copy with ``extras`` added. A redefined extra keeps its original position."""
        extras_by_name = {extra.name: extra for extra in (*self.extras, *extras)}
        return replace(self, extras=tuple(extras_by_name.values()))

    def reading(self, **sources: Sequence[str]) -> "Profile":
        """Return a copy with the source columns of the given variables overridden.

        A variable with multiple sources is 1 if any source is 1, otherwise their non-null minimum.
        """
        unknown_variables = set(sources).difference(self.variables.values())
        if unknown_variables:
            raise ValueError(
                f"The profile has no variable {', '.join(sorted(unknown_variables))}"
            )
        return replace(self, switched={**self.switched, **sources})

    @property
    def sources(self) -> dict[str, Sequence[str]]:
        """Mapping from each code column to its raw source columns."""
        return {
            name: self.switched.get(name, [raw]) for raw, name in self.variables.items()
        }

    @property
    def raw_columns(self) -> list[str]:
        return list(
            dict.fromkeys(raw for columns in self.sources.values() for raw in columns)
        )

    @property
    def input_columns(self) -> list[str]:
        """All raw columns required to build the conformed table."""
        extra_cols = (extra.name for extra in self.extras)
        return list(dict.fromkeys([*self.raw_columns, self.period, *extra_cols]))

    @property
    def schema(self) -> StructType:
        """Schema of the conformed table: codes, period, descriptions, then any extras."""
        code_fields = [
            StructField(name, IntegerType()) for name in self.variables.values()
        ]
        string_cols = [
            self.period,
            *(description.name for description in self.descriptions),
        ]
        extra_fields = [
            extra_field for extra in self.extras for extra_field in extra.fields
        ]
        return StructType(
            code_fields
            + [StructField(name, StringType()) for name in string_cols]
            + extra_fields
        )

    def describing(self, columns: Iterable[str]) -> list[Label | Bands]:
        """Return the descriptions whose output column is in ``columns``."""
        requested_cols = set(columns)
        return [
            description
            for description in self.descriptions
            if description.name in requested_cols
        ]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast if any required columns are missing, listing all of them in the error."""
    require_column_names(df.columns, columns)


def require_column_names(available_cols: Iterable[str], columns: Iterable[str]) -> None:
    """Like :func:`require_columns`, but takes column names instead of a DataFrame."""
    present = {column.lower() for column in available_cols}
    missing = [column for column in columns if column.lower() not in present]
    if missing:
        raise MissingColumnsError(f"Missing columns: {', '.join(missing)}")


def cast_variables(
    raw: DataFrame, profile: Profile, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Select the profile's variables as renamed integer codes, the period and ``keep`` expressions.

    Malformed values become null, or fail the job if ``strict`` is set.
    """

    def parse_source(source: str) -> str:
        if strict:
            return parse_code_strict(source)
        return long_code(source) if source in profile.several_digits else code(source)

    def combine_sources(sources: Sequence[str]) -> str:
        codes_sql = ", ".join(map(parse_source, sources))
        return (
            codes_sql
            if len(sources) == 1
            else f"IF(1 IN ({codes_sql}), 1, least({codes_sql}))"
        )

    code_exprs = (
        f"{combine_sources(sources)} AS {name}"
        for name, sources in profile.sources.items()
    )
    return raw.selectExpr(*code_exprs, profile.period, *keep)


def filter_valid(typed_df: DataFrame, profile: Profile) -> DataFrame:
    """Keep the typed rows that satisfy the profile's validation rule."""
    return typed_df.filter(profile.valid)


def prepare_valid_rows(
    raw: DataFrame, profile: Profile, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Cast all variables and extras and keep the valid rows, ready for :func:`finalize_conformed`."""
    extra_cols = (identifier(extra.name) for extra in profile.extras)
    extra_exprs = [f"{code(name)} AS {name}" for name in extra_cols]
    return filter_valid(
        cast_variables(raw, profile, [*extra_exprs, *keep], strict), profile
    )


def add_missing_variables(df: DataFrame, profile: Profile) -> DataFrame:
    """Add a null column for each raw profile variable missing from a partial restatement."""
    missing_cols = (name for name in profile.raw_columns if name not in df.columns)
    return df.selectExpr(
        "*", *(f"STRING(NULL) AS {identifier(name)}" for name in missing_cols)
    )


def add_descriptions(
    df: DataFrame, descriptions: Sequence[Label | Bands], codebook: Codebook | None
) -> DataFrame:
    """Add label and band columns. The codebook is only needed for labels."""
    band_exprs = [
        f"{spec.sql} AS {spec.name}" for spec in descriptions if isinstance(spec, Bands)
    ]
    labels = [spec for spec in descriptions if isinstance(spec, Label)]
    if band_exprs:
        df = df.selectExpr("*", *band_exprs)
    return codebook.decode(df, labels) if labels else df


def finalize_conformed(
    valid_df: DataFrame, profile: Profile, codebook: Codebook, keep: Sequence[str] = ()
) -> DataFrame:
    """Add all description columns to typed rows and select them in conformed schema order."""
    extra_labels = [label for extra in profile.extras for label in extra.labels]
    labeled_df = add_descriptions(
        valid_df, [*profile.descriptions, *extra_labels], codebook
    )
    return labeled_df.selectExpr(*map(identifier, profile.schema.names), *keep)


def conform(
    raw: DataFrame,
    profile: Profile,
    codebook: Codebook,
    keep: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Build the conformed table from raw data, appending the raw columns listed in ``keep``."""
    require_columns(raw, profile.input_columns)
    return finalize_conformed(
        prepare_valid_rows(raw, profile, keep, strict), profile, codebook, keep
    )
