"""Grouped counts, rates and means, computed from detail rows or a pre-aggregated table.

Rates and means are defined in terms of additive totals, so the same definition works for both
aggregating rows and rolling up a mart. A rollup yields a ratio of sums rather than an average of
percentages.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from wavemart.functions.codes import all_of
from wavemart.functions.rates import percentage, rounded_mean


@dataclass(frozen=True)
class Total:
    """An additive measure, which can be summed across groups."""

    name: str
    aggregate: str

    @property
    def totals(self) -> tuple["Total", ...]:
        return (self,)

    def sql(self, total_to_sql: Callable[["Total"], str]) -> str:
        return total_to_sql(self)


PEOPLE = Total("total_pessoas", "count(*)")


@dataclass(frozen=True)
class Rate:
    """One count as a percentage of another, or ``on_zero`` when the denominator is zero."""

    name: str
    part: Total
    base: Total = PEOPLE
    digits: int | None = 2
    on_zero: float | None = None

    @property
    def totals(self) -> tuple[Total, ...]:
        return (self.part, self.base)

    def sql(self, total_to_sql: Callable[[Total], str]) -> str:
        return percentage(
            total_to_sql(self.part), total_to_sql(self.base), self.digits, self.on_zero
        )


@dataclass(frozen=True)
class Mean:
    """The rounded mean of an integer column."""

    name: str
    column: str
    digits: int = 1

    @property
    def totals(self) -> tuple[Total, ...]:
        return (
            Total(f"soma_{self.column}", f"sum({self.column})"),
            Total(f"com_{self.column}", f"count({self.column})"),
        )

    def sql(self, total_to_sql: Callable[[Total], str]) -> str:
        total, count = self.totals
        return rounded_mean(total_to_sql(total), total_to_sql(count), self.digits)


Measure = Total | Rate | Mean


@dataclass(frozen=True)
class Indicator:
    """A named predicate on a respondent. Rows where it is null count only in the denominator."""

    name: str
    condition: str

    @property
    def count(self) -> Total:
        return Total(f"qtd_{self.name}", f"count_if({self.condition})")

    @property
    def rate(self) -> Rate:
        return Rate(f"pct_{self.name}", self.count)

    def named(self, name: str) -> "Indicator":
        """Return a copy of this indicator with a new name."""
        return replace(self, name=name)

    def among(self, base: "Indicator", name: str) -> "Indicator":
        """Return an indicator that requires both this condition and that of ``base``."""
        return Indicator(name, all_of(self.condition, base.condition))


def level_indicators(column: str, names_by_code: Mapping[int, str]) -> list[Indicator]:
    """Build one indicator for each named answer code of a categorical question."""
    return [
        Indicator(name, f"{column} = {code}") for code, name in names_by_code.items()
    ]


def get_required_totals(measures: Iterable[Measure]) -> list[Total]:
    """Return the totals the measures depend on, deduplicated by aggregate expression."""
    totals_by_expr = {}
    for measure in measures:
        for total in measure.totals:
            totals_by_expr.setdefault(total.aggregate, total)
    return list(totals_by_expr.values())


def aggregate_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Group detail rows by ``keys`` and compute the measures."""
    return _aggregate(df, keys, measures, lambda total: total.aggregate)


def roll_up(
    df: DataFrame,
    source_measures: Sequence[Measure],
    keys: Sequence[str],
    measures: Sequence[Measure],
) -> DataFrame:
    """Roll up a pre-aggregated table containing ``source_measures`` to a coarser grain.

    Totals are matched by aggregate expression, so their column names in the source may differ.
    """
    columns = {m.aggregate: m.name for m in source_measures if isinstance(m, Total)}
    missing = [
        total.name
        for total in get_required_totals(measures)
        if total.aggregate not in columns
    ]
    if missing:
        raise ValueError(f"The table does not hold {', '.join(missing)}")
    return _aggregate(
        df, keys, measures, lambda total: f"sum({columns[total.aggregate]})"
    )


def _aggregate(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
    total_to_sql: Callable[[Total], str],
) -> DataFrame:
    totals = get_required_totals(measures)
    aliases = {total.aggregate: f"_total_{index}" for index, total in enumerate(totals)}
    agg_exprs = [
        F.expr(f"{total_to_sql(total)} AS {aliases[total.aggregate]}")
        for total in totals
    ]
    measure_exprs = [
        f"{measure.sql(lambda total: aliases[total.aggregate])} AS {measure.name}"
        for measure in measures
    ]
    return df.groupBy(*keys).agg(*agg_exprs).selectExpr(*keys, *measure_exprs)


@dataclass(frozen=True)
class Mart:
    """A published table of measures by keys. ``sorted_by`` lists its export's leading sort keys."""

    name: str
    keys: Sequence[str]
    measures: Sequence[Measure]
    sorted_by: Sequence[str] = ()

    @property
    def order(self) -> list[str]:
        """A deterministic sort order: ``sorted_by`` followed by the remaining keys."""
        return [
            *self.sorted_by,
            *(key for key in self.keys if key not in self.sorted_by),
        ]

    def schema(self, conformed_schema: StructType) -> StructType:
        """Return the mart's schema: conformed key types, longs for totals, otherwise doubles."""
        measure_fields = [
            StructField(
                measure.name, LongType() if isinstance(measure, Total) else DoubleType()
            )
            for measure in self.measures
        ]
        return StructType([conformed_schema[key] for key in self.keys] + measure_fields)

    def build(self, conformed_df: DataFrame) -> DataFrame:
        return aggregate_measures(conformed_df, self.keys, self.measures)

    def build_from(self, source_df: DataFrame, source_mart: "Mart") -> DataFrame:
        return roll_up(source_df, source_mart.measures, self.keys, self.measures)


def build_base_mart(name: str, marts: Sequence[Mart]) -> Mart:
    """Define the base table of totals that all the marts roll up from, so they share one scan."""
    keys = list(dict.fromkeys(key for mart in marts for key in mart.keys))
    return Mart(
        name, keys, get_required_totals(m for mart in marts for m in mart.measures)
    )
