"""Codebook lookups that map answer codes to labels."""

import hashlib
import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavemart.functions.labels import lookup_label, or_default
from wavemart.functions.sql import identifier, is_in, literal
from wavemart.operators.bounded import (
    MAX_BROADCAST_BYTES,
    collect_if_small,
    fits_broadcast,
    create_local_table,
)

MAX_INLINE_LABELS = 2_000
LABEL_SCHEMA = "variable string, code bigint, label string"


@dataclass(frozen=True)
class Label:
    """Spec for a label column ``name``, looked up by ``variable`` and the code in ``column``.

    ``default`` is used for null and unmapped codes. ``code`` overrides the lookup expression
    when the column does not already hold the code as an integer.
    """

    name: str
    column: str
    variable: str
    default: str | None
    code: str | None = None

    @property
    def key(self) -> str:
        return self.code or identifier(self.column)


class Codebook(Protocol):
    @property
    def fingerprint(self) -> str:
        """Content hash that changes whenever a label changes."""

    def decode(self, df: DataFrame, labels: Sequence[Label]) -> DataFrame:
        """Add one column for each label."""

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return all labels as a DataFrame with ``LABEL_SCHEMA``."""


@dataclass(frozen=True)
class InlineCodebook:
    """A small codebook inlined in the query plan as literals, so decoding never needs a join."""

    entries: Mapping[str, Mapping[int, str]]

    @cached_property
    def fingerprint(self) -> str:
        return hashlib.sha256(
            json.dumps(self.entries, sort_keys=True).encode()
        ).hexdigest()

    def decode(self, df: DataFrame, labels: Sequence[Label]) -> DataFrame:
        label_exprs = (
            f"{self._sql(label)} AS {identifier(label.name)}" for label in labels
        )
        return df.selectExpr("*", *label_exprs)

    def as_table(self, spark: SparkSession) -> DataFrame:
        rows = (
            (name, *entry)
            for name, labels in self.entries.items()
            for entry in labels.items()
        )
        return create_local_table(spark, rows, LABEL_SCHEMA).coalesce(1)

    def _sql(self, label: Label) -> str:
        return or_default(
            lookup_label(label.key, self.entries.get(label.variable, {})), label.default
        )


@dataclass(frozen=True)
class JoinedCodebook:
    """A codebook of any size, applied with one join per label column.

    Most variables have only a few codes, so a shuffle join would be heavily skewed. The labels are
    broadcast if their measured size is within the limit; otherwise the rows are shuffled and Spark
    splits the skewed partitions.
    """

    table: DataFrame
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES

    @cached_property
    def fingerprint(self) -> str:
        labels_df = self.as_table(self.table.sparkSession)
        return labels_df.selectExpr(
            "hex(bit_xor(xxhash64(variable, code, label)))"
        ).first()[0]

    def decode(self, df: DataFrame, labels: Sequence[Label]) -> DataFrame:
        for label in labels:
            df = (
                df.join(
                    self._entries(label.variable),
                    F.expr(f"_code = {label.key}"),
                    "left",
                )
                .withColumn(label.name, F.expr(or_default("_label", label.default)))
                .drop("_code", "_label")
            )
        return df

    def as_table(self, spark: SparkSession) -> DataFrame:
        return self.table.selectExpr("variable", "BIGINT(code) AS code", "label")

    def _entries(self, variable: str) -> DataFrame:
        lookup_df = self.table.filter(f"variable = {literal(variable)}").selectExpr(
            "code AS _code", "label AS _label"
        )
        return F.broadcast(lookup_df) if self._is_small else lookup_df

    @cached_property
    def _is_small(self) -> bool:
        return fits_broadcast(self.table, self.max_broadcast_bytes)


def load_codebook(
    labels_df: DataFrame, max_inline: int = MAX_INLINE_LABELS
) -> Codebook:
    """Load a codebook from (variable, code, label) rows, which must be unique by variable and code."""
    rows = collect_if_small(labels_df.coalesce(1), max_inline)
    if rows is None:
        return JoinedCodebook(labels_df)
    entries = defaultdict(dict)
    for row in rows:
        entries[row.variable][row.code] = row.label
    return InlineCodebook(dict(entries))


def override_labels(
    codebook: Codebook, overrides_df: DataFrame, variables: Sequence[str]
) -> Codebook:
    """Return a codebook with the labels for ``variables`` replaced by the deduplicated overrides."""
    spark = overrides_df.sparkSession
    is_overridden = is_in("variable", variables)
    unchanged_df = codebook.as_table(spark).filter(f"NOT ({is_overridden})")
    return load_codebook(
        unchanged_df.union(
            JoinedCodebook(overrides_df)
            .as_table(spark)
            .filter(is_overridden)
            .distinct()
        )
    )
