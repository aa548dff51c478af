"""Persist the profile and labels used to conform a lake alongside its data.

    rules/profile.json      the variables with their raw columns, labels, bands and validity rule
    rules/labels.parquet    all labels, keyed by variable and code

Any later session that opens the lake, by directory or by database, interprets the answers the same
way without extra configuration. A profile contains SQL expressions, so only load trusted ones.
"""

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wavemart.health.labels import DEFAULT_CODEBOOK
from wavemart.health.questionnaire import PROFILE
from wavemart.operators.codebook import LABEL_SCHEMA, Codebook, load_codebook
from wavemart.operators.conform import Profile
from wavemart.sources import files
from wavemart.sources.layers import read_table, write_folder
from wavemart.sources.staging import Change

_PROFILE = "profile.json"
_LABELS = "labels.parquet"


@dataclass(frozen=True)
class ConformRules:
    """The profile and codebook that, with the raw rows, fully determine the conformed rows."""

    profile: Profile
    codebook: Codebook

    @property
    def version(self) -> str:
        return digest(self.profile.to_json(), self.codebook.fingerprint)


class RulesStore:
    """Reads and writes a directory's rules, defaulting to the built-in profile and labels."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = files.join(root, "rules")

    def version(self) -> str | None:
        return (files.read_receipt(self.spark, self.path) or {}).get("version")

    def profile(self) -> Profile:
        profile_json = files.read_json(self.spark, files.join(self.path, _PROFILE))
        return PROFILE if profile_json is None else Profile.from_json(profile_json)

    def labels(self) -> DataFrame | None:
        if self.version() is None:
            return None
        return read_table(self.spark, files.join(self.path, _LABELS), LABEL_SCHEMA)

    def codebook(self) -> Codebook:
        labels_df = self.labels()
        return DEFAULT_CODEBOOK if labels_df is None else load_codebook(labels_df)

    def replace(self, change: Change, rules: ConformRules) -> None:
        """Stage the rules in the same change as the data, unless this version is already stored."""
        if self.version() == rules.version:
            return
        staging_dir = change.replace(self.path)
        write_folder(
            rules.codebook.as_table(self.spark), files.join(staging_dir, _LABELS)
        )
        files.write_json(
            self.spark, files.join(staging_dir, _PROFILE), rules.profile.to_json()
        )
        files.write_receipt(self.spark, staging_dir, {"version": rules.version})


def digest(*parts) -> str:
    """Return the SHA-256 hash of the arguments as JSON, using ``repr`` for unsupported types."""
    return hashlib.sha256(json.dumps(parts, default=repr).encode()).hexdigest()


def compute_content_version(
    raw_versions: Mapping[str, str], rules_version: str | None
) -> str:
    """Return a version hash for the conformed data from the raw month and rules versions."""
    return digest(sorted(raw_versions.items()), rules_version)
