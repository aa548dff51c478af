"""Read access to a registered catalog database for reports and analyses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wavemart.operators.measures import Mart
from wavemart.sources import catalog, files
from wavemart.sources.releases import Release

RAW_TABLE = "sor_survey"
CONFORMED_TABLE = "sot_survey"
QUARANTINE_TABLE = "quarantine_survey"
MART_PREFIX = "spec_"


@dataclass(frozen=True)
class Published:
    """A lake's catalog tables, accessed by database name."""

    database: str

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(catalog.table_name(self.database, name))

    def mart(self, spark: SparkSession, mart: Mart) -> DataFrame:
        return self.table(spark, mart.name)

    def release(self, spark: SparkSession) -> Release:
        """Return the release the registered marts point to, including its export locations."""
        return catalog.release_in_force(spark, self.database)

    def folder(self, spark: SparkSession) -> str:
        """Return the root path of the underlying lake, where the profile and labels are stored."""
        raw_path = catalog.table_location(
            spark, catalog.table_name(self.database, RAW_TABLE)
        )
        return files.parent(raw_path)
