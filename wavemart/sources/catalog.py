"""Register stored layers and releases as external tables so they can be queried in SQL.

Each table is created once. New columns and partitions are added with ``ALTER TABLE``, so the
table stays queryable and keeps its grants, comments and properties.
"""

import logging
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from wavemart.functions.sql import identifier, literal
from wavemart.session import run_concurrently
from wavemart.sources import files
from wavemart.sources.layers import (
    EMPTY_PARTITION,
    parse_partition_values,
    stored_partitions,
)
from wavemart.sources.releases import Release, Releases

logger = logging.getLogger(__name__)

RELEASE_VIEW = "release_in_force"
RELEASE_NUMBER = "release_no"
HISTORY_PREFIX = "releases_of_"


def table_name(database: str, table: str) -> str:
    return f"{identifier(database)}.{identifier(table)}"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    location_sql = literal(files.qualify_path(spark, location))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {identifier(database)} LOCATION {location_sql}"
    )


def use_database(spark: SparkSession, database: str) -> None:
    """Set the session's current database so SQL can use unqualified table names."""
    spark.sql(f"USE {identifier(database)}")


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    schema: StructType,
    partition_by: str | None = None,
    loaded: Iterable[str] | None = None,
) -> None:
    """Create an external table if it does not exist, and sync its schema and partitions.

    Pass ``loaded`` to skip the folder listing when only those partitions can be new. Raises if the
    table exists at another location, since it would return other data. Spark cannot drop a column
    or change its type here, so only those changes recreate the table. Data files are unaffected.
    """
    name = table_name(database, table)
    if not _is_registered(spark, name, path):
        _create_external_table(spark, name, path, schema, partition_by)
        loaded = None
    elif _get_declared_types(spark, name).items() <= _get_column_types(schema).items():
        add_columns(spark, name, schema)
    else:
        logger.warning("%s has lost or retyped columns and is declared anew", name)
        spark.sql(f"DROP TABLE {name}")
        _create_external_table(spark, name, path, schema, partition_by)
        loaded = None
    if partition_by and loaded is None:
        recover_partitions(spark, name, path, partition_by)
    elif partition_by:
        add_partitions(spark, name, partition_by, loaded)
    spark.catalog.refreshTable(name)


def add_columns(spark: SparkSession, name: str, schema: StructType) -> list[str]:
    """Add missing schema columns to a table and return their names. Existing rows get nulls."""
    declared_types = _get_declared_types(spark, name)
    new_fields = StructType(
        [field for field in schema if field.name not in declared_types]
    )
    if new_fields.names:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_columns_ddl(new_fields)})")
        logger.info("%s gained the columns %s", name, ", ".join(new_fields.names))
    return new_fields.names


def add_partitions(
    spark: SparkSession, name: str, column: str, values: Iterable[str]
) -> None:
    """Register partitions in the catalog so that queries on the table can read them."""
    partition_specs = " ".join(_partition_spec(column, value) for value in values)
    if partition_specs:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")


def recover_partitions(spark: SparkSession, name: str, path: str, column: str) -> None:
    """Add partitions missing from the catalog and drop those whose folder no longer exists.

    Lists the table's root folder once, without listing individual partitions.
    """
    partition_rows = spark.sql(f"SHOW PARTITIONS {name}").collect()
    registered = set(
        parse_partition_values((row.partition for row in partition_rows), column)
    )
    stored = set(stored_partitions(spark, path, column))
    add_partitions(spark, name, column, sorted(stored - registered))
    stale_specs = ", ".join(
        _partition_spec(column, value) for value in sorted(registered - stored)
    )
    if stale_specs:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {stale_specs}")


def switch_release(spark: SparkSession, database: str, release: Release) -> None:
    """Expose a release's tables as views, switching them all in a single catalog operation.

    Each view reads the external table ``releases_of_<name>``, which is partitioned by release. All
    views filter on the release number in the single-row view ``release_in_force``, which is
    updated last.
    """
    pointer_view = table_name(database, RELEASE_VIEW)
    folder = literal(files.qualify_path(spark, release.root))
    pointer_query = f"SELECT {release.number} AS {RELEASE_NUMBER}, {folder} AS folder"

    def for_each_table(step: Callable) -> None:
        run_concurrently(
            spark, (partial(step, spark, database, release, t) for t in release.tables)
        )

    for_each_table(_add_to_history)
    spark.sql(f"CREATE VIEW IF NOT EXISTS {pointer_view} AS {pointer_query}")
    for_each_table(_declare_view)
    spark.sql(f"ALTER VIEW {pointer_view} AS {pointer_query}")


def pin_release(spark: SparkSession, database: str, release: Release) -> None:
    """Register a release as plain external tables, for engines that cannot read Spark views.

    Existing table locations are updated one at a time and rolled back if any table fails.
    """
    lake_root = files.qualify_path(spark, files.parent(release.root))
    previous_locations = {}
    try:
        for table, metadata in release.tables.items():
            name, path = table_name(database, table), release.table_path(table)
            if spark.catalog.tableExists(name):
                location = table_location(spark, name)
                if not location.startswith(f"{lake_root}/"):
                    raise ValueError(
                        f"{name} is registered over {location}, not under {lake_root}"
                    )
                previous_locations[name] = location
                _set_location(spark, name, path)
            register_table(
                spark, database, table, path, StructType.fromDDL(metadata.schema)
            )
    except BaseException:
        for name, location in previous_locations.items():
            _set_location(spark, name, location)
        raise


def release_in_force(spark: SparkSession, database: str) -> Release:
    """Return the database's current release, as last set by :func:`switch_release`."""
    number, folder = spark.table(table_name(database, RELEASE_VIEW)).first()
    return Releases(spark, folder).get(number)


def table_location(spark: SparkSession, name: str) -> str:
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    location = [row.data_type for row in details if row.col_name == "Location"][-1]
    return files.qualify_path(spark, location)


def list_tables(spark: SparkSession, database: str, prefix: str = "") -> list[str]:
    """Return the sorted names of the database's tables and views that start with ``prefix``."""
    tables_df = spark.sql(
        f"SHOW TABLES IN {identifier(database)} LIKE {literal(prefix + '*')}"
    )
    return sorted(row.tableName for row in tables_df.collect() if not row.isTemporary)


def _add_to_history(
    spark: SparkSession, database: str, release: Release, table: str
) -> None:
    name = table_name(database, HISTORY_PREFIX + table)
    table_root = files.join(release.root, "catalog", table)
    schema = StructType.fromDDL(release.table(table).schema).add(
        RELEASE_NUMBER, "integer"
    )
    partition = f"PARTITION ({RELEASE_NUMBER} = {release.number})"
    location = (
        f"LOCATION {literal(files.qualify_path(spark, release.table_path(table)))}"
    )
    table_exists = _is_registered(spark, name, table_root)
    if table_exists:
        add_columns(spark, name, schema)
    else:
        files.make_folder(spark, table_root)
        _create_external_table(spark, name, table_root, schema, RELEASE_NUMBER)
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition} {location}")
    if table_exists:
        # Release numbers restart at 1 in a recreated folder, so the location may be stale.
        spark.sql(f"ALTER TABLE {name} {partition} SET {location}")


def _declare_view(
    spark: SparkSession, database: str, release: Release, table: str
) -> None:
    name = table_name(database, table)
    columns = StructType.fromDDL(release.table(table).schema).names
    query = (
        f"SELECT {', '.join(map(identifier, columns))} "
        f"FROM {table_name(database, HISTORY_PREFIX + table)} WHERE {RELEASE_NUMBER} = "
        f"(SELECT {RELEASE_NUMBER} FROM {table_name(database, RELEASE_VIEW)})"
    )
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE VIEW {name} AS {query}")
    elif spark.table(name).columns != columns:
        spark.sql(f"ALTER VIEW {name} AS {query}")


def _is_registered(spark: SparkSession, name: str, path: str) -> bool:
    if not spark.catalog.tableExists(name):
        return False
    registered = table_location(spark, name)
    expected = files.qualify_path(spark, path)
    if registered != expected:
        raise ValueError(f"{name} is registered over {registered}, not over {expected}")
    return True


def _create_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: str | None,
) -> None:
    partition_clause = (
        f"PARTITIONED BY ({identifier(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_columns_ddl(schema)}) USING parquet "
        f"{partition_clause} LOCATION {literal(files.qualify_path(spark, path))}"
    )


def _set_location(spark: SparkSession, name: str, path: str) -> None:
    spark.sql(
        f"ALTER TABLE {name} SET LOCATION {literal(files.qualify_path(spark, path))}"
    )


def _get_declared_types(spark: SparkSession, name: str) -> dict[str, str]:
    return _get_column_types(spark.table(name).schema)


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _columns_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{identifier(name)} {dtype}"
        for name, dtype in _get_column_types(schema).items()
    )


def _partition_spec(column: str, value: str) -> str:
    return f"PARTITION ({identifier(column)} = {literal(value or EMPTY_PARTITION)})"
