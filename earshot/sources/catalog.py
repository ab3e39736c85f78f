"""The curated layer: tables that dashboards query through the catalog or read directly from ``<root>/<name>``."""

import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from earshot.session import run_concurrently
from earshot.sources import files
from earshot.sources.partitions import KeyedTable
from earshot.sources.versions import VersionedFolder

_LAYOUT_PROPERTY = "earshot.layout"


def read_curated(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read curated output as a batch DataFrame. For a streaming file sink, only committed files are read."""
    return spark.read.load(path, file_format, schema)


def replace_folders(
    tables: Mapping[str, DataFrame],
    root: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite ``<root>/<name>`` for each table, in any path-based format that Spark can write.

    Tables are staged once, concurrently, and renamed into place only after all writes succeed, so a failed
    write or an unknown format changes nothing. The previous data is backed up under ``<root>/_replaced``.
    """
    spark = _get_spark_session(tables)
    staging_dir = _new_staging_path(root)

    def stage_table(name: str) -> None:
        tables[name].write.format(file_format).partitionBy(*partition_by).save(
            files.join(staging_dir, name)
        )

    run_concurrently(spark, *[partial(stage_table, name) for name in tables])
    for name in tables:
        _swap_in(spark, staging_dir, root, name)


def replace_tables(
    tables: Mapping[str, DataFrame],
    root: str,
    database: str | None = None,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Overwrite tables with :func:`replace_folders`, register them, and return the catalog tables."""
    replace_folders(tables, root, file_format, partition_by)
    spark = _get_spark_session(tables)
    return {
        name: register_table(
            spark,
            name,
            files.join(root, name),
            df.schema,
            database,
            file_format,
            partition_by,
        )
        for name, df in tables.items()
    }


def publish_table(
    df: DataFrame,
    name: str,
    root: str,
    database: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish a single table with :func:`publish_tables`."""
    return publish_tables({name: df}, root, database, file_format)[name]


def publish_tables(
    tables: Mapping[str, DataFrame],
    root: str,
    database: str | None = None,
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Publish new versions of small, frequently queried tables and return the catalog tables.

    Unlike :func:`replace_tables`, this is safe for running queries: each table gets a new version under
    ``<root>/_versions``, and the catalog is updated after all writes succeed. ``<root>/<name>`` gets a copy.
    """
    spark = _get_spark_session(tables)
    staging_dir = _new_staging_path(root)

    def write_version(name: str) -> str:
        versioned_folder = VersionedFolder(
            spark, files.join(root, "_versions", name), file_format
        )
        version = versioned_folder.write(tables[name])
        location = versioned_folder.locations()[version]
        files.copy(spark, location, files.join(staging_dir, name))
        return location

    locations = run_concurrently(
        spark, *[partial(write_version, name) for name in tables]
    )
    published = {}
    for (name, df), location in zip(tables.items(), locations):
        _swap_in(spark, staging_dir, root, name)
        published[name] = register_table(
            spark, name, location, df.schema, database, file_format
        )
    return published


def register_keyed_table(
    table: KeyedTable,
    name: str,
    database: str | None = None,
    exclude_columns: Sequence[str] = (),
) -> DataFrame:
    """Register an upserted table without ``exclude_columns`` and return it with the bucket column dropped."""
    schema = table.read().drop(*exclude_columns).schema
    partition_by = [table.partition_by]
    return register_table(
        table.spark, name, table.root, schema, database, table.file_format, partition_by
    ).drop(*partition_by)


def register_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    database: str | None = None,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Create or update the external table ``name`` at ``location``.

    If the schema and format are unchanged, this is a single atomic location update. Otherwise,
    and for partitioned tables, the catalog entry is recreated.
    """
    table = _qualify_table_name(database, name)
    columns_ddl = ", ".join(
        f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in schema
    )
    layout = f"({columns_ddl}) USING {_quote_identifier(file_format)}"
    if partition_by:
        layout += f" PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))})"
    args = {"location": files.qualify_path(spark, location), "layout": layout}

    if database and not spark.catalog.databaseExists(_quote_identifier(database)):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    if not partition_by and _get_stored_layout(spark, table) == layout:
        spark.sql(f"ALTER TABLE {table} SET LOCATION :location", args)
    else:
        _release_table_name(spark, database, name)
        spark.sql(
            f"CREATE TABLE {table} {layout} LOCATION :location "
            f"TBLPROPERTIES ('{_LAYOUT_PROPERTY}' = :layout)",
            args,
        )
        if partition_by:
            spark.catalog.recoverPartitions(table)
    return spark.table(table)


def _get_spark_session(tables: Mapping[str, DataFrame]) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def _new_staging_path(root: str) -> str:
    return files.join(
        root, "_staging", f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    )


def _swap_in(spark: SparkSession, staging_dir: str, root: str, name: str) -> None:
    backup_path = files.join(root, "_replaced", name, files.name(staging_dir))
    files.swap_in(
        spark, files.join(staging_dir, name), files.join(root, name), backup_path
    )


def _get_stored_layout(spark: SparkSession, table: str) -> str | None:
    if not spark.catalog.tableExists(table):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect()).get(
        _LAYOUT_PROPERTY
    )


def _release_table_name(spark: SparkSession, database: str | None, name: str) -> None:
    """Free a table name in the catalog. Managed tables are renamed, since dropping them would delete their data."""
    table = _qualify_table_name(database, name)
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType == "MANAGED"
    ):
        backup_table = _qualify_table_name(
            database, f"{name}_replaced_{uuid.uuid4().hex[:8]}"
        )
        spark.sql(f"ALTER TABLE {table} RENAME TO {backup_table}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _qualify_table_name(database: str | None, name: str) -> str:
    return ".".join(_quote_identifier(part) for part in (database, name) if part)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
