"""Views and external tables over lake files. Names are given as `schema.name`."""

import json
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlake.sources.parquet_files import write_parquet
from cartlake.sources.storage import Storage, join_path

_VIEWS, _OWN_FOLDER = "_views", "$folder"


def publish_view(
    spark: SparkSession, name: str, path: str, where: str | None = None
) -> None:
    """Create or replace a view over the Parquet files at `path`, optionally filtered by a SQL predicate."""
    source = parquet_sql_source(root=Storage(spark).qualify(path))
    _replace_view(spark, name, f"{source} WHERE {where}" if where else source)


def publish_merged_view(spark: SparkSession, name: str, path: str) -> None:
    """Create or replace a view over the Parquet files at `path`, merging their schemas by column name.

    Schemas are merged once, when the table `<name>_files` is registered, rather than on every query.
    """
    register_table(
        spark, f"{name}_files", path, spark.read.parquet(path, mergeSchema=True).schema
    )
    _replace_view(spark, name, f"{name}_files")


def parquet_sql_source(*path_parts: str, root: str | None = None) -> str:
    """Return a SQL source for a Parquet path under `root`, which defaults to the enclosing stored view's directory."""
    return "parquet.`{}`".format(
        join_path(root or _OWN_FOLDER, *path_parts).replace("`", "``")
    )


def publish_stored_view(
    spark: SparkSession, name: str, table_path: str, query: str
) -> None:
    """Create or replace a view over a table directory, and persist its definition there for `restore_stored_views`."""
    storage = Storage(spark)
    definition = json.dumps({"name": name, "query": query})
    definition_paths = sorted(storage.find(table_path, f"{_VIEWS}/*.json"))
    if not definition_paths or storage.read_text(definition_paths[-1]) != definition:
        staging_path = join_path(table_path, _VIEWS, uuid.uuid4().hex)
        storage.write_text(staging_path, definition)
        storage.rename(
            staging_path,
            join_path(table_path, _VIEWS, f"{len(definition_paths):09d}.json"),
        )
    _create_stored_view(spark, table_path, name, query)


def restore_stored_views(spark: SparkSession, root: str) -> None:
    """Recreate the stored views of all tables at `<root>/<layer>/<table>`, even if the lake has been relocated."""
    storage = Storage(spark)
    definition_paths = sorted(storage.find(root, f"*/*/{_VIEWS}/*.json"))
    for table_path, latest_path in {
        path.rsplit("/", 2)[0]: path for path in definition_paths
    }.items():
        _create_stored_view(
            spark, table_path, **json.loads(storage.read_text(latest_path))
        )


def to_sql_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'{}'".format(re.sub(r"['\\]", r"\\\g<0>", text))


def export_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Write a DataFrame as Snappy Parquet, register the files as an external table and return that table.

    Raises `FileExistsError` if the location already contains files. To replace a table, see `sources.releases`.
    """
    spark = df.sparkSession
    if Storage(spark).holds_files(location):
        raise FileExistsError(f"{location} already holds files")
    write_parquet(df, location, mode="append")
    return register_table(spark, name, location, df.schema)


def register_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Register existing Parquet files as an external table. Dropping the table does not delete the files.

    An unpartitioned table with an unchanged schema has its location updated atomically, so it stays available.
    """
    _ensure_schema(spark, name)
    path_sql = to_sql_literal(Storage(spark).qualify(location))
    ddl = schema.toNullable().toDDL()
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} exists and is not an external table, so dropping it could lose data"
            )
        if not partition_by and spark.table(name).schema.toDDL() == ddl:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {path_sql}")
            return spark.table(name)
        spark.sql(f"DROP TABLE {name}")
    partition_sql = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({ddl}) USING parquet OPTIONS (compression 'snappy') {partition_sql} LOCATION {path_sql}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def _create_stored_view(spark: SparkSession, path: str, name: str, query: str) -> None:
    _replace_view(
        spark,
        name,
        f"({query.replace(_OWN_FOLDER, Storage(spark).qualify(path).replace('`', '``'))})",
    )


def _replace_view(spark: SparkSession, name: str, source: str) -> None:
    _ensure_schema(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {source}")


def _ensure_schema(spark: SparkSession, name: str) -> None:
    if not re.fullmatch(r"\w+\.\w+", name, re.ASCII):
        raise ValueError(f"expected a name of the form schema.name, not {name!r}")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.partition('.')[0]}")
