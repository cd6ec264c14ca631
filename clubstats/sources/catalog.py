"""Stable Spark catalog names for querying the current version of a store's tables with SQL.

Each published version is an external table, and the stable name is a view that is atomically repointed to it. The
catalog owns no data. With a persistent metastore the names outlive the session; otherwise, a new session registers
them with :meth:`clubstats.sources.store.Store.register_names`.
"""

import hashlib
import posixpath
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

DATABASE_CONFIG_KEY = "spark.clubstats.database"


class Catalog:
    """The catalog database for a store. Its name is derived from the store path unless set in the session config."""

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self.spark = spark
        self.folder = store_dir
        digest = hashlib.sha256(store_dir.rstrip("/").encode()).hexdigest()[:12]
        self.database = (
            spark.conf.get(DATABASE_CONFIG_KEY, None) or f"clubstats_{digest}"
        )
        if not re.fullmatch(r"\w+", self.database, re.ASCII):
            raise ValueError(
                f"{DATABASE_CONFIG_KEY} may hold only letters, digits and underscores"
            )

    def name(self, table: str, version: str | None = None) -> str:
        """Return the qualified name of a table's stable view, or of one of its versions."""
        parts = [table] if version is None else [table, posixpath.basename(version)]
        return self.database + "." + re.sub(r"\W", "_", "_".join(parts), flags=re.ASCII)

    def create_database(self) -> None:
        if not self.spark.catalog.databaseExists(self.database):
            location = _quote_sql_string(f"{self.folder}/_catalog")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}"
            )

    def declare(
        self, table: str, schema: StructType, location: str, layout_clause: str = ""
    ) -> None:
        """Register the Parquet files at ``location`` as an external table, unless it already exists."""
        if not self.spark.catalog.tableExists(table):
            self.create_database()
            definition = f"({schema.toNullable().toDDL()}) USING parquet {layout_clause} LOCATION {_quote_sql_string(location)}"
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} {definition}")

    def add_partitions(
        self, table: str, column: str, locations: Mapping[str, str]
    ) -> None:
        partition_specs = (
            f"PARTITION ({column} = {_quote_sql_string(value)}) LOCATION {_quote_sql_string(path)}"
            for value, path in locations.items()
        )
        if locations:
            self.spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )

    def point(
        self, view: str, table: str, columns: Sequence[str], sort_columns: Sequence[str]
    ) -> None:
        """Create or alter ``view`` to select from ``table``. Spark skips its sort in queries that don't preserve order."""
        # CREATE OR REPLACE would drop the view first, and concurrent readers could find it missing.
        command = "ALTER" if self.spark.catalog.tableExists(view) else "CREATE"
        order_by_clause = (
            "ORDER BY " + ", ".join(f"`{name}` NULLS LAST" for name in sort_columns)
            if sort_columns
            else ""
        )
        self.spark.sql(
            f"{command} VIEW {view} AS SELECT {_listed(columns)} FROM {table} {order_by_clause}"
        )

    def name_slices(
        self, function_name: str, view: str, filter_column: str, columns: Sequence[str]
    ) -> None:
        """Create a table function ``function_name(n)`` returning the rows of ``view`` where ``filter_column`` is ``n``."""
        query = (
            f"SELECT {_listed(columns)} FROM {view} WHERE `{filter_column}` = wanted"
        )
        self.spark.sql(
            f"CREATE FUNCTION IF NOT EXISTS {function_name}(wanted BIGINT) RETURNS TABLE RETURN {query}"
        )

    def forget(self, table: str) -> None:
        """Drop an external table from the catalog without deleting its files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def _listed(columns: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in columns)


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
