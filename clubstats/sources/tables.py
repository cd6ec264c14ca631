"""Parquet tables that are either fully overwritten on each write or append-only."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clubstats.operators.relational import (
    conform_to_schema,
    semi_join,
    anti_join,
    upsert_by_key,
)
from clubstats.sources.catalog import Catalog
from clubstats.sources.shards import (
    ShardKeyValues,
    get_shard_count,
    compute_shard_id,
    collect_shard_ids,
)
from clubstats.sources.storage import (
    HIGH_COMPRESSION_CODEC,
    list_folder,
    stage,
    together,
)
from clubstats.sources.versions import VersionLog

RowFilter = Callable[[DataFrame], DataFrame]

# Number of recent versions retained in the catalog, so that queries still being planned can resolve them.
VERSIONS_IN_CATALOG = 3

SHARD_COLUMN = "shard"


def _no_filter(rows: DataFrame) -> DataFrame:
    return rows


def _create_empty_df(spark: SparkSession, columns: StructType) -> DataFrame:
    return conform_to_schema(spark.range(0).limit(0), columns)


class Table:
    """A table with a declared schema. Each write publishes a new version atomically."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        key: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = columns
        self.key = list(key)
        self.versions = VersionLog(spark, path)

    @staticmethod
    def as_stored(spark: SparkSession, path: str) -> "Table":
        """Open an existing table, inferring the schema from its latest version."""
        if not (live_folders := VersionLog(spark, path).live()):
            raise FileNotFoundError(f"no table has been published at {path}")
        return Table(spark, path, spark.read.parquet(*live_folders).schema)

    def exists(self) -> bool:
        return bool(self.versions.live())

    def folders(self) -> list[str]:
        """Return the folders containing the current version's Parquet files."""
        return self.versions.live()

    def read(self, row_filter: RowFilter = _no_filter) -> DataFrame:
        """Return a snapshot of the table with ``row_filter`` applied; later writes don't affect the result.

        A table that has never been written reads as empty.
        """
        return row_filter(self._scan(self.folders(), self.schema))

    def replace(
        self,
        rows: DataFrame,
        audit: Callable[[DataFrame], None] | None = None,
        side_tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Overwrite the table with ``rows`` using write-audit-publish; nothing is published if ``audit`` raises.

        ``side_tables`` are published atomically with the same version; see :meth:`annex`.
        """

        def write_and_audit(folder: str) -> None:
            staged_df = stage(rows, folder, HIGH_COMPRESSION_CODEC)
            side_items = (side_tables or {}).items()
            together(
                self.spark,
                *(
                    partial(stage, df, f"{folder}/_annex/{name}")
                    for name, df in side_items
                ),
            )
            if audit:
                audit(staged_df)

        self.versions.publish(write_and_audit)

    def annex(self, name: str) -> DataFrame:
        """Read a side table that was published with the current version."""
        folders = [f"{version}/_annex" for version in self.versions.live()]
        if not folders or name not in list_folder(self.spark, folders[0]):
            raise FileNotFoundError(
                f"the current version of {self.versions.path} has no annex {name}"
            )
        return self.spark.read.parquet(f"{folders[0]}/{name}")

    def upsert(self, rows: DataFrame, clear: DataFrame | None = None) -> None:
        """Publish a version in which ``rows`` replace all existing rows with matching keys.

        Existing rows with a key in ``clear`` are deleted even if ``rows`` has no replacement for them.
        """
        if not self.key:
            raise ValueError(f"{self.versions.path} has no key to upsert by")
        rows = rows.select(self.schema.names)
        if self.exists():
            existing_df = (
                self.read()
                if clear is None
                else anti_join(self.read(), clear, self.key)
            )
            rows = upsert_by_key(existing_df, rows, self.key)
        self.versions.publish(rows.write.parquet, "upserted")

    def superseded(self) -> list[str]:
        """Return the obsolete paths that new readers no longer need."""
        return self.versions.superseded()

    def _scan(self, folders: Collection[str], columns: StructType) -> DataFrame:
        return (
            self.spark.read.schema(columns).parquet(*folders)
            if folders
            else _create_empty_df(self.spark, columns)
        )


class NamedTable(Table):
    """A table whose current version is exposed to SQL under a stable name, sorted by ``order``."""

    def __init__(
        self,
        catalog: Catalog,
        name: str,
        columns: StructType,
        key: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> None:
        super().__init__(catalog.spark, f"{catalog.folder}/{name}", columns, key)
        self.catalog = catalog
        self.name = name
        self.order = list(order)
        self._registered: str | None = None

    def register(self) -> str:
        """Point the stable name at the current version and return that version's catalog name."""
        with self.versions.lock:
            (version,) = self.versions.live()
            if (name := self.catalog.name(self.name, version)) != self._registered:
                self._declare(name, version)
                self.catalog.point(
                    self.catalog.name(self.name), name, self.schema.names, self.order
                )
                expired_number = self.versions.number() - VERSIONS_IN_CATALOG
                for expired_version in self.versions.between(
                    expired_number - 1, expired_number
                ):
                    self.catalog.forget(self.catalog.name(self.name, expired_version))
                self._registered = name
            return name

    def _declare(self, name: str, version: str) -> None:
        self.catalog.declare(name, self.schema, version)


class AppendOnlyTable:
    """A Parquet folder of immutable records, such as observations. An append writes only the new rows.

    With a ``shard_key`` column, records are partitioned by shard, so a batch only has to read its own shards.
    Partition folders are named like ``shard=3_of_4``, which allows the shard count to change between batches.

    A step that is retried after a failure appends its records again, so readers must tolerate duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        shard_key: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = columns
        self.owner = shard_key

    def exists(self) -> bool:
        return any(self._entries())

    def read(self, near: ShardKeyValues = None) -> DataFrame:
        """Return a snapshot unaffected by later appends, pruned to the shards of the keys in ``near`` if given."""
        files, folders = self._entries()
        shard_counts = {int(name.rpartition("_")[2]) for name in folders}
        partitions = {
            f"{SHARD_COLUMN}={shard}_of_{count}"
            for count in shard_counts
            for shard in collect_shard_ids(near, self.owner, count)
        }
        paths = [
            f"{self.path}/{name}"
            for name in ["*.parquet"] * bool(files)
            + sorted(partitions.intersection(folders))
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else _create_empty_df(self.spark, self.schema)
        )

    def add(self, rows: DataFrame) -> None:
        rows = rows.select(self.schema.names)
        num_shards = get_shard_count(self.spark)
        if self.owner:
            sharded_df = rows.withColumn(
                SHARD_COLUMN,
                F.concat_ws(
                    "_of_", compute_shard_id(self.owner, num_shards), F.lit(num_shards)
                ),
            )
            sharded_df.write.parquet(
                self.path,
                mode="append",
                partitionBy=SHARD_COLUMN,
                compression=HIGH_COMPRESSION_CODEC,
            )
        elif not (self.exists() and rows.isEmpty()):
            rows.write.parquet(
                self.path, mode="append", compression=HIGH_COMPRESSION_CODEC
            )

    def _entries(self) -> tuple[list[str], list[str]]:
        """List the unsharded Parquet files and the shard partition folders."""
        names = list_folder(self.spark, self.path)
        files = [name for name in names if name.endswith(".parquet")]
        return files, [name for name in names if name.startswith(f"{SHARD_COLUMN}=")]


def read_matching_rows(
    table: Table | AppendOnlyTable,
    batch_df: DataFrame,
    key: Sequence[str],
    since: str | None = None,
) -> DataFrame:
    """Semi-join the table with ``batch_df`` on ``key``, which may be a subset of the table's key columns.

    If ``key`` includes an append-only table's shard key, only the batch's shards are read. ``since`` names a column
    that increases over time; rows below the batch's minimum value are excluded. That filter is pushed down to the
    Parquet scan, so the cost depends on how late the batch is rather than on the age of the table.
    """
    table_df = (
        table.read(near=batch_df)
        if isinstance(table, AppendOnlyTable) and table.owner in key
        else table.read()
    )
    recent_df = (
        table_df.filter(F.col(since) >= batch_df.agg(F.min(since)).scalar())
        if since
        else table_df
    )
    return semi_join(recent_df, batch_df, key)
