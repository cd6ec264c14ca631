"""Keyed tables whose upserts rewrite only the changed partitions.

Each table is a regular partitioned, bucketed Parquet table in the Spark catalog:

* Rows are partitioned by month and *shard*. The shard key is the first key column, such as the club ID. A run for
  a single club or for the current week's captures therefore leaves unrelated partitions untouched.
* Rows are bucketed by the full key. This spreads a large club across tasks and lets merges join without a shuffle.
* Each file is sorted by the dataset's sort order.

Partitions are copy-on-write: each replacement goes to a new location, so multi-partition updates are atomic and
existing readers are unaffected. Locations are saved with each version for sessions that do not share a metastore.
"""

import json
import posixpath
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clubstats.functions.text import regexp_extract_or_null
from clubstats.operators import changes
from clubstats.operators.relational import conform_to_schema, semi_join
from clubstats.schemas import BOOLEAN, TEXT, Dataset, schema
from clubstats.sources.catalog import Catalog
from clubstats.sources.shards import (
    DEFAULT_SHARDS,
    SHARDS_SETTING,
    ShardKeyValues,
    compute_shard_id,
    collect_shard_ids,
)
from clubstats.sources.storage import (
    HIGH_COMPRESSION_CODEC,
    Step,
    at_once,
    get_folder_size,
    list_folder,
    read_text,
    get_source_size,
    stage,
    write_text,
)
from clubstats.sources.tables import NamedTable
from clubstats.sources.versions import VersionLog

# Like the shard count, the bucket count only takes effect when a table is written in full.
BUCKETS_SETTING = "spark.clubstats.table.buckets"
CORES_PER_BUCKET = 4
# Updates run one task per bucket. These compressed Parquet sizes justify a task but can still be sorted in memory.
MIN_BUCKET_BYTES = 1 << 20
MAX_BUCKET_BYTES = 8 << 20
# Buckets may grow to this multiple of MAX_BUCKET_BYTES, so a growing table rarely needs a full rewrite.
MAX_OVERFILL_FACTOR = 4

PART, MERGE_KEY = "part", "merge_key"
LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class PartitionLayout:
    """A table's shard and bucket counts, and the version that wrote each partition (e.g. ``2023-07_3``)."""

    shards: int
    buckets: int
    written_by: dict[str, str]

    def parts_in(self, shard_ids: Collection[int]) -> list[str]:
        return [
            partition
            for partition in self.written_by
            if int(partition.rpartition("_")[2]) in shard_ids
        ]


class PartitionedTable(NamedTable):
    """A dataset's table with a stable catalog name. An imported table may be unpartitioned until its first update.

    Imported rows keep their ``sheet_row`` until they are replaced. If ``logged`` is set, each update is published
    together with its change log. ``audit`` is called with the table's rows before they are published.
    """

    def __init__(
        self,
        catalog: Catalog,
        dataset: Dataset,
        logged: bool = False,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        super().__init__(
            catalog, dataset.name, dataset.schema, dataset.key, dataset.order
        )
        self.dataset = dataset
        self.logged = logged
        self.audit = audit

    @classmethod
    def find(cls, catalog: Catalog, name: str) -> "PartitionedTable | None":
        """Load a table from its saved metadata, or return None if no partitioned table has this name."""
        if (
            metadata := _read_saved_layout(
                VersionLog(catalog.spark, f"{catalog.folder}/{name}")
            )
        ) is None:
            return None
        table_schema = StructType.fromJson(metadata["columns"])
        return cls(
            catalog,
            Dataset(
                name,
                table_schema,
                tuple(metadata["key"]),
                tuple(metadata["order"]),
                metadata["dated_by"],
            ),
        )

    def layout(self) -> PartitionLayout | None:
        """Return the current layout, or None if the table is unpartitioned or does not exist yet."""
        metadata = _read_saved_layout(self.versions)
        return metadata and PartitionLayout(**metadata["layout"])

    def folders(self) -> list[str]:
        layout = self.layout()
        return list(self._locations(layout).values()) if layout else super().folders()

    def rows_of(self, shard_values: ShardKeyValues = None) -> DataFrame:
        """Read rows, including ``sheet_row``, for the given shard key values (all if None). Other shards are pruned."""
        layout, shard_key = self.layout(), self.key[0]
        if isinstance(shard_values, DataFrame):
            # Staging gives Spark an accurate size, so it can broadcast the values instead of shuffling the table.
            shard_values = stage(shard_values.select(shard_key).distinct())
        if shard_values is None or layout is None:
            folders = self.folders()
        else:
            folders = self._locations(
                layout,
                layout.parts_in(
                    collect_shard_ids(shard_values, shard_key, layout.shards)
                ),
            ).values()
        df = self._scan(folders, self.dataset.numbered_schema)
        if isinstance(shard_values, DataFrame):
            return semi_join(df, shard_values, [shard_key])
        return (
            df
            if shard_values is None
            else df.filter(F.col(shard_key).isin(list(shard_values)))
        )

    def held(self, keys_df: DataFrame) -> DataFrame:
        """Return the existing rows that match the given keys."""
        if (layout := self.layout()) is None:
            return semi_join(self.read(), keys_df, self.key)
        return self._joined(
            self._parts_with(keys_df, layout), keys_df, "left_semi"
        ).select(self.schema.names)

    def replace(
        self, rows: DataFrame, after: Step = at_once, shuffle: bool = True
    ) -> None:
        """Overwrite the table with ``rows``, using the session's shard and bucket settings. No changes are logged.

        Files are written immediately but published only once the ``after`` step succeeds. Disable ``shuffle``
        if the input partitions are already well sized; each task then writes its own sorted files.
        """
        layout = self._new_layout(get_source_size(rows) if shuffle else 0)
        with self.versions.lock:
            self._publish(
                self._dealt(rows, layout) if shuffle else self._placed(rows, layout),
                layout,
                after,
            )

    def upsert(
        self, rows: DataFrame, clear: DataFrame | None = None, after: Step = at_once
    ) -> None:
        """Upsert ``rows``, replacing all existing rows for their keys and deleting existing rows for keys in ``clear``.

        Only changed partitions are written; if none change, nothing is written. Both DataFrames are evaluated
        several times, so stage expensive plans first. If most partitions change and the table has outgrown its
        buckets, it is fully rewritten with more buckets.
        """
        keys_df = (
            rows.select(self.key)
            if clear is None
            else rows.select(self.key).union(clear.select(self.key))
        )
        with self.versions.lock:
            if (layout := self.layout()) is None:
                initial_layout = self._new_layout(
                    get_source_size(self.rows_of()) + get_source_size(keys_df)
                )
                return self._publish(
                    self._rewritten(rows, clear, initial_layout), initial_layout, after
                )
            base_version = self.versions.number()
            updates_df = self._placed(rows, layout)
            existing_df = self._joined(
                self._parts_with(keys_df, layout), keys_df, "left_semi"
            )
            change_log_df = changes.build_overwrite_log(
                existing_df, updates_df.select(*self.schema.names, PART)
            )
            if changed_partitions := _collect_partition_values(
                changes.find_changed_groups(change_log_df, PART), F.col(PART)
            ):
                unchanged_partitions = {
                    name: version
                    for name, version in layout.written_by.items()
                    if name not in changed_partitions
                }
                build_change_log = (
                    partial(self._net_changes, changed_partitions, keys_df)
                    if self.logged
                    else None
                )
                if len(unchanged_partitions) <= len(changed_partitions) and (
                    resized_layout := self._outgrown(layout, rows)
                ):
                    return self._publish(
                        self._rewritten(rows, clear, resized_layout),
                        resized_layout,
                        after,
                        build_change_log,
                        base_version,
                    )
                base_layout = replace(layout, written_by=unchanged_partitions)
                self._publish(
                    self.merged(rows, keys_df, changed_partitions),
                    base_layout,
                    after,
                    build_change_log,
                    base_version,
                )

    def merged(
        self, rows: DataFrame, keys_df: DataFrame, partitions: Collection[str]
    ) -> DataFrame:
        """Return the given partitions with the records matching ``keys_df`` replaced by ``rows``.

        Only ``rows`` and ``keys_df`` are shuffled, not the stored table.
        """
        layout = self.layout()
        bucketed_df = rows.repartition(layout.buckets, self._merge_key())
        updates_df = self._placed(bucketed_df, layout).filter(
            F.col(PART).isin(list(partitions))
        )
        unchanged_df = self._joined(partitions, keys_df, "left_anti").select(
            MERGE_KEY, F.struct(*updates_df.columns).alias("kept")
        )
        # The keys are disjoint. Unlike a union, the join co-locates each bucket's rows to produce one sorted file.
        joined_df = unchanged_df.join(
            updates_df.select(MERGE_KEY, F.struct("*").alias("fresh")),
            MERGE_KEY,
            "full",
        )
        return joined_df.select(F.coalesce("kept", "fresh").alias("row")).select(
            "row.*"
        )

    def changes(self, after: int, until: int | None = None) -> DataFrame | None:
        """Read the change logs for versions in ``(after, until]``, or return None if any log is missing."""
        until = self.versions.number() if until is None else until
        version_paths = self.versions.between(after, until)
        if len(version_paths) != until - after or not all(
            "changes" in list_folder(self.spark, path) for path in version_paths
        ):
            return None
        change_schema = schema(schema(**{changes.CHANGE_TYPE: TEXT}), self.schema)
        return self._scan([f"{path}/changes" for path in version_paths], change_schema)

    def superseded(self) -> list[str]:
        """List obsolete paths, excluding partitions of old versions that are still in use."""
        active_paths = set(self.folders())

        def find_obsolete_paths(version_path: str) -> list[str]:
            partition_paths = {
                f"{version_path}/rows/{name}"
                for name in list_folder(self.spark, f"{version_path}/rows")
                if "=" in name
            }
            return (
                sorted(partition_paths - active_paths)
                if partition_paths & active_paths
                else [version_path]
            )

        return [
            path
            for version_path in super().superseded()
            for path in find_obsolete_paths(version_path)
        ]

    def _declare(self, name: str, version: str) -> None:
        if (layout := self.layout()) is None:
            return super()._declare(name, version)
        null_flags = dict.fromkeys(self._sort_columns()[::2], BOOLEAN)
        table_schema = schema(
            self.dataset.numbered_schema,
            **{MERGE_KEY: TEXT},
            **null_flags,
            **{PART: TEXT},
        )
        bucket_spec = f"({MERGE_KEY}) SORTED BY ({', '.join(self._sort_columns())}) INTO {layout.buckets} BUCKETS"
        self.catalog.declare(
            name,
            table_schema,
            f"{version}/rows",
            f"PARTITIONED BY ({PART}) CLUSTERED BY {bucket_spec}",
        )
        self.catalog.add_partitions(name, PART, self._locations(layout))

    def _publish(
        self,
        rows: DataFrame,
        base_layout: PartitionLayout,
        after: Step,
        build_change_log: Callable[[str], DataFrame] | None = None,
        base_version: int | None = None,
    ) -> None:
        """Publish a version containing the partitions of ``rows`` and those retained in ``base_layout``.

        If given, ``build_change_log`` receives the staged table's name, and its result is saved with the version.
        """
        flagged_df = rows.withColumns(
            dict(zip(self._sort_columns()[::2], map(F.isnull, self.order)))
        )
        writer = (
            flagged_df.write.partitionBy(PART)
            .bucketBy(base_layout.buckets, MERGE_KEY)
            .sortBy(*self._sort_columns())
        )

        def write_version(folder: str) -> None:
            self.catalog.create_database()
            staged_table = self.catalog.name(self.name, folder)
            writer.saveAsTable(
                staged_table,
                "parquet",
                path=f"{folder}/rows",
                compression=HIGH_COMPRESSION_CODEC,
            )
            if build_change_log:
                build_change_log(staged_table).write.parquet(
                    f"{folder}/changes", compression=HIGH_COMPRESSION_CODEC
                )
            partitions = (
                name.partition("=")[2]
                for name in list_folder(self.spark, f"{folder}/rows")
                if "=" in name
            )
            layout = replace(
                base_layout,
                written_by=base_layout.written_by
                | dict.fromkeys(partitions, posixpath.basename(folder)),
            )
            dataset_metadata = {
                "key": self.key,
                "order": self.order,
                "dated_by": self.dataset.dated_by,
            }
            metadata = {
                "columns": self.schema.jsonValue(),
                **dataset_metadata,
                "layout": asdict(layout),
            }
            write_text(self.spark, f"{folder}/{LAYOUT_FILE}", json.dumps(metadata))
            after()
            if self.audit:
                self.audit(self._scan(self._locations(layout).values(), self.schema))

        self.versions.publish(write_version, "parts", base_version)
        self.register()

    def _net_changes(
        self, partitions: Collection[str], keys_df: DataFrame, staged_table: str
    ) -> DataFrame:
        """Compute the net changes from the current version to ``staged_table``, comparing bucket by bucket."""
        # Aliasing drops the key's table qualifier, so Spark sees that both sides of the union are co-partitioned.
        columns = F.col(MERGE_KEY).alias("_key"), *self.schema.names
        old_df, new_df = (
            self._joined(partitions, keys_df, "left_semi", table_name).select(*columns)
            for table_name in (None, staged_table)
        )
        return changes.compute_net_changes(
            changes.build_overwrite_log(old_df, new_df)
        ).drop("_key")

    def _rewritten(
        self, rows: DataFrame, clear: DataFrame | None, layout: PartitionLayout
    ) -> DataFrame:
        """Return the full upserted table in a new layout. One shuffle both buckets and merges the old and new rows."""
        table_schema = self.dataset.numbered_schema
        existing_priority = 0
        delete_priority = 1
        upsert_priority = 2
        combined_df = self.rows_of().withColumn("_side", F.lit(existing_priority))
        for priority, source_df in (
            (upsert_priority, rows),
            (delete_priority, None if clear is None else clear.select(self.key)),
        ):
            if source_df is not None:
                combined_df = combined_df.union(
                    conform_to_schema(source_df, table_schema).withColumn(
                        "_side", F.lit(priority)
                    )
                )
        bucketed_df = combined_df.repartition(
            layout.buckets, self._merge_key()
        ).withColumn(MERGE_KEY, self._merge_key())
        prioritized_df = bucketed_df.withColumn(
            "_winner", F.max("_side").over(Window.partitionBy(MERGE_KEY))
        )
        merged_df = prioritized_df.filter(
            (F.col("_side") == F.col("_winner")) & (F.col("_winner") != delete_priority)
        )
        return merged_df.select(
            *table_schema.names, MERGE_KEY, self._part(layout).alias(PART)
        )

    def _new_layout(self, size_bytes: int) -> PartitionLayout:
        defaults = {
            SHARDS_SETTING: DEFAULT_SHARDS,
            BUCKETS_SETTING: self._buckets_for(size_bytes),
        }
        return PartitionLayout(
            *(
                int(self.spark.conf.get(name, str(value)))
                for name, value in defaults.items()
            ),
            {},
        )

    def _buckets_for(self, size_bytes: int) -> int:
        cores = self.spark.sparkContext.defaultParallelism
        return max(
            2,
            cores // CORES_PER_BUCKET,
            min(cores, size_bytes // MIN_BUCKET_BYTES),
            size_bytes // MAX_BUCKET_BYTES,
        )

    def _outgrown(
        self, layout: PartitionLayout, rows: DataFrame
    ) -> PartitionLayout | None:
        """Return an empty layout with more buckets if adding ``rows`` would exceed the bucket size limit.

        Return None if the data still fits or the bucket count is explicitly configured.
        """
        size_bytes = get_source_size(rows) + sum(
            get_folder_size(self.spark, path)
            for path in self._locations(layout).values()
        )
        if (
            size_bytes <= MAX_OVERFILL_FACTOR * MAX_BUCKET_BYTES * layout.buckets
            or self.spark.conf.get(BUCKETS_SETTING, None)
        ):
            return None
        return PartitionLayout(layout.shards, self._buckets_for(size_bytes), {})

    def _dealt(self, rows: DataFrame, layout: PartitionLayout) -> DataFrame:
        """Repartition so that each output file's rows are in one task, then apply :meth:`_placed`.

        The merge key and partition columns are added last to keep them out of the shuffle.
        """
        shuffle_keys = self._part(layout), F.pmod(
            F.hash(self._merge_key()), F.lit(layout.buckets)
        )
        num_partitions_arg = (
            [layout.buckets]
            if layout.buckets > int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            else []
        )
        return self._placed(
            conform_to_schema(rows, self.dataset.numbered_schema).repartition(
                *num_partitions_arg, *shuffle_keys
            ),
            layout,
        )

    def _placed(self, rows: DataFrame, layout: PartitionLayout) -> DataFrame:
        conformed_df = conform_to_schema(rows, self.dataset.numbered_schema)
        return conformed_df.withColumns(
            {MERGE_KEY: self._merge_key(), PART: self._part(layout)}
        )

    def _parts_with(
        self, keys_df: DataFrame, layout: PartitionLayout
    ) -> Collection[str]:
        """Find the partitions that may contain the keys. If a row's date can change, this scans the keys' shards."""
        if self.dataset.dated_by in (None, *self.key):
            return _collect_partition_values(keys_df, self._part(layout))
        candidates = layout.parts_in(
            collect_shard_ids(keys_df, self.key[0], layout.shards)
        )
        return candidates and _collect_partition_values(
            self._joined(candidates, keys_df, "left_semi"), F.col(PART)
        )

    def _joined(
        self,
        partitions: Collection[str],
        keys_df: DataFrame,
        how: str,
        table_name: str | None = None,
    ) -> DataFrame:
        table_df = self.spark.table(table_name or self.register()).filter(
            F.col(PART).isin(list(partitions))
        )
        # Match the bucket count: if the keys had more partitions, Spark would shuffle the table instead.
        join_keys_df = keys_df.select(self._merge_key().alias(MERGE_KEY)).repartition(
            self.layout().buckets, MERGE_KEY
        )
        # Force a sort-merge join. A broadcast join ignores bucketing, so each task would write files for every bucket.
        return table_df.join(join_keys_df.distinct().hint("merge"), MERGE_KEY, how)

    def _locations(
        self, layout: PartitionLayout, partitions: Collection[str] | None = None
    ) -> dict[str, str]:
        partitions = sorted(layout.written_by if partitions is None else partitions)
        return {
            name: f"{self.versions.path}/{layout.written_by[name]}/rows/{PART}={name}"
            for name in partitions
        }

    def _merge_key(self) -> Column:
        """Serialize the key as a single non-null string, since null-safe joins cannot use bucketing."""
        return F.to_json(F.array(*(F.col(name).cast(TEXT) for name in self.key)))

    def _part(self, layout: PartitionLayout) -> Column:
        date_col = (
            F.col(self.dataset.dated_by) if self.dataset.dated_by else F.lit(None)
        )
        month = F.coalesce(
            regexp_extract_or_null(date_col.cast(TEXT), r"\A[0-9]{4}-[01][0-9]"),
            F.lit("undated"),
        )
        return F.concat_ws("_", month, compute_shard_id(self.key[0], layout.shards))

    def _sort_columns(self) -> list[str]:
        """Return the sort columns, each preceded by a null flag, since bucket sorting only supports nulls first."""
        return [column for name in self.order for column in (f"no_{name}", name)]


def _read_saved_layout(version_log: VersionLog) -> dict | None:
    live_versions = [
        version for version in version_log.live() if version.endswith("-parts")
    ]
    return (
        json.loads(read_text(version_log.spark, f"{live_versions[0]}/{LAYOUT_FILE}"))
        if live_versions
        else None
    )


def _collect_partition_values(rows: DataFrame, partition_col: Column) -> set:
    """Collect the distinct partition values. The result stays small regardless of the row count."""
    return {row[0] for row in rows.select(partition_col).distinct().collect()}
