"""Streaming file source, job runner and helpers shared by the streaming jobs."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from clubstats.schemas import INPUT_SCHEMAS, Dataset
from clubstats.sources.layouts import (
    STREAMING_LEADERBOARD_SCHEMA,
    resolve_declared_columns,
)
from clubstats.sources.partitioned import PartitionedTable
from clubstats.sources.storage import list_folder
from clubstats.sources.store import Store


@dataclass(frozen=True)
class StreamingFileSource:
    """A folder of input tables that continuously receive new Parquet files."""

    folder: str
    files_per_batch: int = 1000

    def stream(self, spark: SparkSession, name: str) -> DataFrame:
        """Read an input table as a streaming DataFrame with its declared schema."""
        if f"{name}.parquet" not in list_folder(spark, self.folder):
            raise FileNotFoundError(f"{self.folder} has no table {name}")
        schema = (
            STREAMING_LEADERBOARD_SCHEMA
            if name == "raw_leaderboard"
            else INPUT_SCHEMAS[name]
        )
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # Using a glob lets the path also match a single file. Partition columns are not inferred from folders.
        df = reader.parquet(
            f"{self.folder}/{{{name}.parquet}}", recursiveFileLookup=True
        )
        return (
            df.select(resolve_declared_columns(schema))
            if schema is STREAMING_LEADERBOARD_SCHEMA
            else df
        )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that resumes from its checkpoint on every start. ``read`` returns its current result."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Run in the background until stopped."""
        return self.writer.trigger(processingTime=every).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the batch where it first occurs.

    Streaming deduplication has no map-side aggregation, so all duplicates of a row would be shuffled to one task.
    Deduplicating within each Arrow batch first reduces thousands of duplicates to a single row.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


def get_live_table(
    store: Store,
    name: str,
    schema: StructType,
    key: Sequence[str],
    date_column: str | None = None,
) -> PartitionedTable:
    """Return the table ``live/<name>``, ordered by its key."""
    return store.table_of(
        Dataset(
            f"live/{name}", schema.toNullable(), tuple(key), tuple(key), date_column
        )
    )


def build_foreach_batch_writer(
    folder: str, stream_df: DataFrame, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` on each micro-batch of new or updated rows.

    The last batch is replayed after a crash, so ``process_batch`` must be idempotent. The checkpoint is
    stored inside the ``folder`` of the job's table, so that the two are moved or dropped together.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    return writer.option("checkpointLocation", f"{folder}/_progress")
