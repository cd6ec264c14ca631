"""Track the input files a job has merged so that later runs read only new files."""

import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.operators.relational import conform_to_schema, anti_join
from clubstats.schemas import INPUT_SCHEMAS, LONG, TEXT, schema
from clubstats.sources.inputs import input_path, read_files
from clubstats.sources.store import Store

FILE = schema(settings=TEXT, source=TEXT, path=TEXT, bytes=LONG, modified=LONG)


class InputFileTracker:
    """Track which files in the given input tables ``job`` has not yet merged.

    Rewritten files count as new, as do all files when ``settings`` changes. Detection does not depend on
    the dates inside the files, so late-arriving data is picked up normally.
    """

    def __init__(
        self, store: Store, job: str, settings: str, data_dir: str, *table_names: str
    ) -> None:
        def list_files(table_name: str) -> DataFrame:
            files_df = store.spark.read.load(
                input_path(data_dir, table_name),
                format="binaryFile",
                recursiveFileLookup=True,
            )
            modified_at = F.unix_micros("_metadata.file_modification_time")
            return files_df.select(
                F.lit(settings),
                F.lit(table_name),
                "path",
                "_metadata.file_size",
                modified_at,
            )

        self._ledger = store.table(f"state/merged_files/{job}", FILE)
        self._listed = reduce(DataFrame.union, map(list_files, table_names)).toDF(
            *FILE.names
        )
        # Safe to collect: one row per file, comparable to the file index Spark keeps for every scan.
        self._new = (
            anti_join(self._listed, self._ledger.read(), FILE.names)
            .select("source", "path")
            .collect()
        )

    @property
    def changed(self) -> set[str]:
        """Names of the input tables that have new files."""
        return {file.source for file in self._new}

    def read(self, table_name: str) -> DataFrame:
        """Read only the new files of an input table."""
        spark = self._ledger.spark
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path)
            for file in self._new
            if file.source == table_name
        ]
        return (
            read_files(spark, table_name, paths)
            if paths
            else conform_to_schema(spark.range(0), INPUT_SCHEMAS[table_name])
        )

    def mark_merged(self) -> None:
        """Record the listed files as merged. Call this last so that a retry reprocesses the same files."""
        self._ledger.replace(self._listed.coalesce(1))
