"""A folder-based store of published tables: the three history tables, reports and quarantined rows."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clubstats.operators.relational import anti_join, sort_nulls_last
from clubstats.schemas import HISTORY_DATASETS, RUN_LOG_SCHEMA, Dataset
from clubstats.sources import sheets
from clubstats.sources.catalog import Catalog
from clubstats.sources.inputs import read_sheet, read_typed_sheet
from clubstats.sources.partitioned import PartitionedTable
from clubstats.sources.storage import Step, list_folder, generate_temp_path, together
from clubstats.sources.tables import AppendOnlyTable, NamedTable, Table
from clubstats.sources.versions import VersionCursor

AuditHook = Callable[[str, DataFrame], None]

# Excludes files, partition folders and checkpoint folders.
_TABLE_FOLDER_PATTERN = re.compile("[^_.=][^.=]*")


class Store:
    """Manage the tables under ``folder``, which defaults to a new folder in shared cluster storage.

    ``audit`` is called with the name and written rows of each table, including history tables, before it is
    published. If it raises, the table is left unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        audit: AuditHook | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder or generate_temp_path(spark, "store")
        self.audit = audit
        self.catalog = Catalog(spark, self.folder)
        self.run_log = NamedTable(self.catalog, "run_log", RUN_LOG_SCHEMA)
        self._partitioned: dict[str, PartitionedTable] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, table_schema: StructType, key: Sequence[str] = ()
    ) -> Table:
        return Table(self.spark, self.path(name), table_schema, key)

    def table_of(self, dataset: Dataset) -> PartitionedTable:
        """Return a dataset's partitioned table. Change logging is enabled for the three history tables."""
        table = PartitionedTable(
            self.catalog,
            dataset,
            dataset in HISTORY_DATASETS,
            self._audit_of(dataset.name),
        )
        return self._partitioned.setdefault(dataset.name, table)

    def journal(
        self, name: str, table_schema: StructType, shard_key: str | None = None
    ) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, self.path(name), table_schema, shard_key)

    def cursor(self, name: str) -> VersionCursor:
        return VersionCursor(self.spark, self.path(f"state/{name}"))

    def read(self, name: str) -> DataFrame:
        """Read the current contents of any published table, including append-only tables."""
        if self.journal(name, StructType()).exists():
            return self.spark.read.parquet(self.path(name))
        return (
            PartitionedTable.find(self.catalog, name)
            or Table.as_stored(self.spark, self.path(name))
        ).read()

    def publish(
        self, name: str, df: DataFrame, sort_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``df``, sorted by ``sort_columns`` with nulls last, and read it back."""
        table = self.table(name, df.schema)
        table.replace(
            sort_nulls_last(df, sort_columns) if sort_columns else df,
            self._audit_of(name),
        )
        return table.read()

    def quarantine(self, name: str, rejected_df: DataFrame, key: Sequence[str]) -> None:
        """Append rejected rows to ``quarantine/<name>``, skipping keys that are already quarantined."""
        table = self.journal(f"quarantine/{name}", rejected_df.schema)
        table.add(
            anti_join(rejected_df, table.read(), key) if table.exists() else rejected_df
        )

    def import_sheet(
        self, dataset: Dataset, sheet_df: DataFrame, name: str | None = None
    ) -> DataFrame:
        """Parse a text sheet into table ``name`` (default ``imported/<dataset>``) and report unparseable cells.

        The default import never modifies a history table. It only seeds one that does not exist yet.
        """
        parsed_df = sheets.parse_sheet(sheet_df, dataset)
        errors_df = sheets.find_unparseable_cells(sheet_df, dataset)
        imported_df, _ = self.together(
            lambda: self.publish(name or f"imported/{dataset.name}", parsed_df),
            lambda: self.publish(f"reports/unreadable_{dataset.name}_cells", errors_df),
        )
        return imported_df

    def history(self, dataset: Dataset, data_dir: str) -> DataFrame:
        """Read the dataset's table, falling back to its latest import and then to its parsed sheet in ``data_dir``.

        ``sheet_row`` is null in rows that have been replaced since the sheet was imported.
        """
        if self.table_of(dataset).exists():
            return self.table_of(dataset).rows_of()
        imported_table = self.table(f"imported/{dataset.name}", dataset.numbered_schema)
        return (
            imported_table.read()
            if imported_table.exists()
            else read_typed_sheet(self.spark, data_dir, dataset)
        )

    def started(self, dataset: Dataset, data_dir: str) -> PartitionedTable:
        """Register and return a history table, initializing it from :meth:`history` if it does not exist."""
        table = self.table_of(dataset)
        with table.versions.lock:
            if (
                not table.exists()
                and self.table(
                    f"imported/{dataset.name}", dataset.numbered_schema
                ).exists()
            ):
                self.publish(dataset.name, self.history(dataset, data_dir))
            elif not table.exists():
                self.import_sheet(
                    dataset, read_sheet(self.spark, data_dir, dataset), dataset.name
                )
            table.register()
        return table

    def write_sheet(self, dataset: Dataset, df: DataFrame) -> DataFrame:
        """Overwrite a dataset's dashboard sheet with ``df``, formatted as sorted, numbered text rows."""
        sheet_df = self.publish(
            f"sheets/{dataset.name}", sheets.format_as_sheet(df, dataset)
        )
        self._sheet_table(dataset).register()
        return sheet_df

    def sheet(self, dataset: Dataset) -> DataFrame:
        """Read the dataset's latest sheet, or return an empty DataFrame if none has been written."""
        return self._sheet_table(dataset).read()

    def log_run(
        self, entry_df: DataFrame, count_tables: Mapping[str, DataFrame]
    ) -> None:
        """Overwrite the run log and its associated counts in a single commit."""
        self.run_log.replace(entry_df, self._audit_of(self.run_log.name), count_tables)
        self.run_log.register()

    def register_names(self) -> list[str]:
        """Register the partitioned tables, history tables, sheets and run log, and return their catalog names."""
        known_tables = [
            *map(self.table_of, HISTORY_DATASETS),
            *map(self._sheet_table, HISTORY_DATASETS),
            self.run_log,
        ]
        tables_by_name = {table.name: table for table in known_tables}
        candidates = (
            tables_by_name.get(name) or PartitionedTable.find(self.catalog, name)
            for name in self.table_names()
        )
        tables = [table for table in candidates if table and table.exists()]
        self.together(*(table.register for table in tables))
        return [self.catalog.name(table.name) for table in tables]

    def table_names(self, prefix: str = "") -> Iterator[str]:
        """Recursively yield the names of all published tables under ``prefix``."""
        names = list_folder(self.spark, self.path(prefix))
        if "_published" in names:
            yield prefix.rstrip("/")
        else:
            for name in filter(_TABLE_FOLDER_PATTERN.fullmatch, names):
                yield from self.table_names(f"{prefix}{name}/")

    def superseded(self) -> Iterator[str]:
        """Yield the paths in all tables that no new reader needs: old versions, replaced partitions, failed writes."""
        for name in self.table_names():
            yield from (
                PartitionedTable.find(self.catalog, name)
                or self.table(name, StructType())
            ).superseded()

    def together(self, *steps: Step) -> list[Any]:
        """Run steps concurrently and return their results. The steps must operate on different tables."""
        return together(self.spark, *steps)

    def _sheet_table(self, dataset: Dataset) -> NamedTable:
        return NamedTable(
            self.catalog,
            f"sheets/{dataset.name}",
            sheets.build_sheet_schema(dataset),
            order=["sheet_row"],
        )

    def _audit_of(self, name: str) -> Callable[[DataFrame], None] | None:
        return self.audit and partial(self.audit, name)
