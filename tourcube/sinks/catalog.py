"""Warehouse tables and views in Spark's catalog."""

import dataclasses
import datetime
import threading
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tourcube import storage
from tourcube.functions.quoting import sql_literal, quoted
from tourcube.operators.packing import pack_string_columns
from tourcube.scratch import checkpoint_rows
from tourcube.session import SMALL_TASK_SETTINGS, default_settings
from tourcube.sinks.folders import create_overwrite_writer
from tourcube.sources.stored_tables import get_table_journal
from tourcube.task_sizes import bounded_tasks, compute_task_count

# A period date is the first day of a quarter, so partitioning by it is partitioning by month.
MONTH_COLUMN = "period_date"

_PARTITIONS_IN_CATALOG = "spark.sql.hive.manageFilesourcePartitions"
# Tables in different locations may share a name. Prevent one thread from repointing the name while
# another resolves it.
_names_lock = threading.Lock()


class TableReplacementError(RuntimeError):
    """Raised when replacing a table fails. The table is left unchanged."""


@dataclass(frozen=True)
class Namespace:
    """A catalog namespace whose tables are stored under `location`."""

    spark: SparkSession
    name: str
    location: str

    def create(self) -> None:
        """Create the namespace if it does not exist."""
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quoted(self.name)} LOCATION {sql_literal(self.location)}"
        )

    def qualify(self, name: str) -> str:
        """Return the qualified name of a table or view, quoted for use in SQL."""
        return f"{quoted(self.name)}.{quoted(name)}"

    def replace_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a non-materialized view and return it as a DataFrame."""
        self.create()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualify(name)} AS {query}")
        return self.spark.table(self.qualify(name))


@dataclass(frozen=True)
class Table:
    """A Parquet table that is replaced atomically.

    Writes alternate between two data folders. New rows go to the inactive folder while readers use
    the active one. The journal and the catalog switch over only after the write completes.
    """

    partition_by: ClassVar[tuple[str, ...]] = ()

    namespace: Namespace
    name: str

    @property
    def full_name(self) -> str:
        """The qualified table name for use in SQL."""
        return self.namespace.qualify(self.name)

    @property
    def location(self) -> str:
        """The root folder for the table's data and metadata."""
        return f"{self.namespace.location}/{self.name}"

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self._journal.latest() is not None

    def files(self) -> str:
        """Return the active data folder, or raise FileNotFoundError if there is none."""
        return f"{self.location}/{self._state()['files']}"

    def notes(self) -> dict[str, Any]:
        """Return the custom metadata recorded since the table was last replaced."""
        return self._state().get("notes", {})

    def note(self, **metadata: Any) -> None:
        """Add or update entries in the table's custom metadata."""
        self._journal.append(self._state() | {"notes": self.notes() | metadata})

    def read(self) -> DataFrame:
        """Read the table via the catalog, or raise FileNotFoundError if it has not been written."""
        with _names_lock:
            self._attach()
            return self._spark.table(self.full_name)

    def attach(self) -> None:
        """Point the catalog entry at the active data folder, regardless of its previous target."""
        with _names_lock:
            self._attach()

    def _attach(self) -> None:
        state = self._state()
        data_path = storage.qualify_path(
            self._spark, f"{self.location}/{state['files']}"
        )
        schema = StructType.fromDDL(state["schema"])
        catalog_columns, catalog_location = self._in_catalog()
        if catalog_columns != [
            (field.name, field.dataType.simpleString()) for field in schema
        ]:
            self._register(state["schema"], data_path)
        elif catalog_location != data_path:
            self._spark.sql(
                f"ALTER TABLE {self.full_name} SET LOCATION {sql_literal(data_path)}"
            )
        else:
            self._spark.catalog.refreshTable(self.full_name)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the whole table and read it back in the column order of `df`.

        Raises TableReplacementError if `df` cannot be computed or written.
        """
        active_subfolder = (self._journal.latest() or {}).get("files")
        target_subfolder = "side-1" if active_subfolder == "side-0" else "side-0"
        try:
            with bounded_tasks(df):
                self._write(self._arranged(df), f"{self.location}/{target_subfolder}")
        except Exception as error:
            message = f"Replacing {self.namespace.name}.{self.name} failed: {error}"
            raise TableReplacementError(message) from error
        fields = sorted(
            df.schema.toNullable(), key=lambda field: field.name in self.partition_by
        )
        self._journal.append(
            {"files": target_subfolder, "schema": StructType(fields).toDDL()}
        )
        return self.read().selectExpr(*map(quoted, df.columns))

    @property
    def _spark(self) -> SparkSession:
        return self.namespace.spark

    @property
    def _journal(self) -> storage.Journal:
        return get_table_journal(self._spark, self.location)

    def _state(self) -> dict[str, Any]:
        state = self._journal.latest()
        if state is None:
            raise FileNotFoundError(
                f"Table {self.namespace.name}.{self.name} has not been loaded"
            )
        return state

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df

    def _write(self, df: DataFrame, folder: str) -> None:
        with default_settings(self._spark, SMALL_TASK_SETTINGS):
            create_overwrite_writer(df).parquet(
                folder, partitionBy=list(self.partition_by)
            )

    def _in_catalog(self) -> tuple[list[tuple[str, str]] | None, str | None]:
        """Return the catalog entry's columns and location, if it exists and can be relocated."""
        if not self._spark.catalog.tableExists(self.full_name):
            return None, None
        describe_rows = [
            row[:2]
            for row in self._spark.sql(f"DESC EXTENDED {self.full_name}").collect()
        ]
        table_info = dict(describe_rows)
        if table_info["Type"] != "EXTERNAL":
            # Dropping a managed table would also delete its data files.
            raise FileExistsError(
                f"The name {self.full_name} belongs to a managed table or view"
            )
        if table_info.get("Partition Provider") == "Catalog":
            return None, None
        columns = list(takewhile(lambda row: row[1], describe_rows))
        return columns, storage.qualify_path(self._spark, table_info["Location"])

    def _register(self, schema_ddl: str, data_path: str) -> None:
        self.namespace.create()
        self._spark.sql(f"DROP TABLE IF EXISTS {self.full_name}")
        # Discover partitions from the file system so that one SET LOCATION repoints them all.
        session = self._spark.newSession()
        session.conf.set(_PARTITIONS_IN_CATALOG, False)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        session.sql(
            f"CREATE TABLE {self.full_name} ({schema_ddl}) USING parquet {partition_clause} "
            f"LOCATION {sql_literal(data_path)}"
        )


@dataclass(frozen=True)
class MonthlyTable(Table):
    """A table partitioned by month and sorted by `cluster_by` within each partition.

    Filters on the period date prune partitions. Files in a partition cover separate ranges of the
    clustering columns, so filters on the leading columns skip files using min/max statistics.

    If `summed` names a column, it is summed on write, grouped by all other columns. The aggregation
    reuses the clustering shuffle.
    """

    partition_by = (MONTH_COLUMN,)

    cluster_by: Sequence[str]
    summed: str | None = None
    counts_rows: bool = False

    def counting_rows(self) -> Self:
        """Return a copy that sizes writes with `compute_task_count`. Use when counting is cheap."""
        return dataclasses.replace(self, counts_rows=True)

    def replace_months(self, df: DataFrame, months: Collection[datetime.date]) -> None:
        """Overwrite the partitions for `months` from `df`, dropping any that receive no rows.

        All other partitions are left untouched.
        """
        self.attach()
        data_path = self.files()
        replacement_df = checkpoint_rows(
            df.filter(F.col(MONTH_COLUMN).isin(list(months)))
        )
        writer = create_overwrite_writer(
            self._arranged(replacement_df), whole_folder=False
        )
        writer.parquet(data_path, partitionBy=MONTH_COLUMN)
        for month in set(months) - collect_distinct_months(replacement_df):
            if storage.exists(self._spark, f"{data_path}/{MONTH_COLUMN}={month}"):
                self._drop_month(month)
        self._spark.catalog.refreshTable(self.full_name)

    def _arranged(self, df: DataFrame) -> DataFrame:
        sort_columns = [MONTH_COLUMN, *self.cluster_by]
        packed_df, column_exprs = pack_string_columns(
            df, sort_columns if self.summed else ()
        )
        unpacked_columns = [column.alias(name) for name, column in column_exprs.items()]
        task_count_args = (
            [task_count]
            if self.counts_rows and (task_count := compute_task_count(df))
            else []
        )
        if self.summed:
            # Sample and aggregate the packed rows so that strings are unpacked only once.
            value_column, *leading_keys = packed_df.select(
                *map(column_exprs.get, [self.summed, *sort_columns])
            ).columns
            group_keys = list(
                dict.fromkeys([*leading_keys, *packed_df.drop(value_column).columns])
            )
            partitioned_df = packed_df.repartitionByRange(*task_count_args, *group_keys)
            aggregated_df = partitioned_df.groupBy(group_keys).agg(
                F.sum(value_column).alias(value_column)
            )
            return aggregated_df.select(unpacked_columns).sortWithinPartitions(
                *sort_columns
            )
        # Break ties by input partition ID so that even a single heavily skewed key is split.
        return (
            packed_df.withColumn("_tie_break", F.spark_partition_id())
            .repartitionByRange(
                *task_count_args, *map(column_exprs.get, sort_columns), "_tie_break"
            )
            .select(unpacked_columns)
            .sortWithinPartitions(*sort_columns)
        )

    def _drop_month(self, month: datetime.date) -> None:
        partition_spec = f"PARTITION ({MONTH_COLUMN} = DATE '{month.isoformat()}')"
        nulls = ", ".join(
            "NULL" for name in self.read().columns if name != MONTH_COLUMN
        )
        self._spark.sql(
            f"INSERT OVERWRITE {self.full_name} {partition_spec} SELECT {nulls} WHERE false"
        )


def collect_distinct_months(df: DataFrame) -> set[datetime.date]:
    """Collect the distinct period dates in `df`. The result has at most one per calendar period."""
    return set(df.agg(F.collect_set(MONTH_COLUMN)).first()[0])
