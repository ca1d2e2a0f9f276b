"""A Spark catalog database whose tables are updated using the write-audit-publish pattern.

Tables are external. New rows are staged in a separate folder, where they can be validated, and then
published with a single catalog call that points the table at that folder and at any retained files.
Folders that a table reads are immutable. As a result, partial writes are never visible, a job can
read the same table that it updates, and nothing in this module deletes files.
:meth:`Warehouse.retired_folders` lists the folders that can be cleaned up.
"""

from __future__ import annotations

import atexit
import re
from contextlib import ExitStack
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField

from orderloom.functions.text import sql_string
from orderloom.operators.joins import find_orphans
from orderloom.schema import TABLES, Frames, Table
from orderloom.sources import files
from orderloom.sources.buckets import escape, combine_globs, split_table_files
from orderloom.sources.scratch import materialize_summary, scratch_folder

# Column containing the path of the data file that a row was read from.
SOURCE_FILE_COLUMN = "source_file"


@dataclass(frozen=True)
class StagedData:
    """Data written for a table but not yet published. Its rows may have more columns than the table."""

    table: Table
    path: str
    rows: DataFrame


class Warehouse:
    """Manage the tables and views of a database, creating it if needed. Assumes one writer at a time."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = _validate_name(database)
        location_clause = f" LOCATION {sql_string(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location_clause}")
        self.location = self._location_of(f"DATABASE `{database}`")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary database that exists until the application exits."""
        warehouse = cls(
            spark, f"orderloom_{uuid4().hex}", scratch_folder(spark, "warehouse").path
        )

        def drop_from_metastore() -> None:
            if SparkSession.getActiveSession() is not None:
                spark.sql(f"DROP DATABASE IF EXISTS `{warehouse.database}` CASCADE")

        if spark.conf.get("spark.sql.catalogImplementation") == "hive":
            atexit.register(drop_from_metastore)
        return warehouse

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{_validate_name(name)}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of a table or view. Later publishes do not affect the returned DataFrame."""
        return self.spark.table(self.qualified(name))

    def read_with_files(self, table: Table) -> DataFrame:
        """Read a table and add each row's file path as :data:`SOURCE_FILE_COLUMN`."""
        return self.read(table.name).withColumn(
            SOURCE_FILE_COLUMN, col("_metadata.file_path")
        )

    def tables(self) -> Frames:
        return Frames(*(self.read(table.name) for table in TABLES))

    def view_names(self) -> list[str]:
        views = self.spark.sql(f"SHOW VIEWS IN `{self.database}`").collect()
        return sorted(view.viewName for view in views if not view.isTemporary)

    def create_table(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table.name):
            self.attach(table, self._new_folder(table, "empty"))

    def drop_table(self, table: Table) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table.name)}")

    def create_view(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def drop_view(self, name: str) -> None:
        self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(name)}")

    def stage(self, table: Table, df: DataFrame, label: str = "rows") -> StagedData:
        """Write rows to a new staging folder. :meth:`labels_of` includes ``label`` once they are published."""
        folder = self._new_folder(table, label)
        df.write.format(table.file_format).mode("append").save(folder)
        return StagedData(
            table,
            folder,
            self.spark.read.format(table.file_format).schema(df.schema).load(folder),
        )

    def amend(
        self,
        table: Table,
        added: StagedData | None = None,
        removed: DataFrame | None = None,
    ) -> StagedData:
        """Stage a new version of the table with the ``added`` rows inserted and the ``removed`` rows deleted.

        ``removed`` contains the key and :data:`SOURCE_FILE_COLUMN` of existing rows, and is read twice.
        Only the buckets containing those files are rewritten; see :mod:`orderloom.sources.buckets`.
        """
        current_files = (
            self.read(table.name).inputFiles() if self.exists(table.name) else []
        )
        # Safe to collect: at most one row per file, and Spark already keeps the table's file list on the driver.
        affected_files = (
            []
            if removed is None
            else [
                row[SOURCE_FILE_COLUMN]
                for row in removed.select(SOURCE_FILE_COLUMN).distinct().collect()
            ]
        )
        paths, paths_to_rewrite = split_table_files(
            self.spark, current_files, affected_files, self.location
        )
        reader = self.spark.read.schema(table.schema)
        if paths_to_rewrite:
            df = reader.parquet(*paths_to_rewrite)
            if affected_files:
                # The deleted keys are usually few enough to broadcast, so the remaining rows are copied without a shuffle.
                df = find_orphans(
                    df,
                    materialize_summary(removed.select(*table.key), "removed"),
                    table.key,
                )
            else:
                df = df.hint("rebalance")
            paths.append(escape(self.stage(table, df).path))
        if not paths:
            return added or self.stage(table, reader.parquet())
        df = reader.parquet(*paths)
        if added:
            paths = [*paths, escape(added.path)]
            df = df.unionByName(added.rows, allowMissingColumns=True)
        return StagedData(table, combine_globs(paths), df)

    def publish(self, *staged_tables: StagedData) -> None:
        """Replace each table's contents with its staged data, in order. If one fails, all are rolled back."""
        with ExitStack() as rollback_stack:
            for staged in staged_tables:
                if self.exists(staged.table.name):
                    rollback_stack.callback(
                        self._restore, staged.table, self.folder_of(staged.table)
                    )
                else:
                    rollback_stack.callback(self.drop_table, staged.table)
                self.attach(staged.table, staged.path)
            rollback_stack.pop_all()

    def replace(self, table: Table, df: DataFrame) -> StagedData:
        """Overwrite the table by staging the rows and publishing them immediately."""
        staged = self.stage(table, df)
        self.publish(staged)
        return staged

    def append(self, *staged_tables: StagedData) -> None:
        """Append staged rows to their tables without copying them. If one append fails, all are rolled back."""
        self.publish(*[self.amend(staged.table, staged) for staged in staged_tables])

    def attach(self, table: Table, path: str) -> None:
        """Point a table at existing files without copying them, creating the table if needed."""
        name = self.qualified(table.name)
        location = sql_string(files.qualify_path(self.spark, path))
        if self.exists(table.name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        else:
            self.spark.sql(
                f"CREATE TABLE {name} ({_columns_ddl(table)}) USING {table.file_format} LOCATION {location}"
            )

    def folder_of(self, table: Table) -> str:
        """Return the table's location: a single folder, or a glob once the table has been amended."""
        return self._location_of(f"TABLE EXTENDED {self.qualified(table.name)}")

    def labels_of(self, table: Table) -> set[str]:
        """Return the staging labels of the table's current data."""
        return {
            name.rpartition("-")[0]
            for name, in_use in self._own_folders(table).items()
            if in_use
        }

    def retired_folders(self, table: Table) -> list[str]:
        """Return the table's unreferenced folders: superseded data and abandoned writes."""
        return [
            f"{self._home(table)}/{name}"
            for name, in_use in self._own_folders(table).items()
            if not in_use
        ]

    def _restore(self, table: Table, path: str) -> None:
        if self.folder_of(table) != path:
            self.attach(table, path)

    def _home(self, table: Table) -> str:
        return f"{self.location}/{table.name}"

    def _new_folder(self, table: Table, label: str) -> str:
        return files.OwnedFolder(
            self.spark, self._home(table), _validate_name(label)
        ).path

    def _own_folders(self, table: Table) -> dict[str, bool]:
        """Map each of the table's folders to whether it is in use. Names are unique, so a substring check suffices."""
        path = self.folder_of(table) if self.exists(table.name) else ""
        return {
            name: name in path
            for name in files.list_folder(self.spark, self._home(table))
        }

    def _location_of(self, catalog_object: str) -> str:
        metadata = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE {catalog_object}").collect()
        }
        return files.qualify_path(self.spark, metadata["Location"])


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} must consist of ASCII letters, digits and inner underscores"
        )
    return name


def _columns_ddl(table: Table) -> str:
    def format_column(field: StructField) -> str:
        default_clause = (
            f" DEFAULT {table.defaults[field.name]}"
            if field.name in table.defaults
            else ""
        )
        return f"`{field.name}` {field.dataType.simpleString()}{default_clause}"

    return ", ".join(format_column(field) for field in table.schema)
