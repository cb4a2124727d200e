"""Publish tables under stable names in the session catalog for SQL consumers."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortlens.functions.expressions import literal
from cohortlens.sources import files
from cohortlens.sources.store import TableStore, Table


class Database:
    """A catalog database of external tables backed by a store, created if it does not exist.

    Each snapshot is a complete, immutable directory, and a single catalog call points a table at it. Readers therefore
    see either the old or the new snapshot in full, even if a job fails partway. Other sessions keep reading their
    cached snapshot until they run `REFRESH TABLE`.
    """

    def __init__(self, store: TableStore, name: str):
        self.store = store
        self.name = name
        self._spark = store.spark
        location = files.qualify_path(self._spark, store.path(f"databases/{name}"))
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {literal(location)}"
        )

    def publish(self, table: Table, rows: DataFrame | None = None) -> None:
        """Replace the catalog table's contents with `rows` if given, otherwise with the stored table.

        A table in a single unpartitioned directory is published in place. Anything else is copied first, with key
        validation.
        """
        folders = self.store.folders(table)
        if rows is not None or len(folders) != 1 or table.partition_by or table.period:
            snapshot_table = self.copy_of(table)
            self.store.replace(
                snapshot_table, self.store.read(table) if rows is None else rows
            )
            folders = self.store.folders(snapshot_table)
        self._point(
            f"{self.name}.{table.name}",
            table.schema,
            files.qualify_path(self._spark, folders[0]),
        )

    def copy_of(self, table: Table) -> Table:
        """Return the table definition used to store snapshots that cannot be published in place."""
        return replace(
            table, name=f"copies/{self.name}/{table.name}", partition_by=(), period=None
        )

    def define_view(self, name: str, query: str, *, keep: bool = False) -> None:
        """Create a view. If it already exists, atomically replace its query unless `keep` is set."""
        if not self._spark.catalog.tableExists(f"{self.name}.{name}"):
            self._spark.sql(f"CREATE VIEW {self.name}.{name} AS {query}")
        elif not keep:
            self._spark.sql(f"ALTER VIEW {self.name}.{name} AS {query}")

    def _point(self, name: str, schema: str, location: str) -> None:
        catalog = self._spark.catalog
        if not catalog.tableExists(name):
            self._spark.sql(
                f"CREATE TABLE {name} ({schema}) USING parquet LOCATION {literal(location)}"
            )
        elif catalog.getTable(name).tableType == "EXTERNAL" and self._has_columns(
            name, schema
        ):
            self._spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(location)}")
        else:
            raise ValueError(
                f"{name} exists, but is not an external table with the columns to be published."
            )

    def _has_columns(self, name: str, schema: str) -> bool:
        actual_columns = [
            (column.name, column.dataType)
            for column in self._spark.catalog.listColumns(name)
        ]
        return actual_columns == [
            (field.name, field.dataType.simpleString())
            for field in StructType.fromDDL(schema)
        ]
