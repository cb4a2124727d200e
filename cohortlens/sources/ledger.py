"""Track the input files that a job has processed, so later runs can read incrementally."""

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import DataFrame, Row, SparkSession

from cohortlens.functions.expressions import literal, is_in
from cohortlens.operators.frames import (
    symmetric_difference,
    extend,
    empty_dataframe,
    scalar,
    summarise,
    union,
)
from cohortlens.operators.keys import MAX_PUSHED_KEYS
from cohortlens.operators.placement import as_lookup, materialise
from cohortlens.session import run_concurrently
from cohortlens.sources import files
from cohortlens.sources.inputs import Inputs
from cohortlens.sources.store import TableStore, Table

FILE_VERSION_SCHEMA = (
    "file_path string, file_size bigint, file_modification_time timestamp"
)

_FILE_VERSION_COLUMNS = ("file_path", "file_size", "file_modification_time")


def listing(spark: SparkSession, *paths: str) -> DataFrame:
    """List the data files under `paths` as `FILE_VERSION_SCHEMA` rows, without opening them."""
    if not (existing_paths := [path for path in paths if files.exists(spark, path)]):
        return empty_dataframe(spark, FILE_VERSION_SCHEMA)
    data_files = spark.read.load(existing_paths, "binaryFile", recursiveFileLookup=True)
    return data_files.select(*(f"_metadata.{name}" for name in _FILE_VERSION_COLUMNS))


def filter_by_files(df: DataFrame, selected_files: DataFrame) -> DataFrame:
    """Filter to rows from the selected files, pruning by path for short lists and by modification time otherwise."""
    path_rows = selected_files.select("file_path").take(MAX_PUSHED_KEYS + 1)
    if len(path_rows) <= MAX_PUSHED_KEYS:
        return df.where(
            is_in("_metadata.file_path", [row.file_path for row in path_rows])
        )
    min_mtime = scalar(selected_files, "min(unix_micros(file_modification_time))")
    recent = df.where(
        f"_metadata.file_modification_time >= timestamp_micros({min_mtime})"
    )
    matched = recent.select("*", "_metadata.file_path").join(
        as_lookup(selected_files), "file_path", "left_semi"
    )
    return matched.select(*df.columns)


class ProcessedFileTracker:
    """Compare the current files of input tables against a job's manifest of processed files.

    Files are identified by path, size and modification time. Changes to lookups or settings require reprocessing, so
    the manifest is valid only while `basis` returns the same fingerprint. Tables that are not backed by plain files,
    such as views, are not tracked, and all their rows are always treated as new.
    """

    def __init__(
        self,
        store: TableStore,
        job: str,
        inputs: Inputs,
        names: Iterable[str],
        basis: Callable[[], str],
    ):
        self._store = store
        self._table = Table(
            f"files_read/{job}", f"table_name string, {FILE_VERSION_SCHEMA}"
        )
        self._listings = {
            name: extend(listing(store.spark, *paths), table_name=literal(name))
            for name in names
            if (paths := inputs.paths(name)) is not None
        }
        # Reload the tables after listing them, so that no file is marked as processed without being read.
        self.inputs = inputs.reopened()
        self.counts = False
        self._basis = cache(basis)
        self._changes = {}
        self._recorded = store.notes(self._table)
        if self._listings and store.holds(self._table):
            _, (self._changed_files, self._changes) = run_concurrently(
                store.spark, self._basis, self._compare
            )
            self.counts = self._recorded.get("basis") == self._basis()

    def tracks(self, name: str) -> bool:
        """Return whether the table is tracked, which requires it to be backed by plain files."""
        return name in self._listings

    def is_intact(self, name: str) -> bool:
        """Return whether a valid manifest covers the table and all its recorded files still exist unchanged."""
        has_manifest = (
            self.counts
            and self.tracks(name)
            and name in self._recorded.get("tables", ())
        )
        return has_manifest and not (name in self._changes and self._changes[name].lost)

    def new_rows(self, name: str) -> DataFrame | None:
        """Return the rows from the table's new or modified files, or None if there are no such files."""
        if not (self.counts and self.tracks(name)):
            return self.inputs[name]
        if name in self._changes and self._changes[name].grew:
            return filter_by_files(
                self.inputs[name],
                self._changed_files.where(f"is_new AND table_name = {literal(name)}"),
            )
        return None

    def record(self, basis: str | None = None) -> None:
        """Mark the listed files as processed.

        Call this only after the job has committed its output. Pass `basis` if the fingerprint has since changed.
        """
        if self._listings:
            metadata = {
                "basis": basis or self._basis(),
                "tables": sorted(self._listings),
            }
            if self._changes or metadata != self._recorded:
                self._store.replace(
                    self._table, union(self._listings.values()), **metadata
                )

    def _compare(self) -> tuple[DataFrame, dict[str, Row]]:
        """Diff the listing against the manifest, returning the changed files and per-table `grew` and `lost` flags."""
        changed_files = symmetric_difference(
            union(self._listings.values()), self._store.read(self._table)
        )
        changed_files = materialise(
            changed_files.withColumnRenamed("in_left", "is_new")
        )
        table_changes = summarise(
            changed_files, ["table_name"], grew="any(is_new)", lost="any(NOT is_new)"
        )
        return changed_files, {
            change.table_name: change for change in table_changes.collect()
        }
