"""Parquet table storage with atomic commits.

A failed overwrite leaves a directory empty, and a plain append can expose partial results. Each write is
therefore staged in a new `batch=N` directory that readers ignore, and is committed with a marker file only
after its key is validated. Commits need no rename, so they are also atomic on object stores.

This module never deletes data; `TableStore.superseded` lists the directories that can be cleaned up. Each
table supports only one writer at a time.
"""

import json
import logging
import re
from collections.abc import Container, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cohortlens.operators.constraints import require_key
from cohortlens.operators.frames import conform_to_schema, empty_dataframe, summarise
from cohortlens.operators.placement import as_lookup
from cohortlens.session import get_shared_folder, unique_name
from cohortlens.sources import files

logger = logging.getLogger(__name__)

# Reads slow down as batches accumulate, so a table is compacted when it reaches this many.
MAX_BATCHES = 24

_METADATA_FILE = "_notes.json"
# Metadata entry that maps each rewritten period to the first batch whose rows are still valid for it.
_REWRITTEN_KEY = "rewritten"


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    `key`, if set, is validated on every write. `merge_on` is the merge key used for upserts and defaults
    to `key`.

    Large history tables instead set `period` to an integer partition column, and are read and overwritten by
    partition. Their files are sorted by `sort_by` and have `bloom_filters`, so selective key lookups skip most
    of each file.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    merge_on: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    period: str | None = None
    sort_by: tuple[str, ...] = ()
    bloom_filters: tuple[str, ...] = ()


class _Batch(NamedTuple):
    """A committed write that supersedes any earlier batches numbered `since` or higher. Most writes supersede none."""

    number: int
    action: str
    since: int


class _PeriodFolder(NamedTuple):
    batch: int
    period: int
    live: bool


class TableStore:
    """A directory of tables. If `folder` is omitted, a new one is created under the cluster's shared directory.

    An explicit `folder` sets `is_kept`, which tells jobs that the store is persistent and to prepare for later runs.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark, self.is_kept = spark, bool(folder)
        self.folder = str(
            folder or f"{get_shared_folder(spark)}/{unique_name('cohortlens-store')}"
        ).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named table, model or streaming checkpoint."""
        return f"{self.folder}/{name}"

    def holds(self, table: Table) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self._live_batches(table))

    def version(self, table: Table) -> int:
        """Return the table version, which is 0 before the first write and increases with each one."""
        return max((batch.number for batch in self._live_batches(table)), default=0)

    def notes(self, table: Table) -> dict[str, Any]:
        """Return the latest value of each metadata entry. Metadata is committed atomically with its write."""
        return self._notes(table, self._live_batches(table))

    def read(self, table: Table) -> DataFrame:
        """Return the table's current snapshot, empty if never written. Later writes do not affect the result."""
        batches = self._live_batches(table)
        merges = [batch for batch in batches[1:] if batch.action == "merge"]
        # Rows from the last merge onwards are never superseded. Scanning them separately also spreads them over all
        # cores, so a query on just those rows is not limited to the few tasks they would get in a full table scan.
        split = batches.index(merges[-1]) if merges else 0
        rows = self._scan(table, self._live_folders(table, batches[split:]))
        if merges:
            merge_key = table.merge_on or table.key
            base, upserts = (
                self._scan(table, self._live_folders(table, group))
                for group in (batches[:split], merges)
            )
            latest = as_lookup(summarise(upserts, merge_key, batch="max(batch)"))
            is_superseded = " AND ".join(
                [
                    *(f"old.{name} = new.{name}" for name in merge_key),
                    "old.batch < new.batch",
                ]
            )
            rows = (
                base.alias("old")
                .join(latest.alias("new"), expr(is_superseded), "left_anti")
                .unionByName(rows)
            )
        return conform_to_schema(rows, table.schema)

    def read_periods(
        self, table: Table, periods: Container[int] | None = None, after: int = 0
    ) -> DataFrame:
        """Read the rows in `periods` (all by default) that were written or rewritten after version `after`.

        Other periods and versions are pruned before their files are listed.
        """
        batches = [batch for batch in self._live_batches(table) if batch.number > after]
        return conform_to_schema(
            self._scan(table, self._live_folders(table, batches, periods)), table.schema
        )

    def replace(self, table: Table, rows: DataFrame, /, **metadata: Any) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        self._write(table, rows, "replace", metadata)

    def append(self, table: Table, rows: DataFrame, /, **metadata: Any) -> None:
        """Append rows. The caller must ensure that their keys are not already in the table."""
        self._write(table, rows, "append", metadata)
        self._compact(table)

    def merge(self, table: Table, rows: DataFrame, /, **metadata: Any) -> None:
        """Upsert rows, replacing existing rows with the same merge key. This operation is idempotent."""
        self._write(table, rows, "merge", metadata)
        self._compact(table)

    def rewrite(self, table: Table, rows: DataFrame, periods: Iterable[int]) -> None:
        """Atomically clear the given periods and append `rows`. Existing files of other periods are untouched."""
        self._write(table, rows, "append", {}, periods)
        self._compact(table)

    def folders(self, table: Table) -> list[str]:
        """Return the directories of the table's live batches."""
        return [
            self._folder(table, batch.number) for batch in self._live_batches(table)
        ]

    def periods(self, table: Table) -> dict[str, list[int]]:
        """Return the table's live periods, keyed by batch directory."""
        periods_by_folder: dict[str, list[int]] = {}
        for folder in self._period_folders(table, self._live_batches(table)):
            if folder.live:
                periods_by_folder.setdefault(
                    self._folder(table, folder.batch), []
                ).append(folder.period)
        return periods_by_folder

    def superseded(self, table: Table) -> list[str]:
        """Return the table's unreferenced directories: old versions, overwritten periods and uncommitted writes."""
        batch_paths = {
            self._folder(table, batch_number)
            for batch_number in self._folder_numbers(table)
        }
        period_folders = self._period_folders(table, self._live_batches(table))
        overwritten_paths = {
            self._period_path(table, folder)
            for folder in period_folders
            if not folder.live
        }
        return sorted(batch_paths - set(self.folders(table)) | overwritten_paths)

    def _compact(self, table: Table) -> None:
        """Compact the table once it has `MAX_BATCHES` live batches.

        A table with merges to apply is rewritten in full. Otherwise the last two batches are combined, along with
        preceding batches for as long as each is no larger than the total size of those after it.
        """
        batches = self._live_batches(table)
        if len(batches) < MAX_BATCHES:
            return
        if any(batch.action == "merge" for batch in batches[1:]):
            self.replace(table, self.read(table))
            return
        sizes = [
            files.size(self.spark, self._folder(table, batch.number))
            for batch in batches
        ]
        start = len(batches) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        compacted = self._scan(table, self._live_folders(table, batches[start:]))
        self._write(table, compacted, f"fold{batches[start].since}", {})

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        action: str,
        metadata: Mapping[str, Any],
        rewritten: Iterable[int] = (),
    ) -> None:
        batch_number = max(self._folder_numbers(table), default=0) + 1
        folder = self._folder(table, batch_number)
        metadata = {**self.notes(table), **metadata}
        for period in rewritten:
            metadata.setdefault(_REWRITTEN_KEY, {})[str(period)] = batch_number
        rows = conform_to_schema(rows, table.schema)
        partition_by = [table.period] if table.period else table.partition_by
        if table.sort_by:
            rows = rows.repartitionByRange(
                *partition_by, *table.sort_by
            ).sortWithinPartitions(*partition_by, *table.sort_by)
        bloom_options = {
            f"parquet.bloom.filter.enabled#{name}": True for name in table.bloom_filters
        }
        writer = rows.write.options(**bloom_options).option(
            "parquet.bloom.filter.adaptive.enabled", True
        )
        writer.partitionBy(*partition_by).parquet(folder)
        if table.key:
            require_key(self._scan(table, [folder]), table.key, table.name)
        if metadata:
            files.write_text(
                self.spark, f"{folder}/{_METADATA_FILE}", json.dumps(metadata)
            )
        files.touch(self.spark, f"{folder}/_{action}.done")
        logger.info("%s: %s from %s", table.name, action, folder)

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        schema = f"{table.schema}, batch int"
        if not folders:
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path(table.name))
            .parquet(*folders)
        )

    def _notes(self, table: Table, batches: Sequence[_Batch]) -> dict[str, Any]:
        path = (
            f"{self._folder(table, batches[-1].number)}/{_METADATA_FILE}"
            if batches
            else None
        )
        return (
            json.loads(files.read_text(self.spark, path))
            if path and files.exists(self.spark, path)
            else {}
        )

    def _folder(self, table: Table, batch_number: int | str) -> str:
        return f"{self.path(table.name)}/batch={batch_number}"

    def _period_path(self, table: Table, folder: _PeriodFolder) -> str:
        return f"{self._folder(table, folder.batch)}/{table.period}={folder.period}"

    def _folder_numbers(self, table: Table) -> list[int]:
        return sorted(
            int(path.rpartition("=")[2])
            for path in files.glob(self.spark, self._folder(table, "*"))
        )

    def _live_folders(
        self, table: Table, batches: list[_Batch], periods: Container[int] | None = None
    ) -> list[str]:
        """Return the directories to scan for the given batches, excluding overwritten periods."""
        if not table.period:
            return [self._folder(table, batch.number) for batch in batches]
        live = (
            folder for folder in self._period_folders(table, batches) if folder.live
        )
        return [
            self._period_path(table, folder)
            for folder in live
            if periods is None or folder.period in periods
        ]

    def _period_folders(
        self, table: Table, batches: Sequence[_Batch]
    ) -> list[_PeriodFolder]:
        if not (table.period and batches):
            return []
        first_live = self._notes(table, batches).get(_REWRITTEN_KEY, {})
        folders = []
        for batch in batches:
            for path in files.glob(
                self.spark, f"{self._folder(table, batch.number)}/[^_.]*"
            ):
                if not (match := re.search(rf"/{table.period}=(-?\d+)$", path)):
                    raise ValueError(
                        f"{path} lies in no {table.period}'s folder. Load this table into a new store."
                    )
                folders.append(
                    _PeriodFolder(
                        batch.number,
                        int(match[1]),
                        batch.number >= first_live.get(match[1], 0),
                    )
                )
        return folders

    def _live_batches(self, table: Table) -> list[_Batch]:
        """Return the committed batches that have not been superseded by an overwrite or compaction, oldest first."""
        markers = files.glob(self.spark, f"{self._folder(table, '*')}/_*.done")
        commits = (
            re.search(r"batch=(\d+)/_([a-z]+)(\d*)\.done$", marker).groups()
            for marker in markers
        )
        live: list[_Batch] = []
        for batch_number, action, since in sorted(
            commits, key=lambda commit: int(commit[0])
        ):
            batch = _Batch(
                int(batch_number),
                action,
                0 if action == "replace" else int(since or batch_number),
            )
            live = [
                *(earlier for earlier in live if earlier.number < batch.since),
                batch,
            ]
        return live
