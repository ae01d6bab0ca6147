"""A Parquet table with exactly-once batch writes, keyed by batch ID."""

from __future__ import annotations

import json
import threading
import uuid
from collections import deque
from collections.abc import Callable, Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hailgrid.sources.folders import Folder
from hailgrid.workspace import create_small_df

# Compact a partition's folders once this many are in the same tier (have been compacted the same number of times).
FOLDERS_PER_MERGE = 8
# A DataFrame from ``read`` stays valid for this many subsequent table versions.
READABLE_VERSIONS = 10
REMEMBERED_BATCHES = 100

_EMPTY = {"version": -1, "batches": [], "notes": {}, "partitions": {}}


class BatchTable:
    """A partitioned table with atomic batch commits.

    Each batch writes its rows to a new folder under ``data``, then publishes a versioned commit log entry that lists
    all active folders. Uncommitted writes are invisible to readers, and recovery needs only the latest entry.

    The cost of a batch depends on its own size. Tiered compaction keeps both the folder count and write
    amplification logarithmic in the number of batches.

    Only one writer may run at a time. It deletes its own folders and log entries once no reader needs them;
    for those left by earlier runs, see ``superseded_folders``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        """``partition`` is a date or numeric partition expression. ``combine`` merges rows from any set of batches."""
        self._spark = spark
        self._schema = schema
        self._partition = lit("all") if partition is None else partition.cast("string")
        self._combine = combine
        self._data = Folder(spark, f"{path}/data")
        self._ledger = Folder(spark, f"{path}/ledger")
        self._entry = _EMPTY
        self._ledger_lock = threading.Lock()
        self._own_entries: deque[dict] = deque()
        self._own_folders: set[str] = set()

    def batches(self) -> list[str]:
        """Return the IDs of the last 100 committed batches, oldest first."""
        return list(self._latest()["batches"])

    def notes(self) -> dict:
        """Return the metadata committed so far, with the latest value for each key."""
        return dict(self._latest()["notes"])

    def partitions(self) -> list[str]:
        """Return the names of the current partitions."""
        return sorted(self._latest()["partitions"])

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partitions that ``rows`` belong to."""
        return [name for (name,) in rows.select(self._partition).distinct().collect()]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        manifest = self._latest()["partitions"]
        names = (
            manifest.keys() if partitions is None else manifest.keys() & set(partitions)
        )
        return self._read_folders(
            folder for name in names for folder, _ in manifest[name]
        )

    def append(
        self, batch_id: str, rows: DataFrame, notes: Mapping | None = None
    ) -> None:
        """Append ``rows`` with JSON-serializable ``notes``, unless ``batch_id`` is already in ``batches``."""
        if batch_id not in self.batches():
            self._commit(batch_id, rows, notes, self._latest()["partitions"])
        while self._merge_a_tier():
            pass

    def replace(self, batch_id: str, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, unless ``batch_id`` is already in ``batches``."""
        if batch_id not in self.batches():
            self._commit(batch_id, rows, None, {})

    def superseded_folders(self) -> list[str]:
        """List folders not referenced by the current version. They can be deleted while no reader or writer runs."""
        written = {
            folder
            for attempt_id in self._data.names()
            for folder in self._written_by(attempt_id).values()
        }
        return sorted(
            f"{self._data.path}/{unreferenced}"
            for unreferenced in written - _get_data_folders(self._latest())
        )

    def _commit(
        self,
        batch_id: str,
        rows: DataFrame,
        notes: Mapping | None,
        retained: Mapping[str, list],
    ) -> None:
        latest = self._latest()
        added = self._write(self._combine(rows))
        self._publish(
            batches=[*latest["batches"], batch_id][-REMEMBERED_BATCHES:],
            notes={**latest["notes"], **(notes or {})},
            partitions={
                **retained,
                **{
                    name: [*retained.get(name, []), [folder, 0]]
                    for name, folder in added.items()
                },
            },
        )

    def _merge_a_tier(self) -> bool:
        """Compact each partition's newest folders if they fill a tier. Return whether any were compacted."""
        manifest = self._latest()["partitions"]
        candidates = {
            name: folders[-FOLDERS_PER_MERGE:] for name, folders in manifest.items()
        }
        full_tiers = {
            name: group
            for name, group in candidates.items()
            if len(group) == FOLDERS_PER_MERGE and group[0][1] == group[-1][1]
        }
        if full_tiers:
            compacted = self._write(
                self._read_folders(
                    folder for group in full_tiers.values() for folder, _ in group
                )
            )
            updated_partitions = {
                name: manifest[name][:-FOLDERS_PER_MERGE] for name in full_tiers
            }
            for name, folder in compacted.items():
                updated_partitions[name].append([folder, full_tiers[name][0][1] + 1])
            self._publish(partitions=manifest | updated_partitions)
        return bool(full_tiers)

    def _read_folders(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self._data.path}/{folder}" for folder in folders]
        if not paths:
            return create_small_df(self._spark, [], self._schema)
        return self._combine(self._spark.read.schema(self._schema).parquet(*paths))

    def _write(self, rows: DataFrame) -> dict[str, str]:
        attempt_id = uuid.uuid4().hex
        rebalanced = rows.withColumn("part", self._partition).hint("rebalance", "part")
        rebalanced.write.partitionBy("part").parquet(f"{self._data.path}/{attempt_id}")
        written = self._written_by(attempt_id)
        self._own_folders |= {attempt_id, *written.values()}
        return written

    def _written_by(self, attempt_id: str) -> dict[str, str]:
        names = Folder(self._spark, f"{self._data.path}/{attempt_id}").names()
        return {
            name.removeprefix("part="): f"{attempt_id}/{name}"
            for name in names
            if name.startswith("part=")
        }

    def _publish(self, **changes) -> None:
        latest = self._latest()
        entry = latest | changes | {"version": latest["version"] + 1}
        self._ledger.publish_text(
            _log_entry_filename(entry["version"]), json.dumps(entry)
        )
        self._own_entries.append(entry)
        if len(self._own_entries) > READABLE_VERSIONS + 1:
            self._ledger.remove_entry(
                _log_entry_filename(self._own_entries.popleft()["version"])
            )
        referenced = set().union(*map(_get_data_folders, self._own_entries))
        unreferenced = (
            self._own_folders
            - referenced
            - {folder.partition("/")[0] for folder in referenced}
        )
        for folder in unreferenced:
            self._data.remove_entry(folder)
        self._own_folders -= unreferenced

    def _latest(self) -> dict:
        """Return the latest commit log entry, reloading it only if stale. A stream and its readers share the cache."""
        with self._ledger_lock:
            cached_version = self._entry["version"]
            if self._ledger.exists(
                _log_entry_filename(cached_version + 1)
            ) or not self._ledger.exists(_log_entry_filename(cached_version)):
                if names := [
                    name for name in self._ledger.names() if name.endswith(".json")
                ]:
                    self._entry = json.loads(self._ledger.read_text(names[-1]))
            return self._entry


def sum_combiner(*columns: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``combine`` function that sums ``columns``, grouped by all other columns, and drops all-zero totals."""

    def combine(rows: DataFrame) -> DataFrame:
        keys = [name for name in rows.columns if name not in columns]
        totals = rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in columns))
        return totals.filter(" OR ".join(f"{name} != 0" for name in columns))

    return combine


def _get_data_folders(entry: dict) -> set[str]:
    return {folder for folders in entry["partitions"].values() for folder, _ in folders}


def _log_entry_filename(version: int) -> str:
    return f"{version:010d}.json"
