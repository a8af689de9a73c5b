"""Upsert and append-only tables for micro-batch output. Both are idempotent on batch replay.

Both can be partitioned by hour or day, so the cost of a batch depends on the partitions it touches
rather than on the size of the table.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Container, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodline.functions.clock import DAY, HOUR, period_index
from moodline.session import empty_frame
from moodline.storage.files import Location, ManagedFolder
from moodline.storage.scratch import materialize_with_totals
from moodline.storage.versions import Versions

Combine = Callable[[DataFrame], DataFrame]

# At one version per ten-second batch, a reader has an hour before its files may be deleted.
RETAINED_VERSIONS = 360

_SLOT_SECONDS = 10


@dataclass(frozen=True)
class TimePartitioning:
    """Partitioning scheme based on one of a table's timestamp columns."""

    name: str
    time: str | None = None
    seconds: int | None = None

    def column(self) -> Column:
        """Return an expression for each row's partition value (its period index)."""
        return period_index(self.time, self.seconds) if self.time else F.lit(0)

    def stage(self, df: DataFrame) -> tuple[DataFrame, set[int]]:
        """Materialize a batch and collect its partition values, a set bounded by its time range."""
        staged_df, totals = materialize_with_totals(
            df, periods=F.collect_set(self.column())
        )
        return staged_df, set(totals["periods"])

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance to split large partitions and merge small ones."""
        partitioned_df = df.withColumn(self.name, self.column())
        return (
            partitioned_df.hint("rebalance", self.name) if self.time else partitioned_df
        )


UNPARTITIONED = TimePartitioning("period")


def partition_by_hour(time_col: str) -> TimePartitioning:
    """Partition by `time_col`, in hours since the epoch."""
    return TimePartitioning("epoch_hour", time_col, HOUR)


def partition_by_day(time_col: str) -> TimePartitioning:
    """Partition by `time_col`, in days since the epoch."""
    return TimePartitioning("epoch_day", time_col, DAY)


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])


class UpsertTable:
    """A copy-on-write table: each version rewrites some partitions and references the rest.

    A new table starts with an empty version, so it can be read before its first batch. Data written
    by this instance is deleted once none of the latest `n_retained` versions references it.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        periods: TimePartitioning = UNPARTITIONED,
        n_retained: int = RETAINED_VERSIONS,
    ):
        self.periods = periods
        self._schema = StructType.fromDDL(schema)
        self._versions = Versions(spark, location)
        self._n_retained = n_retained
        if self._versions.current is None:
            with self._versions.publish(batch_id=None) as draft:
                draft.declare(self._schema, [])

    def read(self, partitions: Container[int] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the given `partitions`."""
        paths = [
            path
            for path in self._parts()
            if partitions is None or _parse_partition_value(path) in partitions
        ]
        return self._versions.current.read(parts=paths)

    def replace(
        self, df: DataFrame, emptied: Container[int] = (), batch_id: str | None = None
    ) -> None:
        """Overwrite the partitions for which `df` has rows.

        Partitions in `emptied` are cleared even if `df` has no rows for them.
        """
        partition_paths = {_parse_partition_value(path): path for path in self._parts()}
        partition_paths = {
            period: path
            for period, path in partition_paths.items()
            if period not in emptied
        }
        with self._versions.publish(batch_id=batch_id) as draft:
            partitioned_df = self.periods.arrange(df.select(*self._schema.names))
            partitioned_df.write.parquet(
                f"{draft.folder.path}/rows", partitionBy=self.periods.name
            )
            for folder in draft.folder.find(f"rows/{self.periods.name}=*"):
                partition_paths[_parse_partition_value(folder)] = (
                    f"{draft.folder.name}/{folder}"
                )
            draft.declare(self._schema, list(partition_paths.values()))
        self._versions.remove_superseded(self._n_retained)

    def merge(
        self, updates_df: DataFrame, combine: Combine, batch_id: str | None = None
    ) -> None:
        """Upsert a batch by applying `combine` to its rows and those of the affected partitions.

        A stream replays only its last batch, so only the latest `batch_id` is detected and skipped.
        The id can be omitted if `combine` is idempotent.
        """
        if batch_id is not None and self.holds(batch_id):
            return
        if self._parts():
            updates_df, affected_partitions = self.periods.stage(updates_df)
            updates_df = updates_df.unionByName(self.read(affected_partitions))
        self.replace(combine(updates_df), batch_id=batch_id)

    def holds(self, batch_id: str) -> bool:
        """Return whether the current version was written by this batch."""
        return batch_id == self._versions.current.notes["batch_id"]

    def last_replaced(self) -> set[int]:
        """Return the partitions written by the current version."""
        current = self._versions.current
        return {
            _parse_partition_value(path)
            for path in self._parts()
            if path.startswith(current.folder.name)
        }

    def _parts(self) -> list[str]:
        return self._versions.current.parts()


class AppendTable:
    """An append-only Parquet table that can be read as a stream.

    Each batch is written to a staging folder and committed with one rename per partition. The
    target name, `batch=FIRST_LAST_ID`, records its first and last ten-second slots and batch id.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        periods: TimePartitioning = UNPARTITIONED,
    ):
        self._spark = spark
        self._location = Location(spark, location)
        self._location.make_folder()
        self._schema = StructType.fromDDL(schema)
        self._periods = periods

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append a batch. On replay, folders that are already committed are skipped."""
        staging_folder = ManagedFolder(self._location, "_pending")
        observation = Observation()
        try:
            partitioned_df = self._periods.arrange(df.select(*self._schema.names))
            observed_df = partitioned_df.observe(
                observation, F.to_json(self._slots()).alias("slots")
            )
            observed_df.write.parquet(
                f"{staging_folder.path}/rows", partitionBy=self._periods.name
            )
            for partition, slots in self._by_period(
                json.loads(observation.get["slots"])
            ):
                target = (
                    self._location
                    / f"{partition}/batch={slots[0]}_{slots[-1]}_{batch_id}"
                )
                if not target.exists():
                    (staging_folder / f"rows/{partition}").rename(target)
        finally:
            staging_folder.remove()

    def append_new(self, df: DataFrame, batch_id: str, keys: Sequence[str]) -> None:
        """Append only the rows whose keys are not already in the table.

        Rows with equal keys must have the same timestamp. Only folders that cover one of the
        batch's time slots are scanned, so duplicates are found at the same cost however late
        they arrive.
        """
        if not self.is_empty():
            df, totals = materialize_with_totals(df, slots=self._slots())
            # Semi-join first so that, for a small batch, Spark only has to scan the table.
            duplicates_df = self._scan(*self._covering(totals["slots"])).join(
                df, list(keys), "semi"
            )
            df = df.join(duplicates_df, list(keys), "anti")
        self.append(df, batch_id)

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return not self._location.find("[^_]*")

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        return self._scan(self._location.path)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the table as a stream in the given session."""
        reader = spark.readStream.schema(self._schema)
        return reader.parquet(self._location.path, recursiveFileLookup=True)

    def _slots(self) -> Column:
        """Return an aggregate of the distinct ten-second slots, a set bounded by the time range."""
        time_col = self._periods.time
        return F.collect_set(
            period_index(time_col, _SLOT_SECONDS) if time_col else F.lit(0)
        )

    def _by_period(self, slots: list[int]) -> Iterator[tuple[str, list[int]]]:
        period_seconds = self._periods.seconds or _SLOT_SECONDS
        for period, period_slots in groupby(
            sorted(slots), lambda slot: slot * _SLOT_SECONDS // period_seconds
        ):
            yield f"{self._periods.name}={period}", list(period_slots)

    def _covering(self, target_slots: list[int]) -> Iterator[str]:
        for partition, slots in self._by_period(target_slots):
            for folder in self._location.find(f"{partition}/batch=*"):
                first_slot, last_slot = map(
                    int, folder.partition("batch=")[2].split("_")[:2]
                )
                if bisect_left(slots, first_slot) < bisect_right(slots, last_slot):
                    yield f"{self._location.path}/{folder}"

    def _scan(self, *paths: str) -> DataFrame:
        if not paths:
            return empty_frame(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )
