"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

Writing a table there cuts its lineage, lets several steps read it, and outlives any executor.
"""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from moodline.functions.aggregates import build_struct
from moodline.storage.files import Location, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_folder()


@cache
def _get_local_folder() -> str:
    return tempfile.mkdtemp(prefix="moodline-")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted when the application or enclosing `scratch_scope` exits."""
    folder = ManagedFolder(Location(spark, get_shared_folder(spark)), "moodline")
    folder.remove_at_exit()
    if (scope_folders := _scope.get()) is not None:
        scope_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so they do not accumulate.

    Can also decorate jobs that write all of their results outside the scratch folders.
    """
    scope_folders: list[ManagedFolder] = []
    token = _scope.set(scope_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scope_folders:
            folder.remove()


class IterationScratch:
    """Scratch space for loops in which each iteration reads only the previous one's output."""

    def __init__(self) -> None:
        self._previous: list[ManagedFolder] = []

    @contextmanager
    def next(self) -> Iterator[None]:
        """Run one iteration, then delete the previous iteration's scratch folders."""
        scope_folders: list[ManagedFolder] = []
        token = _scope.set(scope_folders)
        try:
            yield
        finally:
            _scope.reset(token)
            if (outer_scope := _scope.get()) is not None:
                outer_scope.extend(scope_folders)
        for folder in self._previous:
            folder.remove()
        self._previous = scope_folders


def materialize(frame: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch folder as Parquet and return a DataFrame that reads it."""
    spark = frame.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_with_totals(
    frame: DataFrame, **totals: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and compute global aggregates in the same pass.

    The aggregates are returned as Python values: arrays become lists and structs become dicts.
    """
    observation = Observation()
    materialized_df = materialize(
        frame.observe(observation, F.to_json(build_struct(**totals)).alias("totals"))
    )
    return materialized_df, json.loads(observation.get["totals"])


def materialize_split(
    frame: DataFrame, condition: Column, **totals: Column
) -> tuple[DataFrame, DataFrame, dict]:
    """Like `materialize_with_totals`, but return matching and non-matching rows separately.

    The output is partitioned by `condition`, so reading one side does not scan the other.
    """
    spark = frame.sparkSession
    observation = Observation()
    path = f"{create_scratch_folder(spark)}/rows"
    observed_df = frame.observe(
        observation, F.to_json(build_struct(**totals)).alias("totals")
    )
    flagged_df = observed_df.withColumn("is_met", condition.eqNullSafe(True))
    flagged_df.write.parquet(path, partitionBy="is_met")
    materialized_df = spark.read.schema(flagged_df.schema).parquet(path)
    matched_df, unmatched_df = (
        materialized_df.filter(predicate).drop("is_met")
        for predicate in ("is_met", "NOT is_met")
    )
    return matched_df, unmatched_df, json.loads(observation.get["totals"])


@contextmanager
def cached(frame: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Persist a DataFrame for a block that runs multiple actions on it. Lineage is preserved.

    If `keys` are given, a materialized DataFrame is first repartitioned by them, so grouping by
    those keys needs no further shuffle.
    """
    if keys:
        n_cores = frame.sparkSession.sparkContext.defaultParallelism
        frame = frame.repartition(max(n_cores, len(frame.inputFiles())), *keys)
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
