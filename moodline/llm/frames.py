"""Shared DataFrame helpers for the operators: scratch tables, column utilities and tiled joins."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import moodline
from moodline.functions.aggregates import total
from moodline.operators.lookup import get_broadcast_limit
from moodline.storage.files import Location, ManagedFolder
from moodline.storage.scratch import materialize_with_totals, get_shared_folder

CompareFn = Callable[[pa.Table, pa.Table], pa.Table]

TILE_COLUMNS = ("tile_row", "tile_column")
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20

_BYTES_PER_ROW = 48
_BYTES_PER_VALUE = 8

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_python_tasks(spark: SparkSession) -> None:
    """Ship this library to the executors and cap the Arrow batch size for Python workers.

    Spark's default batch of 10,000 rows can hold tens of megabytes of text. Several copies of each
    buffer are held off-heap, where they cannot spill to disk. A limit already set on the session
    is preserved. The limit does not affect results.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Zip and ship this library to the executors, unless it was loaded from a `--py-files` zip."""
    package = Path(moodline.__file__).parent
    if spark.sparkContext in _shipped_contexts or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder = ManagedFolder(Location(spark, get_shared_folder(spark)), "moodline")
    folder.remove_at_exit()
    zip_file = folder / f"{folder.name}.zip"
    zip_file.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_file.path)
    _shipped_contexts.add(spark.sparkContext)


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"


def with_struct_fields(
    df: DataFrame, struct: Column, names: Iterable[str]
) -> DataFrame:
    """Evaluate `struct` once and add the named fields as columns, replacing any existing ones."""
    temp_col = temp_column_name()
    fields = {name: F.col(temp_col)[name] for name in names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def sanitize_text(text: Column | str) -> Column:
    """Normalize text for all operators: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic, uniformly distributed number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def max_broadcast_rows(df: DataFrame) -> int:
    """Estimate how many rows of a numeric-only DataFrame fit within the broadcast limit."""
    row_bytes = _BYTES_PER_ROW + _BYTES_PER_VALUE * len(df.columns)
    return get_broadcast_limit(df.sparkSession) // row_bytes


@dataclass(frozen=True)
class ScratchTable:
    """A table materialized in the shared scratch folder, with its row count."""

    rows: DataFrame
    n_rows: int

    def for_join(self) -> DataFrame:
        """Return the rows, with a broadcast hint if within the limit. All columns must be numeric.

        Larger tables use a shuffle join. Because this side is a plain scan rather than an
        aggregation, adaptive query execution (AQE) can split hot keys on the other side.
        """
        return (
            F.broadcast(self.rows)
            if self.n_rows <= max_broadcast_rows(self.rows)
            else self.rows
        )


def store(df: DataFrame) -> ScratchTable:
    """Materialize a DataFrame and count its rows in the same pass."""
    materialized, totals = materialize_with_totals(df, n_rows=F.count("*"))
    return ScratchTable(materialized, totals["n_rows"])


@dataclass(frozen=True)
class Tiling:
    """Partitions an equi-join into tiles that each fit in one task (fragment-and-replicate join).

    On each side, the rows of a join key are hash-partitioned into blocks. A tile, identified by the
    key and `TILE_COLUMNS`, holds one block from each side, so every pair of matching rows appears
    in exactly one tile.
    """

    key: str
    grid: ScratchTable

    @classmethod
    def plan(
        cls,
        left: DataFrame,
        right: DataFrame,
        key: str,
        weight: Column,
        max_weight: int,
    ) -> "Tiling":
        """Choose block counts per key so each block's total `weight` is about `max_weight` or less."""
        weights = left.select(
            key, weight.alias("weight"), F.lit(True).alias("is_left")
        ).union(right.select(key, weight, F.lit(False)))
        grid = weights.groupBy(key).agg(
            F.ceil(total("weight", F.col("is_left")) / max_weight).alias("n_tile_row"),
            F.ceil(total("weight", ~F.col("is_left")) / max_weight).alias(
                "n_tile_column"
            ),
        )
        return cls(key, store(grid.filter("n_tile_row > 0 AND n_tile_column > 0")))

    def left(self, df: DataFrame, id_col: str) -> DataFrame:
        """Hash each left row to a block by `id_col` and replicate it to that block's tiles."""
        return self._deal(df, id_col, *TILE_COLUMNS)

    def right(self, df: DataFrame, id_col: str) -> DataFrame:
        """Hash each right row to a block by `id_col` and replicate it to that block's tiles."""
        return self._deal(df, id_col, *reversed(TILE_COLUMNS))

    def apply(
        self, left: DataFrame, right: DataFrame, compare: CompareFn, schema: str
    ) -> DataFrame:
        """Cogroup by tile and apply `compare` to each pair of blocks. Self-joins are supported."""
        sides = (
            side.select(*(F.col(c).alias(c) for c in side.columns))
            for side in (left, right)
        )
        left_blocks, right_blocks = (
            side.groupBy(self.key, *TILE_COLUMNS) for side in sides
        )
        return left_blocks.cogroup(right_blocks).applyInArrow(
            lambda a, b: compare(a, b), schema
        )

    def _deal(
        self, df: DataFrame, id_col: str, block_col: str, replica_col: str
    ) -> DataFrame:
        return df.join(self.grid.for_join(), self.key).select(
            *df.columns,
            F.pmod(F.xxhash64(id_col), F.col(f"n_{block_col}")).alias(block_col),
            F.explode(F.sequence(F.lit(0), F.col(f"n_{replica_col}") - 1)).alias(
                replica_col
            ),
        )
