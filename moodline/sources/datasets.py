"""Schemas and batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from moodline.storage.files import Location
from moodline.storage.scratch import create_scratch_folder

SCHEMAS = {
    "corpus_lines": "line_id bigint, file_name string, raw_line string",
    "corpus_files": "file_path string, file_bytes binary",
    "corpus_docs": (
        "row_id bigint, doc_id bigint, body string, topics array<string>, added_at timestamp"
    ),
    "raw_statuses": "line_id bigint, received_at timestamp, raw_line string",
    "stream_records": (
        "sequence_no bigint, shard_id string, partition_key string, arrived_at timestamp, "
        "payload binary"
    ),
    "messages": (
        "message_id bigint, feed string, body string, posted_at timestamp, arrived_at timestamp"
    ),
    "snapshot_lines": "file_path string, raw_line string",
}

_UNIQUE_KEYS = ("line_id", "row_id", "message_id")
_SMALL_BYTES_PER_CORE = 16 << 20
_BATCH_BYTES_PER_CORE = 512 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_input(
    spark: SparkSession, name: str, path: str, spread: bool = True
) -> DataFrame:
    """Read Parquet files using the named table's schema.

    Pass `spread=False` to skip repartitioning when the per-row work does not justify a shuffle.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return _repartition_if_small(df, path) if spread else df


def stream_input(
    spark: SparkSession, name: str, directory: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the named table's schema.

    Micro-batches are limited to `files_per_batch` files if given, or else sized for the cluster.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(directory)
    return reader.option("maxBytesPerTrigger", max_bytes_per_batch(spark)).parquet(
        directory
    )


def max_bytes_per_batch(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch, scaled by the default parallelism."""
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def load(
    spark: SparkSession, data_dir: str, name: str, spread: bool = True
) -> DataFrame:
    """Load a table from a data directory."""
    return read_input(spark, name, table_path(data_dir, name), spread)


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table from a data directory without copying it."""
    # Use a glob pattern so that the path can be either a single file or a directory.
    stream_df = stream_input(spark, name, table_path(data_dir, f"{{{name}}}"))
    return _repartition_if_small(stream_df, table_path(data_dir, name))


def replay_in_batches(
    spark: SparkSession, data_dir: str, name: str, n_batches: int
) -> DataFrame:
    """Replay a table as a stream of micro-batches, with no ordering guarantee."""
    staging_dir = f"{create_scratch_folder(spark)}/{name}"
    files_per_batch = Location(spark, table_path(data_dir, name)).n_tasks()
    df = load(spark, data_dir, name, spread=False)
    df.repartition(files_per_batch * n_batches).write.parquet(staging_dir)
    return stream_input(spark, name, staging_dir, files_per_batch)


def _repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a small input across all cores. Large inputs already have enough splits."""
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    if Location(spark, path).n_bytes() > n_cores * _SMALL_BYTES_PER_CORE:
        return df
    return df.repartition(n_cores, *(key for key in _UNIQUE_KEYS if key in df.columns))
