"""Text file readers: whole-file reads for small files, and splittable reads for files of any size.

Returned paths are relative to the input directory. Spark treats names starting with a dot or an
underscore as hidden; use `read_by_name` to read those files.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodline.session import temporary_settings
from moodline.sources.datasets import max_bytes_per_batch
from moodline.storage.files import Location, decode_file_name
from moodline.storage.scratch import materialize

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one row of `file_path`, `file_size` and `file_bytes`.

    Files excluded by a filter on `file_path` or `file_size` are never opened.
    """
    return _scan(spark, path, "binaryFile", F.col("content").alias("file_bytes"))


def read_by_name(
    spark: SparkSession, directory: str, names: Sequence[str]
) -> DataFrame:
    """Read the named files as `file_path` and `file_bytes`, including files that Spark skips."""
    fs_factory, root = Location(spark, directory).for_tasks()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = fs_factory()
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            with file_system.open_input_file(f"{root}/{name}") as file:
                yield pa.record_batch(
                    {"file_path": [name], "file_bytes": [file.read()]}
                )

    names_df = spark.createDataFrame(pa.table({"name": pa.array(names, pa.string())}))
    repartitioned_df = names_df.repartition(
        spark.sparkContext.defaultParallelism, "name"
    )
    return repartitioned_df.mapInArrow(
        read_partition, "file_path string, file_bytes binary"
    )


def stream_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Stream lines from a directory of text files as `line_id`, `written_at` and binary `value`.

    `line_id` hashes the file path and line position, so duplicate lines get distinct IDs. Large
    files are split across tasks. Streams have no built-in row numbering, so tasks number the lines.
    """

    def add_line_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = defaultdict(count)
        for batch in batches:
            line_indexes = [
                next(counters[split]) for split in batch["split"].to_pylist()
            ]
            yield batch.append_column("place", pa.array(line_indexes, pa.int64()))

    reader = spark.readStream.option("maxBytesPerTrigger", max_bytes_per_batch(spark))
    lines_df = reader.text(directory, lineSep="\n").select(
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("value").cast("binary"),
    )
    indexed_df = lines_df.mapInArrow(
        add_line_index, f"{lines_df.schema.toDDL()}, place bigint"
    )
    return indexed_df.select(
        F.xxhash64("split", "place").alias("line_id"), "written_at", "value"
    )


def read_segments(
    spark: SparkSession,
    path: str,
    separator: str = "\n",
    file_filter: Column | bool = True,
    containing: str = "",
) -> DataFrame:
    """Read a file or directory as delimited segments. Large files are split across tasks.

    Args:
        file_filter: A predicate on `file_path` and `file_size` that selects the files to read.
        containing: Segments without this substring are dropped before numbering.

    Returns:
        `file_path`, `piece_no` (1-based per file), the binary `value`, and `is_cut_off`, which
        flags a final segment with no trailing separator.
    """
    columns = (
        F.col("_metadata.file_block_start").alias("split_start"),
        (F.octet_length("value") + len(separator)).alias("n_bytes"),
        F.col("value").cast("binary"),
    )
    raw_df = _scan(spark, path, "text", *columns, lineSep=separator).filter(
        F.lit(file_filter)
    )
    is_match = F.contains("value", F.lit(containing.encode()))
    segments_df = materialize(
        raw_df.withColumns(
            {"position": F.monotonically_increasing_id(), "is_counted": is_match}
        )
    )
    split_keys = ["file_path", "split_start"]
    split_row_number = F.row_number().over(
        Window.partitionBy(*split_keys).orderBy("position")
    )
    return (
        segments_df.filter("is_counted")
        .join(_compute_split_offsets(segments_df), split_keys)
        .select(
            "file_path",
            (F.col("n_before") + split_row_number).alias("piece_no"),
            "value",
            F.col("position").eqNullSafe(F.col("cut_position")).alias("is_cut_off"),
        )
    )


def _compute_split_offsets(segments_df: DataFrame) -> DataFrame:
    """Compute each split's segment offset and the position of any unterminated segment."""
    cumulative_window = Window.partitionBy("file_path").orderBy("split_start")
    # Segment sizes include a separator, so their sum exceeds the file size only if one is missing.
    exceeds_file_size = F.sum("n_bytes").over(cumulative_window) > F.col("file_size")
    return (
        segments_df.groupBy("file_path", "split_start", "file_size")
        .agg(
            F.count_if("is_counted").alias("n_pieces"),
            F.sum("n_bytes").alias("n_bytes"),
            F.max("position").alias("last_position"),
        )
        .select(
            "file_path",
            "split_start",
            (F.sum("n_pieces").over(cumulative_window) - F.col("n_pieces")).alias(
                "n_before"
            ),
            F.when(exceeds_file_size, F.col("last_position")).alias("cut_position"),
        )
    )


def _scan(
    spark: SparkSession, path: str, file_format: str, *columns: Column, **options: str
) -> DataFrame:
    root = Location(spark, path).path
    # Limit listing parallelism; by default Spark launches one task per subdirectory.
    with temporary_settings(
        spark, {_LISTING_PARALLELISM_SETTING: spark.sparkContext.defaultParallelism}
    ):
        df = spark.read.load(root, file_format, recursiveFileLookup=True, **options)
    subpath = F.substr(decode_file_name("_metadata.file_path"), F.lit(len(root) + 2))
    rel_path = F.coalesce(
        F.nullif(subpath, F.lit("")), decode_file_name("_metadata.file_name")
    )
    return df.select(rel_path.alias("file_path"), "_metadata.file_size", *columns)
