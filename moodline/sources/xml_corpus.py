"""Read and write the XML corpus: Latin-1 files of records, often without a root element.

Files are split into records before parsing, so a malformed record does not affect the others. The
readers return `file_path`, `record_no` and the columns of `xml_records.parse_records`.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.aggregates import complex_literal
from moodline.functions.labels import LABELS
from moodline.sources.text_files import read_by_name, read_segments, read_whole_files
from moodline.sources.xml_records import RECORD_END, RECORD_START, parse_records
from moodline.storage.files import (
    Location,
    decode_file_name,
    encode_file_name,
    write_named_files,
)
from moodline.storage.versions import Versions

ENCODING = "ISO-8859-1"
ARCHIVE_FOLDER = "data/"

# Files above this size are split across tasks instead of being read whole.
MAX_WHOLE_FILE_BYTES = 32 << 20

_RECORD_PATTERN = f"{RECORD_START}(?:[^<]++|(?!{RECORD_END})<)*+(?:{RECORD_END})?"


def is_corpus_file(directory: str = "") -> Column:
    """Check whether `file_path` is a training file: an `.xml` file directly in `directory`."""
    return F.col("file_path").rlike(rf"\A\Q{directory}\E[^/]*\.xml\z")


def read_folder(
    spark: SparkSession,
    directory: str,
    labels: Sequence[str] = LABELS,
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read records from a directory's top-level `.xml` files, or from `write_corpus` output."""
    if current_version := Versions(spark, directory).current:
        root = current_version.folder.path
        file_filter = F.lit(True)
        unreadable_files = []
    else:
        root = directory
        file_filter = _is_spark_readable_corpus_file()
        unreadable_files = _list_spark_unreadable_files(spark, directory)
    is_large = F.col("file_size") > max_whole_file_bytes
    files_df = read_whole_files(spark, root)
    # Each scan checks every file, so apply the cheap size filters before the path filters.
    small_files_df = _coalesce_by_size(
        files_df.filter(~is_large), Location(spark, root).n_tasks()
    )
    raw_df = _split_whole_files(small_files_df.filter(file_filter))
    if not files_df.filter(is_large & file_filter).isEmpty():
        raw_df = raw_df.unionByName(
            _read_large_file_records(spark, root, file_filter & is_large)
        )
    if unreadable_files:
        raw_df = raw_df.unionByName(
            _split_whole_files(read_by_name(spark, root, unreadable_files))
        )
    return parse_records(raw_df, labels)


def _coalesce_by_size(files_df: DataFrame, n_partitions: int) -> DataFrame:
    """Coalesce files, without a shuffle, to at most about 1/`n_partitions` of the bytes per task.

    Spark sorts files by size, so a plain coalesce would put all the largest in one task. To avoid
    skew, only files within a factor of four in size are merged. No file is opened to get its size.
    """
    size_bucket = F.floor(F.log2(F.greatest("file_size", F.lit(1024))) / 2)
    grouped_sizes = (
        files_df.select("file_size").coalesce(n_partitions).groupBy(size_bucket)
    )
    buckets = grouped_sizes.agg(
        F.count("*") * F.max("file_size"), F.sum("file_size")
    ).collect()
    bytes_per_task = sum(n_bytes for *_, n_bytes in buckets) / n_partitions
    result_df = files_df.filter(F.lit(False))
    for bucket_id, max_bucket_bytes, _ in sorted(buckets, reverse=True):
        n_tasks = (
            math.ceil(max_bucket_bytes / bytes_per_task) if max_bucket_bytes else 1
        )
        result_df = result_df.union(
            files_df.filter(size_bucket == bucket_id).coalesce(n_tasks)
        )
    return result_df


def list_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Return the `file_path` of each non-empty, top-level `.xml` file in a directory."""
    unreadable_paths = F.explode(
        complex_literal(_list_spark_unreadable_files(spark, directory), "array<string>")
    )
    readable_df = read_whole_files(spark, directory).filter(
        _is_spark_readable_corpus_file()
    )
    return readable_df.select("file_path").union(
        spark.range(1).select(unreadable_paths)
    )


def _list_spark_unreadable_files(spark: SparkSession, directory: str) -> list[str]:
    """List the corpus files that Spark's readers treat as hidden or cannot open."""
    return Location(spark, directory).names("{,[._]*,*:*}.xml")


def _is_spark_readable_corpus_file() -> Column:
    return is_corpus_file() & ~F.col("file_path").rlike(r"\A[._]|:")


def read_archive(files_df: DataFrame, n_partitions: int) -> DataFrame:
    """Read records from a training directory archived as `file_path` and `file_bytes` rows.

    Unlike a large file, a row is not splittable, so records are repartitioned before parsing.
    """
    raw_df = _split_whole_files(files_df.filter(is_corpus_file(ARCHIVE_FOLDER)))
    return parse_records(raw_df.repartition(n_partitions, "file_path", "record_no"))


def _split_whole_files(files_df: DataFrame) -> DataFrame:
    records = F.regexp_extract_all(
        F.decode("file_bytes", ENCODING), F.lit(_RECORD_PATTERN), 0
    )
    exploded_df = files_df.select(
        "file_path", F.posexplode(records).alias("index", "raw_record")
    )
    return exploded_df.select(
        "file_path", (F.col("index") + 1).alias("record_no"), "raw_record"
    )


def _read_large_file_records(
    spark: SparkSession, root: str, file_filter: Column
) -> DataFrame:
    record_text = F.regexp_extract(
        F.decode("value", ENCODING), f"(?s){RECORD_START}.*+", 0
    )
    closing_tag = F.when(F.col("is_cut_off"), "").otherwise(RECORD_END)
    return read_segments(
        spark, root, RECORD_END, file_filter, containing=RECORD_START
    ).select(
        "file_path",
        F.col("piece_no").cast("int").alias("record_no"),
        F.concat(record_text, closing_tag).alias("raw_record"),
    )


def unpack_archive(files_df: DataFrame, output_dir: str) -> None:
    """Extract the corpus files from an archived training directory."""
    name = F.substr("file_path", F.lit(len(ARCHIVE_FOLDER) + 1))
    corpus_df = files_df.filter(is_corpus_file(ARCHIVE_FOLDER)).withColumnRenamed(
        "file_bytes", "content"
    )
    write_named_files(corpus_df.withColumn("path", name), output_dir)


def archived_path(file_name: Column | str) -> Column:
    """Return the archive path of a file extracted by `unpack_archive`."""
    return F.concat(F.lit(ARCHIVE_FOLDER), file_name)


def write_corpus(lines_df: DataFrame, location: str) -> None:
    """Publish one `FILE_NAME.xml` output per `file_name`, with records ordered by `line_id`.

    Each output is a directory of part files ordered by name, so large files can be written in
    parallel. `lines_df` must also have a `content` column with each line's text, possibly empty.
    """
    sort_keys = ["file_name", "line_id"]
    part_suffix = F.concat(
        F.lit("/part-"), F.lpad(F.spark_partition_id(), 9, "0"), F.lit(".xml")
    )
    path = F.concat(encode_file_name(F.concat("file_name", F.lit(".xml"))), part_suffix)
    sorted_df = (
        lines_df.select(*sort_keys, "content")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with Versions(lines_df.sparkSession, location).publish() as staged_version:
        write_named_files(
            sorted_df.withColumn("path", path), staged_version.folder.path
        )


def write_plain_files(lines_df: DataFrame, output_dir: str) -> None:
    """Write `write_corpus` input as a single `FILE_NAME.xml` file per name, for external tools.

    Each file is streamed by a single task. Other files in the directory are left untouched.
    """
    # Readers skip zero-byte files, so append a blank line to every file.
    footers_df = lines_df.select("file_name", F.lit("\n").alias("content")).distinct()
    chunks_df = lines_df.select("file_name", "line_id", "content").unionByName(
        footers_df, True
    )
    sorted_df = chunks_df.repartition("file_name").sortWithinPartitions(
        "file_name", F.asc_nulls_last("line_id")
    )
    write_named_files(
        sorted_df.withColumn("path", F.concat("file_name", F.lit(".xml"))), output_dir
    )


def output_name(file_path: Column | str) -> Column:
    """Return the name of the `write_corpus` output that a part file belongs to."""
    return decode_file_name(F.substring_index(file_path, "/", 1))
