"""Text snapshots: a `no_MILLIS` directory per window, with a `(count,label)` line per sentiment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.aggregates import build_struct
from moodline.functions.labels import LABELS, has_sentiment
from moodline.functions.parsing import decode
from moodline.sources.text_files import read_whole_files
from moodline.storage.files import write_named_files

_SNAPSHOT_FOLDER_PATTERN = r"(?:\A|/)no_[^/]*/"
_SITE_FILE_PATTERN = r"\A[^/]+/sentiment/no_[0-9]{13}/part-[0-9]+\z"
_LINE_PATTERN = rf"\A\([0-9]{{1,10}},(?:{'|'.join(LABELS)})\)\z"


def format_snapshot() -> Column:
    """Format `n_negative` and `n_positive` as lines in descending count order, omitting zeros."""
    entries = F.array(
        *(build_struct(order=-F.col(f"n_{label}"), label=label) for label in LABELS)
    )
    lines = F.transform(
        F.filter(F.sort_array(entries), lambda entry: entry["order"] < 0),
        lambda entry: F.format_string("(%d,%s)\n", -entry["order"], entry["label"]),
    )
    return F.array_join(lines, "")


def write_snapshots(windows_df: DataFrame, output_dir: str) -> None:
    """Write or overwrite a snapshot for each row of `window_end`, `n_negative` and `n_positive`."""
    path = F.format_string("no_%d/part-00000", F.unix_millis("window_end"))
    files_df = windows_df.select(path.alias("path"), format_snapshot().alias("content"))
    n_cores = windows_df.sparkSession.sparkContext.defaultParallelism
    write_named_files(
        files_df.filter("content != ''").repartition(n_cores, "path"), output_dir
    )


def read_snapshot_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read all snapshots under a directory as relative `file_path`, `line_no` and `raw_line`."""
    lines = F.split(F.rtrim(decode(F.col("file_bytes")), F.lit("\n")), "\n")
    return (
        read_whole_files(spark, directory)
        .filter(F.col("file_path").rlike(_SNAPSHOT_FOLDER_PATTERN))
        .select("file_path", F.posexplode(lines).alias("index", "raw_line"))
        .select("file_path", (F.col("index") + 1).alias("line_no"), "raw_line")
    )


def read_snapshots(spark: SparkSession, directory: str) -> DataFrame:
    """Read `write_snapshots` output, one row per line; `place` is the line number in its file."""
    return read_snapshot_lines(spark, directory).select(
        *_parse_line_fields(),
        F.col("line_no").alias("place"),
        F.col("raw_line").alias("snapshot_line"),
    )


def parse_site_snapshots(lines_df: DataFrame) -> DataFrame:
    """One row per snapshot, from the lines of files `SITE/sentiment/no_MILLIS/part-N`.

    Where a folder names a label twice, the greater count holds.
    """
    site = F.substring_index("file_path", "/", 1).alias("site")
    counts = (
        F.max(F.when(has_sentiment(label), F.col("n_messages")).otherwise(0)).alias(
            f"n_{label}"
        )
        for label in reversed(LABELS)
    )
    valid_df = lines_df.filter(_rejection_reason().isNull()).select(
        site, *_parse_line_fields()
    )
    return valid_df.groupBy("site", "saved_at").agg(*counts)


def filter_invalid_site_lines(lines_df: DataFrame) -> DataFrame:
    """Return the rows rejected by `parse_site_snapshots`, with the rejection reason."""
    checked_df = lines_df.select(
        "file_path", "raw_line", _rejection_reason().alias("reason")
    )
    return checked_df.filter("reason IS NOT NULL")


def _parse_line_fields() -> list[Column]:
    def extract(col_name: str, prefix: str, suffix: str) -> Column:
        return F.substring_index(F.substring_index(col_name, prefix, -1), suffix, 1)

    return [
        F.timestamp_millis(extract("file_path", "no_", "/").try_cast("bigint")).alias(
            "saved_at"
        ),
        extract("raw_line", ",", ")").alias("sentiment"),
        extract("raw_line", "(", ",").try_cast("bigint").alias("n_messages"),
    ]


def _rejection_reason() -> Column:
    bad_path = ~F.col("file_path").rlike(_SITE_FILE_PATTERN)
    bad_line = ~F.col("raw_line").rlike(_LINE_PATTERN)
    return F.when(bad_path, "bad_path").when(bad_line, "bad_line")
