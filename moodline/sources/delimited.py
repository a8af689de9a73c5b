"""The delimited corpus format: one document per line, as `id%%%sentiment%%%text`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.labels import LABELS
from moodline.functions.parsing import ASCII_WHITE_SPACE, decode, evaluate_once
from moodline.sources.text_files import read_segments

SEPARATOR = "%%%"


def read_delimited_files(
    spark: SparkSession, path: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read a file or directory as `line_id` (1-based per file), `file_name` and `raw_line`."""
    return read_segments(spark, path).select(
        F.col("piece_no").alias("line_id"),
        F.col("file_path").alias("file_name"),
        decode(F.col("value"), encoding).alias("raw_line"),
    )


def clean_body(text: Column) -> Column:
    """Remove double quotes, collapse ASCII whitespace to single spaces, and trim."""
    return F.trim(
        F.regexp_replace(F.replace(text, F.lit('"')), f"[{ASCII_WHITE_SPACE}]+", " ")
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse `raw_line` and add `outcome`, `doc_id`, `label` and `body` columns.

    The outcome is `short` for fewer than three fields, otherwise `labelled` or `unlabelled`.
    """
    fields = F.split(F.replace("raw_line", F.lit("\r")), SEPARATOR, 4)
    is_complete = F.size("fields") >= 3
    doc_id, sentiment, text = (
        F.when(is_complete, F.get("fields", index)) for index in range(3)
    )
    label = F.when(sentiment.isin(*LABELS), sentiment)
    outcome = (
        F.when(~is_complete, "short")
        .when(label.isNull(), "unlabelled")
        .otherwise("labelled")
    )
    columns = {
        "outcome": outcome,
        "doc_id": doc_id,
        "label": label,
        "body": clean_body(text),
    }
    return (
        lines_df.withColumn("fields", evaluate_once(fields))
        .withColumns(columns)
        .drop("fields")
    )
