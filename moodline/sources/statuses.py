"""Parse the raw JSON Lines status feed and convert English statuses to messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.parsing import (
    decode,
    is_blank,
    parse_json_strings,
    evaluate_once,
)
from moodline.sources.text_files import stream_lines

# Token index of each time field in a `created_at` like "Sun Dec 31 22:01:22 +0000 2023".
TIME_FIELD_INDEXES = {"year": 5, "month": 1, "date": 2, "time": 3}

MALFORMED_OUTCOMES = ("bad_json", "bad_time")


def stream_status_files(spark: SparkSession, directory: str) -> DataFrame:
    """Stream captured status files, using the file modification time as `received_at`."""
    return stream_lines(spark, directory).select(
        "line_id",
        F.col("written_at").alias("received_at"),
        decode(F.col("value")).alias("raw_line"),
    )


def parse_statuses(statuses_df: DataFrame, language: str = "en") -> DataFrame:
    """Parse `raw_line` and add `outcome`, `lang` and, for forwarded rows, the JSON `message`.

    The outcome is the first match among `blank`, `bad_json`, `no_text`, `other_language`,
    `bad_time` and `forwarded`. `raw_line` is retained only for malformed rows.
    """
    status = F.col("status")
    time_tokens = F.split(status["created_at"], " ")
    outcome = (
        F.when(is_blank("raw_line"), "blank")
        .when(status.isNull(), "bad_json")
        .when(status["text"].isNull(), "no_text")
        .when(~status["lang"].eqNullSafe(language), "other_language")
        .when(F.size(time_tokens) > max(TIME_FIELD_INDEXES.values()), "forwarded")
        .otherwise("bad_time")
    )
    message = F.struct(
        F.replace(status["text"], F.lit("\n")).alias("content"),
        *(
            F.get(time_tokens, index).alias(name)
            for name, index in TIME_FIELD_INDEXES.items()
        ),
    )
    parsed = evaluate_once(
        parse_json_strings("raw_line", ["lang", "text", "created_at"])
    )
    return (
        statuses_df.withColumn("status", parsed)
        .withColumns({"outcome": outcome, "lang": status["lang"]})
        .withColumn(
            "message", F.when(F.col("outcome") == "forwarded", F.to_json(message))
        )
        .withColumn(
            "raw_line",
            F.when(F.col("outcome").isin(*MALFORMED_OUTCOMES), F.col("raw_line")),
        )
        .drop("status")
    )


def filter_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed raw lines to quarantine, with the rejection reason."""
    return parsed_df.filter(F.col("outcome").isin(*MALFORMED_OUTCOMES)).select(
        "line_id", "received_at", F.col("outcome").alias("reason"), "raw_line"
    )


def to_stream_records(parsed_df: DataFrame, n_shards: int = 32) -> DataFrame:
    """Convert forwarded messages to stream records, using `line_id` as `sequence_no`.

    The partition key is a hash of `line_id`, so frequently repeated text does not skew the shards.
    """
    key = F.xxhash64("line_id")
    return parsed_df.filter(F.col("outcome") == "forwarded").select(
        F.col("line_id").alias("sequence_no"),
        F.format_string("status-%03d", F.pmod(key, F.lit(n_shards))).alias("shard_id"),
        F.hex(key).alias("partition_key"),
        F.col("received_at").alias("arrived_at"),
        F.col("message").cast("binary").alias("payload"),
    )
