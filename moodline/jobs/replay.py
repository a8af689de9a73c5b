"""Batch job that replays the message archive in the stream's wire format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.aggregates import build_struct
from moodline.functions.clock import calendar_fields, is_valid_timestamp
from moodline.storage.files import Location, write_named_files
from moodline.storage.scratch import materialize, scratch_scope
from moodline.storage.versions import publish_tables


@scratch_scope()
def replay_archive(messages: DataFrame, output: str, quarantine: str) -> None:
    """Write messages as JSON to the key-value table `output/keyed` and as lines to `output/text`.

    Messages with a null body or an invalid posting time are quarantined. A rerun overwrites the
    table and writes each line to the same file as before, so streams do not reprocess it.
    """
    reason = F.when(F.col("body").isNull(), "no_body").when(
        ~is_valid_timestamp("posted_at"), "no_time"
    )
    is_valid = reason.isNull()
    serialized_df = materialize(
        messages.select(
            F.col("message_id").cast("string").alias("key"),
            F.when(is_valid, _serialize_message()).alias("value"),
            F.when(~is_valid, F.struct("*", reason.alias("reason"))).alias("unusable"),
        )
    )
    keyed_df = serialized_df.filter("value IS NOT NULL").select("key", "value")
    invalid_df = serialized_df.filter("value IS NULL").select("unusable.*")
    publish_tables(
        messages.sparkSession, {f"{output}/keyed": keyed_df, quarantine: invalid_df}
    )
    _write_lines(keyed_df, Location(messages.sparkSession, f"{output}/text"))


def _serialize_message() -> Column:
    content = F.replace("body", F.lit("\n"))
    return F.to_json(build_struct(content=content, **calendar_fields("posted_at")))


def _write_lines(keyed_df: DataFrame, output_dir: Location) -> None:
    layout_file = output_dir / "_layout.json"
    if not layout_file.exists():
        layout_file.write_json({"n_files": max(len(keyed_df.inputFiles()), 1)})
    n_files = layout_file.read_json()["n_files"]
    lines_df = keyed_df.select(
        F.pmod(F.xxhash64("key"), F.lit(n_files)), F.concat("value", F.lit("\n"))
    )
    placeholders_df = keyed_df.sparkSession.range(n_files).withColumn(
        "content", F.lit("")
    )
    partitioned_df = (
        placeholders_df.union(lines_df)
        .repartition(n_files, "id")
        .sortWithinPartitions("id")
    )
    path = F.format_string("part-%06d.json", "id")
    write_named_files(partitioned_df.withColumn("path", path), output_dir.path)
