"""Load and key skew metrics for the shards of the message stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.aggregates import sums


def summarize_shard_load(records: DataFrame) -> DataFrame:
    """Return each shard's record, redelivery, byte and key counts, and its hottest partition key.

    Payload sizes are computed before the first shuffle, and each aggregation uses a coarser grain.
    """
    n_bytes = F.zeroifnull(F.length("payload")).alias("n_bytes")
    hot_key_order = F.struct(-F.col("n_records"), "partition_key")
    return (
        records.groupBy("shard_id", "sequence_no", "partition_key", n_bytes)
        .agg((F.count("*") - 1).alias("n_redelivered"))
        .groupBy("shard_id", "partition_key")
        .agg(F.count("*").alias("n_records"), *sums("n_redelivered", "n_bytes"))
        .groupBy("shard_id")
        .agg(
            *sums("n_records", "n_redelivered", "n_bytes"),
            F.count("*").alias("n_keys"),
            F.min_by("partition_key", hot_key_order).alias("top_key"),
            (F.max("n_records") / F.sum("n_records")).alias("top_key_share"),
        )
    )
