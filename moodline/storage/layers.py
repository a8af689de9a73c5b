"""Log-structured tables that store changes as layers, so small updates avoid a full rewrite.

Each version adds one layer and references the previous ones. Similarly sized layers are compacted,
which keeps the layer count low and rewrites each row only a logarithmic number of times.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.storage.versions import Version

_N_BUCKETS = 4096


def add_layer(
    staged_version: Version,
    previous_version: Version | None,
    changes_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    table_name: str = "rows",
) -> None:
    """Stage the changes as a layer on top of the previous version's table, compacting as needed.

    `combine` merges rows from any set of layers into one layer. Readers apply it to the full table.
    """
    staged_version.write(combine(changes_df), table_name)
    schema = staged_version.read(table_name).schema
    location = staged_version.folder.parent
    retained_layers = (
        list(previous_version.parts(table_name)) if previous_version else []
    )
    merged_layers = staged_version.parts(table_name)
    n_bytes = (location / merged_layers[0]).n_bytes()
    while (
        retained_layers
        and (size := (location / retained_layers[-1]).n_bytes()) <= 1.5 * n_bytes
    ):
        merged_layers = [retained_layers.pop(), *merged_layers]
        n_bytes = n_bytes + size
    if len(merged_layers) > 1:
        compacted_path = f"{staged_version.folder.name}/merged-{table_name}"
        combine(staged_version.read(table_name, merged_layers)).write.parquet(
            (location / compacted_path).path
        )
        staged_version.folder.remove(table_name)
        merged_layers = [compacted_path]
    staged_version.declare(schema, retained_layers + merged_layers, table_name)


def clustered_by(key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a `combine` function for logs that keeps all rows, clustered by key hash `bucket`."""

    def cluster(df: DataFrame) -> DataFrame:
        bucketed_df = df.withColumn("bucket", _hash_bucket(key))
        return bucketed_df.hint("rebalance", "bucket").sortWithinPartitions("bucket")

    return cluster


def filter_by_key_buckets(log_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a clustered log to the given keys' buckets, letting Parquet skip the other pages."""
    (buckets,) = keys_df.select(
        F.concat_ws(",", F.lit(-1), F.collect_set(_hash_bucket(key)))
    ).first()
    return log_df.filter(f"bucket IN ({buckets})").drop("bucket")


def _hash_bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_N_BUCKETS))
