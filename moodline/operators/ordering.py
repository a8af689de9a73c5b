"""Ranks, row numbers and running totals that never sort a whole table or group in one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodline.functions.aggregates import complex_literal
from moodline.storage.scratch import materialize


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their rank in `place`.

    Spark applies the limit within each partition before the shuffle, so even a large group
    shuffles at most `k` rows per partition.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def top_k_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top `k` rows, ranked in `place`. Only these rows move to a single partition."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn("place", rank)


def add_row_index(df: DataFrame, order_by: Column | str, index_col: str) -> DataFrame:
    """Add a consecutive zero-based row index, ordered by a column of unique values.

    Each range partition is indexed independently. Only one summary row per partition is collected.
    """
    partitioned = _range_partition_and_sort(df, order_by)
    stats = sorted(
        partitioned.groupBy("block").agg(F.count("*"), F.min("position")).collect()
    )
    start_indices = accumulate((n_rows for _, n_rows, _ in stats), initial=0)
    offsets = {
        partition_id: start - min_position
        for (partition_id, _, min_position), start in zip(stats, start_indices)
    }
    return partitioned.select(
        *df.columns,
        (F.col("position") + _lookup_by_partition(offsets)).alias(index_col)
    )


def add_running_totals(
    df: DataFrame, order_by: Column | str, **totals: str
) -> tuple[DataFrame, dict]:
    """Add running totals of integer columns, specified as `new_name="column"`.

    Return the DataFrame and a dict of grand totals. Each range partition is summed independently,
    and only one row of sums per partition is collected.
    """
    partitioned = _range_partition_and_sort(df, order_by)
    sum_exprs = (F.sum(column).alias(name) for name, column in totals.items())
    partition_sums = sorted(partitioned.groupBy("block").agg(*sum_exprs).collect())
    partition_window = Window.partitionBy("block").orderBy("position")
    total_cols, grand_totals = [], {}
    for name, column in totals.items():
        *offsets, grand_totals[name] = accumulate(
            (row[name] for row in partition_sums), initial=0
        )
        offset = _lookup_by_partition(
            {row["block"]: total for row, total in zip(partition_sums, offsets)}
        )
        total_cols.append((offset + F.sum(column).over(partition_window)).alias(name))
    return partitioned.select(*df.columns, *total_cols), grand_totals


def _range_partition_and_sort(df: DataFrame, order_by: Column | str) -> DataFrame:
    """Range-partition, sort and materialize the rows.

    Adds `block`, the partition ID, and `position`, which is consecutive within a partition.
    """
    partitioned = df.repartitionByRange(order_by).sortWithinPartitions(order_by)
    position_cols = {
        "block": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    return materialize(partitioned.withColumns(position_cols))


def _lookup_by_partition(values: Mapping[int, int]) -> Column:
    lookup = [
        values.get(partition_id, 0)
        for partition_id in range(max(values, default=0) + 1)
    ]
    return complex_literal(lookup, "array<bigint>")[F.col("block")]
