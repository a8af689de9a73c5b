"""Gaps-and-islands operators that avoid sorting a key's full history in one task.

Rows are partitioned by key and hour. Only the first and last row of each hour can depend on other
hours, so only these boundary rows are compared across hours, even for heavily skewed keys.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from moodline.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    period_index,
)


def _add_hour_columns(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Add `hour`, and `inner_hour`, which is null for the first and last row of each hour."""
    hour_window = Window.partitionBy(*keys, "hour").orderBy(time_col)
    is_interior = (
        F.lag(time_col).over(hour_window).isNotNull()
        & F.lead(time_col).over(hour_window).isNotNull()
    )
    hourly = df.withColumn("hour", period_index(time_col, HOUR))
    return hourly.withColumn("inner_hour", F.when(is_interior, F.col("hour")))


def find_gaps(
    events: DataFrame, keys: Sequence[str], time_col: str, max_seconds: int
) -> DataFrame:
    """Return `gap_start` and `gap_end` for each gap in a key's events longer than `max_seconds`."""
    is_gap = micros_between("gap_start", time_col) > max_seconds * MICROS_PER_SECOND
    prev_time_in_hour = F.lag(time_col).over(
        Window.partitionBy(*keys, "hour").orderBy(time_col)
    )
    prev_boundary_time = F.lag(time_col).over(
        Window.partitionBy(*keys, "inner_hour").orderBy(time_col)
    )
    return (
        _add_hour_columns(events, keys, time_col)
        .withColumn("gap_start", prev_time_in_hour)
        .filter(is_gap | F.col("inner_hour").isNull())
        .withColumn("gap_start", F.coalesce("gap_start", prev_boundary_time))
        .filter(is_gap)
        .select(*keys, "gap_start", F.col(time_col).alias("gap_end"))
    )


@dataclass(frozen=True)
class RunMerger:
    """Merges each key's consecutive intervals (`first_at` to `last_at`) into runs.

    Attributes:
        continues: Predicate over the ordered window; true if an interval extends the previous run.
        totals: Mapping from each additional column to its aggregate function.
    """

    keys: Sequence[str]
    continues: Callable[[WindowSpec], Column]
    totals: Mapping[str, Callable[[str], Column]]

    def within_hours(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals within each hour. Intervals must not cross an hour boundary."""
        hourly = intervals.withColumn("hour", period_index("first_at", HOUR))
        return self._merge(hourly, "hour", self.continues)

    def across_hours(self, runs: DataFrame) -> DataFrame:
        """Merge the runs from `within_hours` that continue across hour boundaries."""

        def continues_across_hours(window: WindowSpec) -> Column:
            return (F.lag("hour").over(window) != F.col("hour")) & self.continues(
                window
            )

        return self._merge(
            _add_hour_columns(runs, self.keys, "first_at"),
            "inner_hour",
            continues_across_hours,
        )

    def _merge(
        self,
        intervals: DataFrame,
        partition_col: str,
        continues_run: Callable[[WindowSpec], Column],
    ) -> DataFrame:
        window = Window.partitionBy(*self.keys, partition_col).orderBy(
            "first_at", "last_at"
        )
        aggregations = {"first_at": F.min, "last_at": F.max, **self.totals}
        return (
            intervals.withColumn(
                "starts", F.when(continues_run(window), 0).otherwise(1)
            )
            .withColumn("run_no", F.sum("starts").over(window))
            .groupBy(*self.keys, partition_col, "run_no")
            .agg(
                *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
            )
            .drop(partition_col, "run_no")
        )
