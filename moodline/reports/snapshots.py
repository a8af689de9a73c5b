"""Time series reports on snapshots with `site`, `saved_at`, `n_positive` and `n_negative`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.aggregates import sums
from moodline.functions.clock import HOUR, period_start
from moodline.functions.labels import LABEL_COUNTS, NEGATIVE, POSITIVE
from moodline.operators.timelines import RunMerger, find_gaps

TICK_SECONDS = 10

# More than three batch intervals between snapshots counts as a gap.
MAX_GAP_SECONDS = 30

_LEAD_RUN_MERGER = RunMerger(
    keys=["site"],
    continues=lambda window: F.lag("side").over(window) == F.col("side"),
    totals={"side": F.max, "n_snapshots": F.sum, "max_lead": F.max},
)


def compute_hourly_trend(snapshots: DataFrame) -> DataFrame:
    """Aggregate by site and hour. Snapshots overlap in time, so volume is averaged, not summed."""
    volume = F.col("n_positive") + F.col("n_negative")
    return snapshots.groupBy(
        "site", period_start("saved_at", HOUR).alias("saved_hour")
    ).agg(
        F.count("*").alias("n_snapshots"),
        F.avg(volume).alias("mean_volume"),
        F.try_divide(F.sum("n_positive"), F.sum(volume)).alias("positive_share"),
        F.max(volume).alias("peak_volume"),
        F.min_by("saved_at", F.struct(-volume, "saved_at")).alias("peak_at"),
    )


def find_outages(
    snapshots: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Find gaps between each site's snapshots, with their duration in `gap_millis`."""
    gaps = find_gaps(snapshots, ["site"], "saved_at", max_gap_seconds)
    return gaps.withColumn(
        "gap_millis", F.unix_millis("gap_end") - F.unix_millis("gap_start")
    )


def find_lead_runs(snapshots: DataFrame) -> DataFrame:
    """Find each site's runs of consecutive snapshots with the same `leader`, which may be `tie`."""
    margin = F.col("n_positive") - F.col("n_negative")
    spans = snapshots.select(
        "site",
        F.col("saved_at").alias("first_at"),
        F.col("saved_at").alias("last_at"),
        F.sign(margin).alias("side"),
        F.lit(1).alias("n_snapshots"),
        F.abs(margin).alias("max_lead"),
    )
    side = F.col("side")
    return _LEAD_RUN_MERGER.across_hours(_LEAD_RUN_MERGER.within_hours(spans)).select(
        "site",
        F.col("first_at").alias("run_start"),
        F.col("last_at").alias("run_end"),
        F.when(side > 0, POSITIVE)
        .when(side < 0, NEGATIVE)
        .otherwise("tie")
        .alias("leader"),
        "n_snapshots",
        "max_lead",
    )


def combine_site_series(snapshots: DataFrame) -> DataFrame:
    """Sum counts across sites at each tick, using each site's latest snapshot unless it is stale.

    Each snapshot is exploded to the few ticks it covers, which avoids sorting each site's history.
    """
    saved_ms = F.unix_millis("saved_at")
    step_ms = 1000 * TICK_SECONDS
    ticks = F.sequence(
        F.ceil(saved_ms / step_ms),
        F.floor((saved_ms + 1000 * MAX_GAP_SECONDS) / step_ms),
    )
    n_positive = F.col("n_positive")
    return (
        snapshots.withColumn("tick", F.explode(ticks))
        .groupBy("tick", "site")
        .agg(*(F.max_by(name, "saved_at").alias(name) for name in LABEL_COUNTS))
        .groupBy(F.timestamp_millis(F.col("tick") * step_ms).alias("tick_at"))
        .agg(F.count("*").alias("n_sites"), *sums(*LABEL_COUNTS))
        .withColumn(
            "positive_share", F.try_divide(n_positive, n_positive + F.col("n_negative"))
        )
    )
