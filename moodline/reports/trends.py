"""Sentiment trends of scored messages by feed and over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.aggregates import sums, total
from moodline.functions.clock import HOUR, period_index, utc_day
from moodline.functions.labels import NEGATIVE, POSITIVE, label_counts
from moodline.operators.windows import SlidingWindows

# Rollup grains, indexed by grouping id.
GRAINS = ["feed_day", "feed", "day", "total"]


def count_by_feed_window(scored: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Count sentiments per `feed` and `posted_at` window and add the `leader` (negative on ties)."""
    partial_counts = windows.tally(
        scored.filter("posted_at IS NOT NULL"), "posted_at", "feed"
    )
    leader = F.when(F.col("n_positive") > F.col("n_negative"), POSITIVE).otherwise(
        NEGATIVE
    )
    return windows.count(partial_counts, "feed").withColumn("leader", leader)


def roll_up_sentiment(scored: DataFrame) -> DataFrame:
    """Compute the positive share by `feed` and `posted_at` day, with subtotals and a grand total.

    Messages are pre-aggregated at the finest grain, so the cube expands only the aggregated rows.
    """
    grain = F.lit(GRAINS)[F.grouping_id().cast("int")]
    return (
        scored.groupBy("feed", utc_day("posted_at").alias("posting_day"))
        .agg(F.count("*").alias("n_messages"), *label_counts())
        .cube("feed", "posting_day")
        .agg(grain.alias("grain"), *sums("n_messages", "n_positive"))
        .select("grain", "feed", "posting_day", "n_messages", "n_positive")
        .withColumn("positive_share", F.col("n_positive") / F.col("n_messages"))
    )


def detect_sentiment_shifts(
    scored: DataFrame, baseline_hours: int = 24, max_z_score: float = 3
) -> DataFrame:
    """Flag shifts in positive share per `arrived_at` hour by z-score against a trailing baseline."""
    is_current = F.col("age") == 0
    is_baseline = F.col("age") > 0
    baseline = F.col("baseline_share")
    standard_error = F.sqrt(baseline * (1 - baseline) / F.col("n_messages"))
    z_score = F.round("z_score", 9)
    alert = F.when(z_score > max_z_score, "up").when(z_score < -max_z_score, "down")
    # Explode each hour to one row for itself (age 0) and one per later hour whose baseline uses it.
    return (
        scored.groupBy(period_index("arrived_at", HOUR).alias("hour"))
        .agg(F.count("*").alias("n"), *label_counts())
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(baseline_hours))))
        .groupBy(
            F.timestamp_seconds((F.col("hour") + F.col("age")) * HOUR).alias(
                "arrival_hour"
            )
        )
        .agg(
            total("n", is_current).alias("n_messages"),
            F.try_divide(total("n_positive", is_current), total("n", is_current)).alias(
                "positive_share"
            ),
            F.try_divide(
                total("n_positive", is_baseline), total("n", is_baseline)
            ).alias("baseline_share"),
        )
        .filter("n_messages > 0")
        .withColumn(
            "z_score", F.try_divide(F.col("positive_share") - baseline, standard_error)
        )
        .withColumn("alert", alert.otherwise("none"))
    )
