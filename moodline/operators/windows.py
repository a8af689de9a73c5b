"""Sliding-window sentiment counts for batch and streaming DataFrames."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.aggregates import sums
from moodline.functions.clock import period_start
from moodline.functions.labels import LABEL_COUNTS, LABELS, label_counts

SLIDE_COUNT_SCHEMA = "slot timestamp, n_positive bigint, n_negative bigint"
WINDOW_COUNT_SCHEMA = "window_end timestamp, n_positive bigint, n_negative bigint"


@dataclass(frozen=True)
class SlidingWindows:
    """Windows of `length` seconds that end at every multiple of `slide` seconds since the epoch.

    Messages are pre-aggregated per slide interval, so only the partial counts are replicated
    across overlapping windows.
    """

    length: int = 60
    slide: int = 10

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.length or self.length % self.slide:
            raise ValueError(
                "a window's length must be a positive multiple of its slide"
            )

    def tally(self, scored: DataFrame, time_col: str, *keys: str) -> DataFrame:
        """Count scored messages per `slot`, the start of the slide interval they fall in."""
        slide_start = period_start(time_col, self.slide).alias("slot")
        return scored.groupBy(*keys, slide_start).agg(*label_counts(weight="n_copies"))

    def count(self, slide_counts: DataFrame, *keys: str) -> DataFrame:
        """Sum per-slide counts into `n_positive` and `n_negative` for each `window_end`."""
        window = F.window("slot", f"{self.length} seconds", f"{self.slide} seconds")
        return (
            slide_counts.groupBy(*keys, window)
            .agg(*sums(*LABEL_COUNTS))
            .select(*keys, F.col("window.end").alias("window_end"), *LABEL_COUNTS)
        )


LAST_MINUTE = SlidingWindows()


def unpivot_sentiment_counts(counts: DataFrame, *keys: str) -> DataFrame:
    """Unpivot `n_positive` and `n_negative` into `sentiment` and `n_messages`, dropping zeros."""
    value_cols = [F.col(f"n_{label}").alias(label) for label in LABELS]
    return counts.unpivot(list(keys), value_cols, "sentiment", "n_messages").filter(
        "n_messages > 0"
    )
