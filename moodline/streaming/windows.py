"""Shared helpers for streaming window aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from moodline.storage.tables import UpsertTable
from moodline.streaming.runner import foreach_batch_writer


def apply_watermark(
    stream: DataFrame, time_col: str, retention: str | None
) -> DataFrame:
    """Apply an optional watermark (e.g. "7 days") to evict old windows and drop their late rows.

    Without a watermark, late rows are never dropped. State then grows by one small row per window
    regardless of traffic, which is 8,640 rows a day with a ten-second slide.
    """
    return stream.withWatermark(time_col, retention) if retention else stream


def upsert_windows(window_counts: DataFrame, table: UpsertTable) -> DataStreamWriter:
    """Return a writer that upserts changed windows. Counts only grow, so the max is the latest."""
    time_col = table.periods.time
    count_cols = [name for name in window_counts.columns if name != time_col]

    def get_latest_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(time_col).agg(
            *(F.max(name).alias(name) for name in count_cols)
        )

    return foreach_batch_writer(
        window_counts, lambda updates, _: table.merge(updates, get_latest_counts)
    )
