"""Approximate reports that trade a small, bounded error for far less shuffling or scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodline.functions.aggregates import fraction_where
from moodline.functions.clock import micros_between, utc_day
from moodline.functions.labels import POSITIVE, has_sentiment
from moodline.models.scoring import Scorer

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KiB.
SKETCH_BITS = 14

# With this many counters, the estimation error is below 0.04% of all occurrences. The reporting
# threshold is far enough below 0.5% that no term with a 0.5% share is missed.
MAX_TRACKED_TERMS = 10_000
MIN_REPORTED_SHARE = 0.0045

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def build_daily_term_sketches(messages: DataFrame) -> DataFrame:
    """Count analysed messages and build a mergeable HLL `sketch` of their terms per arrival day."""
    day = utc_day("arrived_at").alias("arrival_day")
    return (
        messages.select(day, "terms")
        .select("arrival_day", F.posexplode_outer("terms").alias("position", "term"))
        .groupBy("arrival_day")
        .agg(
            F.count_if(F.zeroifnull("position") == 0).alias("n_messages"),
            F.hll_sketch_agg("term", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_vocabulary_growth(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct term counts from `build_daily_term_sketches`."""
    # The unpartitioned window holds only one sketch per calendar day, regardless of message volume.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("arrival_day"))
    return sketches.select(
        "arrival_day",
        "n_messages",
        F.hll_sketch_estimate("sketch").alias("day_terms"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_terms"),
    )


def estimate_frequent_terms(scored: DataFrame) -> DataFrame:
    """Find terms with about 0.5% or more of a sentiment's occurrences, using a top-k sketch."""
    max_candidates = 2 * int(1 / MIN_REPORTED_SHARE)
    top_terms = F.expr(f"approx_top_k(term, {max_candidates}, {MAX_TRACKED_TERMS})")
    return (
        scored.filter("sentiment IS NOT NULL")
        .select("sentiment", F.explode("terms").alias("term"))
        .groupBy("sentiment")
        .agg(top_terms.alias("frequent"), F.count("*").alias("n_total"))
        .select(
            "sentiment", F.inline("frequent").alias("term", "n_estimated"), "n_total"
        )
        .filter(F.col("n_estimated") >= F.col("n_total") * MIN_REPORTED_SHARE)
    )


def estimate_delay_quantiles(
    messages: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate `posted_at` to `arrived_at` latency percentiles per `feed`, in milliseconds."""
    micros = micros_between("posted_at", "arrived_at")
    millis = F.call_function("div", micros - F.pmod(micros, F.lit(1000)), F.lit(1000))
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        messages.filter("posted_at IS NOT NULL")
        .groupBy("feed")
        .agg(
            F.count("*").alias("n_messages"),
            F.percentile_approx(millis, fractions, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select("*", F.posexplode("quantiles").alias("index", "delay_millis"))
        .withColumn("percent_point", F.lit(list(percentiles))[F.col("index")])
        .select("feed", "percent_point", "n_messages", "delay_millis")
    )


def estimate_daily_positive_share(
    messages: DataFrame, scorer: Scorer, fraction: float = 0.1
) -> DataFrame:
    """Estimate each day's `positive_share` by classifying a sample of the messages.

    Sampling uses a hash of `message_id`, so it is deterministic and independent of content.
    """
    dated_messages = messages.select(
        "message_id", utc_day("arrived_at").alias("arrival_day"), "body"
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("message_id"), 11) / float(1 << 53)
    daily_shares = (
        scorer.classify(dated_messages.filter(uniform_hash < fraction))
        .groupBy("arrival_day")
        .agg(
            F.count("*").alias("n_sampled"),
            fraction_where(has_sentiment(POSITIVE)).alias("positive_share"),
        )
    )
    daily_counts = dated_messages.groupBy("arrival_day").agg(
        F.count("*").alias("n_messages")
    )
    return daily_counts.join(daily_shares, "arrival_day", "left").fillna(0, "n_sampled")
