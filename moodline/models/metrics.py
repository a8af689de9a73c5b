"""Evaluation metrics. Each function takes scored documents with a ground-truth `label`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.aggregates import build_struct, fraction_where
from moodline.functions.labels import (
    LABELS,
    POSITIVE,
    has_label,
    has_sentiment,
    label_counts,
)
from moodline.operators.ordering import add_running_totals
from moodline.operators.summaries import aggregate_to_rows


def classification_report(
    scored: DataFrame, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Compute accuracy and per-label precision, recall and F1. Undefined ratios are null."""

    def build_label_metrics(label: str) -> Column:
        n_actual = F.count_if(has_label(label))
        n_predicted = F.count_if(has_sentiment(label))
        n_correct = F.count_if(has_label(label) & has_sentiment(label))
        return build_struct(
            label=label,
            n_actual=n_actual,
            n_predicted=n_predicted,
            n_correct=n_correct,
            precision_rate=F.try_divide(n_correct, n_predicted),
            recall_rate=F.try_divide(n_correct, n_actual),
            f1=F.try_divide(2 * n_correct, n_actual + n_predicted),
            accuracy=fraction_where(F.col("sentiment") == F.col("label")),
        )

    return aggregate_to_rows(scored, map(build_label_metrics, labels))


def roc_points(scored: DataFrame, steps_per_unit: int = 100) -> DataFrame:
    """Compute the ROC curve and its AUC, using discretized score margins as thresholds."""
    step = F.floor(F.col("margin") * steps_per_unit).alias("threshold_step")
    points, totals = add_running_totals(
        _score_margins(scored).groupBy(step).agg(*label_counts("label")),
        F.desc("threshold_step"),
        n_true_positive="n_positive",
        n_false_positive="n_negative",
    )
    positives = totals["n_true_positive"]
    negatives = totals["n_false_positive"]
    n_ranked_higher = F.col("n_true_positive") - F.col("n_positive") / 2
    (concordant_pairs,) = points.select(
        F.sum(F.col("n_negative") * n_ranked_higher)
    ).first()
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return points.select(
        "threshold_step",
        "n_true_positive",
        "n_false_positive",
        F.try_divide("n_true_positive", F.lit(positives)).alias("true_positive_rate"),
        F.try_divide("n_false_positive", F.lit(negatives)).alias("false_positive_rate"),
        F.lit(auc).cast("double").alias("auc"),
    )


def calibration_bins(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute the observed positive rate for each bin of predicted `positive` probability."""
    probability = 1 / (1 + F.exp(-F.col("margin")))
    bin_index = F.least(F.floor(n_bins * probability), F.lit(n_bins - 1)).cast("int")
    return (
        _score_margins(scored)
        .groupBy(bin_index.alias("bin_no"))
        .agg(
            F.count("*").alias("n_docs"),
            F.avg(probability).alias("mean_probability"),
            fraction_where(has_label(POSITIVE)).alias("positive_share"),
        )
    )


def _score_margins(scored: DataFrame) -> DataFrame:
    margin = F.col("score_positive") - F.col("score_negative")
    return scored.select("label", margin.alias("margin")).filter("margin IS NOT NULL")
