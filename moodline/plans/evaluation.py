"""Queries that evaluate models, hyperparameters and analyzers on held-out documents."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from moodline.functions.clock import utc_day
from moodline.functions.text import Analyzer
from moodline.models import metrics, validation
from moodline.models.naive_bayes import DEFAULT_CONFIG, ModelConfig
from moodline.models.scoring import Scorer
from moodline.models.training import train
from moodline.plans import inputs

SMOOTHINGS = (1, 10, 100)
CUTOFFS = (2, 4, 16)
WEIGHTINGS = {
    "ratio_idf": DEFAULT_CONFIG,
    "log_idf": ModelConfig(weighting="log_idf"),
    "counts": ModelConfig(weighting="counts"),
    "presence": ModelConfig(weighting="counts", analyzer=Analyzer(distinct=True)),
}
ANALYZERS = {
    "standard": DEFAULT_CONFIG,
    "unstemmed": ModelConfig(analyzer=Analyzer(stem=False)),
    "negations": ModelConfig(analyzer=Analyzer(negations=True)),
    "pairs": ModelConfig(analyzer=Analyzer(negations=True, pairs=True)),
}


def _load_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_delivered_documents(spark, data_dir).select(
        "row_id", "label", "body"
    )


def _compare_on_holdout(
    spark: SparkSession, data_dir: str, recipes: Mapping[str, ModelConfig]
) -> DataFrame:
    training = inputs.load_archived_documents(spark, data_dir)
    return validation.compare_configs(training, _load_holdout(spark, data_dir), recipes)


def evaluate_on_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the XML corpus and report precision, recall and accuracy on delivered documents."""
    scorer = Scorer(train(inputs.load_archived_documents(spark, data_dir)))
    return metrics.classification_report(
        scorer.classify(_load_holdout(spark, data_dir))
    )


def cross_validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled document's out-of-fold prediction from five-fold cross-validation."""
    corpus = inputs.stage_delivered_corpus(spark, data_dir, "row_id")
    scored = validation.cross_validate(corpus, {"result": DEFAULT_CONFIG})
    return scored.select("row_id", "fold", "label", "result.*").drop("n_known")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positive rates at each threshold of the cross-validated scores."""
    return metrics.roc_points(cross_validate_model(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cross-validated predicted probabilities with the observed positive rate per bin."""
    return metrics.calibration_bins(cross_validate_model(spark, data_dir))


def tune_smoothing_and_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune smoothing and minimum document frequency with a cross-validated grid search."""
    return validation.grid_search(
        inputs.stage_delivered_corpus(spark, data_dir), SMOOTHINGS, CUTOFFS
    )


def compare_term_weightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each term weighting scheme on the holdout set."""
    results = _compare_on_holdout(spark, data_dir, WEIGHTINGS).withColumnRenamed(
        "recipe", "weighting"
    )
    return results.select("weighting", "n_docs", "n_correct", "n_predicted_positive")


def compare_analyzers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each text analyzer on the holdout set and report its vocabulary size."""
    results = _compare_on_holdout(spark, data_dir, ANALYZERS).withColumnRenamed(
        "recipe", "analyzer"
    )
    return results.select(
        "analyzer", "n_vocabulary", "n_kept_terms", "n_docs", "n_correct"
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure walk-forward accuracy, testing each day with a model trained on all earlier days."""
    day = utc_day("added_at").alias("delivery_day")
    return validation.walk_forward_validate(
        inputs.stage_delivered_corpus(spark, data_dir, day)
    )
