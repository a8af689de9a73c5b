"""Model validation on held-out documents."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.aggregates import build_struct
from moodline.functions.labels import POSITIVE
from moodline.models.naive_bayes import DEFAULT_CONFIG, Model, ModelConfig
from moodline.models.scoring import Scorer
from moodline.models.training import train_models
from moodline.operators.corpus import (
    analyze,
    group_by_doc_id,
    flag_duplicate_ids,
    stage_corpus,
)
from moodline.operators.summaries import aggregate_to_rows
from moodline.session import run_concurrently, empty_frame
from moodline.storage.scratch import materialize

N_FOLDS = 5

# Above this many models per pass, rows get so wide that an additional pass is cheaper.
MODELS_PER_PASS = 16


def cross_validate(
    corpus: DataFrame, recipes: Mapping[str, ModelConfig], n_folds: int = N_FOLDS
) -> DataFrame:
    """Score each document of a staged corpus with models trained on the other folds.

    Adds `fold` and a `Scorer.score_each` struct named after each config. Folds are assigned by
    numeric `doc_id`, so duplicate documents cannot leak between the training and test sets.
    """
    fold = F.col("fold")
    with_folds = corpus.withColumn("fold", F.pmod("doc_id", F.lit(n_folds)).cast("int"))
    models = train_models(
        with_folds, [*recipes.values()], [fold != i for i in range(n_folds)]
    )
    model_indices = {name: fold + i * n_folds for i, name in enumerate(recipes)}
    return Scorer(*models).score_each(with_folds, model_indices)


def grid_search(
    corpus: DataFrame, smoothings: Sequence[float], min_df_values: Sequence[int]
) -> DataFrame:
    """Cross-validate every combination of `smoothing` and `min_df` in a single training run.

    `is_best` flags the most accurate pair. Ties go to the smaller model, then to less smoothing.
    """
    grid = [
        ModelConfig(min_df, smoothing)
        for smoothing in smoothings
        for min_df in min_df_values
    ]
    configs = {f"result_{i}": config for i, config in enumerate(grid)}
    results = (
        build_struct(
            n_correct=F.count_if(F.col(name)["sentiment"] == F.col("label")),
            min_df=config.min_df,
            sharpness=-config.smoothing,
            smoothing=config.smoothing,
            n_docs=F.count("*"),
        )
        for name, config in configs.items()
    )
    return (
        cross_validate(corpus, configs)
        .select(F.sort_array(F.array(*results), asc=False).alias("ranked"))
        .select(F.posexplode("ranked").alias("rank", "result"))
        .select("result.*", (F.col("rank") == 0).alias("is_best"))
        .select("smoothing", "min_df", "n_docs", "n_correct", "is_best")
    )


def compare_configs(
    train_docs: DataFrame, test_docs: DataFrame, recipes: Mapping[str, ModelConfig]
) -> DataFrame:
    """Evaluate each config on a train/test split, returning one row per `recipe`.

    Configs share tokenization, training and scoring as far as their analyzers allow. The test
    documents need a unique key in addition to `label` and `body`.
    """
    spark = train_docs.sparkSession
    analyzers = dict.fromkeys(config.analyzer for config in recipes.values())
    base_analyzers = dict.fromkeys(analyzer.unrefined for analyzer in analyzers)
    if len(base_analyzers) > 1:
        train_docs = _materialize_marked_documents(train_docs)
    staging_tasks = (
        partial(stage_corpus, train_docs, analyzer) for analyzer in base_analyzers
    )
    corpora = dict(zip(base_analyzers, run_concurrently(spark, *staging_tasks)))
    evaluation_tasks = (
        partial(
            _evaluate_configs,
            corpora[analyzer.unrefined].withColumn(
                "terms", analyzer.refine(F.col("terms"))
            ),
            analyze(test_docs, analyzer),
            {
                name: config
                for name, config in recipes.items()
                if config.analyzer == analyzer
            },
        )
        for analyzer in analyzers
    )
    return reduce(DataFrame.unionByName, run_concurrently(spark, *evaluation_tasks))


def _materialize_marked_documents(documents: DataFrame) -> DataFrame:
    """Read the documents and flag duplicate IDs once, for reuse across analyzers."""
    materialized = materialize(documents)
    return materialize(flag_duplicate_ids(materialized, group_by_doc_id(materialized)))


def _evaluate_configs(
    corpus: DataFrame, texts: DataFrame, recipes: Mapping[str, ModelConfig]
) -> DataFrame:
    models = train_models(corpus, [*recipes.values()])
    scored = Scorer(*models).score_each(
        texts, {name: i for i, name in enumerate(recipes)}
    )
    results = (
        build_struct(
            recipe=name,
            n_vocabulary=F.lit(model.totals.n_terms).cast("bigint"),
            n_kept_terms=F.lit(model.totals.n_kept_terms).cast("bigint"),
            n_docs=F.count("*"),
            n_correct=F.count_if(F.col(name)["sentiment"] == F.col("label")),
            n_predicted_positive=F.count_if(F.col(name)["sentiment"] == POSITIVE),
        )
        for name, model in zip(recipes, models)
    )
    return aggregate_to_rows(scored, results)


def distinct_days(frame: DataFrame, day_col: str) -> list[date]:
    """Collect a column's distinct dates, sorted. The result grows with days, not with row count."""
    return sorted(row[day_col] for row in frame.select(day_col).distinct().collect())


def train_on_prior_days(corpus: DataFrame, days: Sequence[date]) -> dict[date, Model]:
    """Train one model per day on the staged documents with an earlier `delivery_day`."""
    delivery_day = F.col("delivery_day")
    subsets = [delivery_day < day for day in days]
    return dict(
        zip(
            days,
            train_models(
                corpus.filter(delivery_day < max(days)), [DEFAULT_CONFIG], subsets
            ),
        )
    )


def score_by_day(
    texts: DataFrame, day_col: str, models: Mapping[date, Model]
) -> DataFrame:
    """Score the texts whose day has a model, adding that model's `n_train` and `n_kept_terms`."""
    model_index = F.array_position(F.lit([*models]), F.col(day_col)).cast("int") - 1
    sizes = (
        build_struct(
            n_train=model.totals.n_docs, n_kept_terms=model.totals.n_kept_terms
        )
        for model in models.values()
    )
    model_size = F.array(*sizes)[model_index].cast(
        "struct<n_train: bigint, n_kept_terms: bigint>"
    )
    matched_texts = texts.filter(F.col(day_col).isin(*models)).withColumn(
        "model_no", model_index
    )
    scored = Scorer(*models.values()).score(matched_texts, F.col("model_no"))
    return scored.select("*", F.inline(F.array(model_size))).drop("model_no")


def walk_forward_validate(corpus: DataFrame) -> DataFrame:
    """Evaluate each `delivery_day` of a staged corpus with a model trained on all earlier days."""

    def evaluate_days(days: Sequence[date]) -> DataFrame:
        n_correct = F.count_if(F.col("sentiment") == F.col("label"))
        return (
            score_by_day(corpus, "delivery_day", train_on_prior_days(corpus, days))
            .groupBy("delivery_day", "n_train", "n_kept_terms")
            .agg(F.count("*").alias("n_test"), n_correct.alias("n_correct"))
        )

    empty_result = empty_frame(
        corpus.sparkSession,
        "delivery_day date, n_train bigint, n_kept_terms bigint, n_test bigint, n_correct bigint",
    )
    day_batches = batched(distinct_days(corpus, "delivery_day")[1:], MODELS_PER_PASS)
    return reduce(DataFrame.unionByName, map(evaluate_days, day_batches), empty_result)
