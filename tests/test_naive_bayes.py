"""Tests for training, scoring, saving and updating Naive Bayes models."""

from dataclasses import replace

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from moodline.functions.labels import LABELS
from moodline.functions.text import Analyzer
from moodline.jobs.training import update_model
from moodline.models.naive_bayes import DEFAULT_CONFIG, ModelConfig
from moodline.models.scoring import Scorer
from moodline.models.store import load_model, load_parameters, save_model
from moodline.models.training import train, train_models
from moodline.models.validation import compare_configs, cross_validate
from moodline.operators.corpus import analyze, stage_corpus
from moodline.operators.lookup import BROADCAST_LIMIT_SETTING
from moodline.plans.features import training_vectors
from moodline.plans.models import score_with_unicode_words
from moodline.session import temporary_settings
from tests import by_hand, samples
from tests.compare import assert_same_rows, rows
from tests.costs import counted
from tests.samples import START

DOCUMENTS = [
    (n % 50, label, text)
    for n, (label, text) in enumerate(samples.generate_labelled_texts(70, 9))
]
BODIES = [
    text for _, text in samples.generate_labelled_texts(30, 10)
] + samples.EDGE_CASE_TEXTS


def documents(spark, labelled_docs=DOCUMENTS):
    indexed_docs = [
        (row_id, *document) for row_id, document in enumerate(labelled_docs)
    ]
    return spark.createDataFrame(
        indexed_docs, "row_id long, doc_id long, label string, body string"
    )


def create_texts_df(spark, bodies=BODIES):
    return spark.createDataFrame([*enumerate(bodies)], "text_id long, body string")


def compute_expected_scores(model: by_hand.NaiveBayes) -> list[tuple]:
    return [
        (
            text_id,
            *(model.score(body, label) for label in LABELS),
            model.sentiment(body),
        )
        for text_id, body in enumerate(BODIES)
    ]


def test_parameters_match_mllib_on_same_vectors(spark, odd_dir, model):
    examples = [
        (float(label_id), Vectors.sparse(size, term_ids, weights))
        for _, label_id, size, term_ids, weights in rows(
            training_vectors(spark, odd_dir)
        )
    ]
    mllib_model = NaiveBayes().fit(
        spark.createDataFrame(examples, ["label", "features"])
    )
    log_likelihoods = (
        model.terms.orderBy("term").select("log_likelihoods.*").toPandas().to_numpy()
    )
    assert [*model.log_priors.values()] == pytest.approx(mllib_model.pi.toArray())
    assert log_likelihoods.T == pytest.approx(mllib_model.theta.toArray())


def test_jointly_trained_models_match_individually_trained_models(spark):
    configs = [
        DEFAULT_CONFIG,
        ModelConfig(min_df=2, smoothing=0.5),
        ModelConfig(min_df=2, smoothing=7),
    ]
    subset_filters = [F.lit(True), F.col("row_id") < 40]
    scorer = Scorer(
        *train_models(stage_corpus(documents(spark)), configs, subset_filters)
    )
    scored_df = scorer.score_each(
        analyze(create_texts_df(spark)), {f"m{i}": i for i in range(6)}
    ).cache()
    reference_models = (
        by_hand.NaiveBayes(subset, config.min_df, config.smoothing)
        for config in configs
        for subset in (DOCUMENTS, DOCUMENTS[:40])
    )
    for i, model in enumerate(reference_models):
        actual_df = scored_df.select("text_id", f"m{i}.*").drop("n_known")
        assert_same_rows(actual_df, compute_expected_scores(model))


def test_terms_require_four_distinct_doc_ids_and_ties_predict_negative(spark):
    labelled_docs = [(n, "positive", "good") for n in range(4)]
    labelled_docs += [(n, "negative", "bad") for n in range(4)]
    labelled_docs += [(n, label, "rare") for n in range(3) for label in LABELS]
    model = train(documents(spark, labelled_docs))
    term_stats_df = model.terms.select("term", "df", "idf")
    assert rows(term_stats_df) == [("bad", 4, 3.5), ("good", 4, 3.5), ("rare", 3, None)]
    scored_df = Scorer(model).classify(
        create_texts_df(spark, ["good rare", "good bad", None])
    )
    expected = [(0, 1, "positive"), (1, 2, "negative"), (2, 0, "negative")]
    assert rows(scored_df.select("text_id", "n_known", "sentiment")) == expected


@pytest.mark.parametrize(
    "settings",
    [{}, {"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_LIMIT_SETTING: 200}],
    ids=["broadcast", "shuffled"],
)
def test_duplicate_and_null_ids_count_once_in_document_frequency(spark, settings):
    labelled_docs = DOCUMENTS + [(None, "positive", "good good orphan")] * 5
    labelled_docs += [(7, "negative", "bad rainy")] * 20
    labelled_docs += [
        (90, "negative", None),
        (91, "positive", ""),
        (92, "positive", "unheard"),
    ]
    reference_model = by_hand.NaiveBayes(labelled_docs)
    configs = {
        "standard": DEFAULT_CONFIG,
        "unstemmed": ModelConfig(analyzer=Analyzer(stem=False)),
    }
    corpus_df = documents(spark, labelled_docs)
    with temporary_settings(spark, settings):
        model = train(corpus_df)
        comparison_rows = rows(
            compare_configs(corpus_df, corpus_df, configs).drop("n_predicted_positive")
        )
    assert dict(rows(model.terms.select("term", "df"))) == reference_model.df
    assert rows(model.terms.where("term = 'orphan'").select("tf_sums.*")) == [
        (0.0, 0.0)
    ]
    scored_df = (
        Scorer(model).classify(create_texts_df(spark)).drop("n_copies", "n_known")
    )
    assert_same_rows(scored_df, compute_expected_scores(reference_model))
    n_correct = sum(
        reference_model.sentiment(body) == label for _, label, body in labelled_docs
    )
    assert comparison_rows[0] == (
        "standard",
        len(reference_model.df),
        len(reference_model.idf),
        len(labelled_docs),
        n_correct,
    )


def test_training_does_not_shuffle_one_row_per_token(spark):
    body = " ".join(f"{letter}x" for letter in "abcdefghijklmnopqrst")
    corpus_df = documents(spark, [(n, LABELS[n % 2], body) for n in range(500)])
    with counted(spark) as metrics:
        assert train(corpus_df).totals.n_kept_terms == 20
    assert 500 <= metrics["rows_shuffled"] < 3 * 500


def test_comparing_analyzers_scans_documents_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    corpus_df = documents(spark)
    configs = {
        "standard": DEFAULT_CONFIG,
        "negations": ModelConfig(analyzer=Analyzer(negations=True)),
    }
    assert (
        len(
            rows(
                compare_configs(
                    corpus_df.mapInArrow(count_rows, corpus_df.schema),
                    corpus_df,
                    configs,
                )
            )
        )
        == 2
    )
    assert rows_read.value == len(DOCUMENTS)


def test_classify_deduplicates_rows_without_changing_scores(spark, model):
    texts_df = create_texts_df(spark)
    actual_df = Scorer(model).classify(
        texts_df.union(texts_df).union(texts_df), keep=["terms"]
    )
    expected_df = (
        Scorer(model)
        .classify(texts_df, keep=["terms"])
        .withColumn("n_copies", F.lit(3))
    )
    assert_same_rows(actual_df, expected_df)


def test_scorer_rejects_models_with_different_analyzers(model):
    with pytest.raises(ValueError, match="same labels and analyzer"):
        Scorer(model, replace(model, recipe=ModelConfig(analyzer=Analyzer(stem=False))))


def test_save_and_load_preserves_config_and_scores(spark, tmp_path):
    config = ModelConfig(
        2, 0.5, "log_idf", (*LABELS, "unused"), Analyzer(negations=True, pairs=True)
    )
    trained = train(documents(spark), config)
    save_model(trained, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert (loaded.recipe, loaded.totals) == (config, trained.totals)
    assert_same_rows(
        Scorer(loaded).classify(create_texts_df(spark)),
        Scorer(trained).classify(create_texts_df(spark)),
    )


def test_unicode_word_model_treats_single_ideographs_as_terms(spark, tmp_path):
    extra_docs = [("positive", "好天"), ("negative", "雨天 re:act")] * 4
    corpus_docs = samples.corpus_docs()
    corpus_docs += [
        (-n, 500 + n, text, [label], START)
        for n, (label, text) in enumerate(extra_docs, 1)
    ]
    messages = [
        (n, None, body, None, START)
        for n, body in enumerate([*BODIES, "天好", "re:act"])
    ]
    data_dir = samples.write_tables(
        tmp_path, corpus_docs=corpus_docs, messages=messages
    )
    reference_model = by_hand.NaiveBayes.of_table(
        corpus_docs, split=by_hand.unicode_words
    )
    assert {"好", "re:act"} <= set(reference_model.idf)
    assert_same_rows(
        score_with_unicode_words(spark, data_dir).drop("n_known", "sentiment"),
        [
            (n, *(reference_model.score(body, label) for label in LABELS))
            for n, _, body, _, _ in messages
        ],
    )


def test_hashed_model_stores_bucket_ids_instead_of_terms(spark, tmp_path):
    save_model(
        train(documents(spark), ModelConfig(analyzer=Analyzer(n_slots=16))),
        str(tmp_path),
    )
    bucket_ids = {
        term for (term,) in rows(load_parameters(spark, str(tmp_path)).select("term"))
    }
    assert bucket_ids and bucket_ids <= set(map(str, range(16)))


@pytest.mark.parametrize(
    "recipe", [DEFAULT_CONFIG, replace(DEFAULT_CONFIG, weighting="counts")]
)
def test_overlapping_incremental_updates_match_full_retraining(spark, tmp_path, recipe):
    for first_id, last_id in [(0, 9), (5, 54), (50, 69)]:
        batch_df = documents(spark).where(F.col("row_id").between(first_id, last_id))
        update_model(batch_df, str(tmp_path), recipe)
    updated = load_model(spark, str(tmp_path))
    retrained = train(documents(spark), recipe)
    assert_same_rows(updated.terms, retrained.terms)
    assert updated.log_priors == retrained.log_priors
    assert load_model(spark, str(tmp_path), version=1).totals.n_docs == 10


def test_update_rejects_model_without_training_state(spark, saved_model):
    with pytest.raises(ValueError, match="state that updates need"):
        update_model(documents(spark), saved_model)


def test_cross_validation_does_not_leak_held_out_labels(spark):
    def score_first_fold(labelled_docs):
        scored_df = cross_validate(
            stage_corpus(documents(spark, labelled_docs)), {"result": DEFAULT_CONFIG}
        )
        return scored_df.where("fold = 0").select("row_id", "result.*")

    relabelled_docs = [
        (n, label if n % 5 else "positive", text) for n, label, text in DOCUMENTS
    ]
    assert_same_rows(score_first_fold(relabelled_docs), score_first_fold(DOCUMENTS))


@pytest.mark.parametrize(
    "settings",
    [{"min_df": 0}, {"smoothing": 0}, {"weighting": "bm25"}, {"labels": ("only",)}],
)
def test_rejects_invalid_model_config(settings):
    with pytest.raises(ValueError):
        ModelConfig(**settings)
