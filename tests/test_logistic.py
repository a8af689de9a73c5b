"""Tests for the logistic regression model, evaluated on held-out documents."""

import numpy as np

from moodline.models.logistic import classify_logistic, train_logistic
from moodline.plans.evaluation_sql import HOLDOUT_REPORT
from moodline.plans.models import logistic_sentiment_model
from moodline.storage.versions import read_table
from tests import by_hand, samples
from tests.compare import assert_same_rows, rows, run_sql


def test_performs_on_par_with_naive_bayes_and_beats_constant_baseline(
    spark, medium_dir
):
    predictions = rows(logistic_sentiment_model(spark, medium_dir))
    _, labels, probabilities, sentiments = map(np.array, zip(*predictions))
    naive_bayes_accuracy = run_sql(HOLDOUT_REPORT, medium_dir)["accuracy"][0].as_py()
    is_positive = labels == "positive"
    assert np.mean(sentiments == labels) >= naive_bayes_accuracy - 0.02
    assert np.mean((probabilities - is_positive) ** 2) < np.var(is_positive)


def test_documents_with_identical_terms_get_equal_probabilities(spark, odd_dir):
    bodies = {row_id: body for row_id, _, body, _, _ in samples.corpus_docs()}
    probability_by_terms = {}
    for row_id, _, p_positive, sentiment in rows(
        logistic_sentiment_model(spark, odd_dir)
    ):
        assert 0 <= p_positive <= 1 and (sentiment == "positive") == (p_positive > 0.5)
        assert (
            probability_by_terms.setdefault(
                tuple(by_hand.terms(bodies[row_id])), p_positive
            )
            == p_positive
        )
    assert () in probability_by_terms


def test_empty_training_set_gives_uniform_probabilities(spark, tmp_path):
    data_dir = samples.write_tables(tmp_path, corpus_docs=samples.corpus_docs())
    probabilities_df = (
        logistic_sentiment_model(spark, data_dir).select("p_positive").distinct()
    )
    assert_same_rows(probabilities_df, [(0.5,)])


def test_single_label_model_predicts_smoothed_prior_and_stores_only_corpus_terms(
    spark, tmp_path
):
    documents_df = spark.createDataFrame(
        4 * [("positive", "good day")], "label string, body string"
    )
    train_logistic(documents_df, str(tmp_path))
    assert rows(read_table(spark, str(tmp_path))) == [("dai", 0.0), ("good", 0.0)]
    scored_df = classify_logistic(documents_df.limit(1), str(tmp_path))
    assert_same_rows(scored_df.select("p_positive"), [(5 / 6,)])
