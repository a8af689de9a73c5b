"""Check that approximate queries match brute-force results within their error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from moodline.plans import estimates, models, reports
from moodline.reports.themes import cluster_texts
from tests import by_hand
from tests.compare import rows, read_table_rows


@pytest.fixture(scope="module", params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def messages(data_dir) -> list[tuple]:
    return read_table_rows(data_dir, "messages")


@pytest.fixture(scope="module")
def exact(data_dir) -> by_hand.NaiveBayes:
    return by_hand.NaiveBayes.of_table(read_table_rows(data_dir, "corpus_docs"))


def group_bodies_by_day(messages) -> dict:
    bodies_by_day = defaultdict(list)
    for _, _, body, _, arrived_at in messages:
        bodies_by_day[arrived_at.date()].append(body)
    return dict(sorted(bodies_by_day.items()))


def test_vocabulary_sizes_are_within_five_percent(spark, data_dir, messages):
    actual = rows(estimates.approx_vocabulary_size(spark, data_dir))
    bodies_by_day = group_bodies_by_day(messages)
    cumulative_terms = set()
    assert [row[:2] for row in actual] == [
        (day, len(bodies)) for day, bodies in bodies_by_day.items()
    ]
    for day, _, n_daily_terms, n_total_terms in actual:
        terms = {term for body in bodies_by_day[day] for term in by_hand.terms(body)}
        cumulative_terms |= terms
        assert (n_daily_terms, n_total_terms) == pytest.approx(
            (len(terms), len(cumulative_terms)), rel=0.05, abs=2
        )


def test_finds_all_frequent_terms_with_bounded_count_error(
    spark, data_dir, messages, exact
):
    true_counts = defaultdict(Counter)
    for _, _, body, _, _ in messages:
        true_counts[exact.sentiment(body)].update(by_hand.terms(body))
    actual = {
        row[:2]: row[2:]
        for row in rows(estimates.approx_frequent_terms(spark, data_dir))
    }
    for (sentiment, term), (n_estimated, n_total) in actual.items():
        assert n_total == true_counts[sentiment].total()
        assert true_counts[sentiment][term] >= 0.004 * n_total
        assert abs(true_counts[sentiment][term] - n_estimated) <= 0.001 * n_total
    for sentiment, counts in true_counts.items():
        threshold = 0.005 * counts.total()
        assert {
            (sentiment, term) for term, n in counts.items() if n >= threshold
        } <= set(actual)


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir, messages):
    delays = defaultdict(list)
    for _, feed, _, posted_at, arrived_at in messages:
        if posted_at:
            delays[feed].append((arrived_at - posted_at) // timedelta(milliseconds=1))
    actual = rows(estimates.approx_delay_quantiles(spark, data_dir))
    assert len(actual) == 3 * len(delays)
    for feed, percentile, n, quantile_ms in actual:
        assert n == len(delays[feed]) and quantile_ms in delays[feed]
        assert (
            sum(delay <= quantile_ms for delay in delays[feed])
            >= (percentile - 0.5) / 100 * n - 1
        )
        assert (
            sum(delay < quantile_ms for delay in delays[feed])
            <= (percentile + 0.5) / 100 * n + 1
        )


def test_ten_percent_sample_estimates_daily_sentiment_share(
    spark, data_dir, messages, exact
):
    actual = rows(estimates.sampled_sentiment_share(spark, data_dir))
    bodies_by_day = group_bodies_by_day(messages)
    assert [row[:2] for row in actual] == [
        (day, len(bodies)) for day, bodies in bodies_by_day.items()
    ]
    for day, n_messages, n_sampled, share in actual:
        true_share = np.mean(
            [exact.sentiment(body) == "positive" for body in bodies_by_day[day]]
        )
        assert abs(n_sampled - n_messages / 10) <= 5 * math.sqrt(n_messages / 10) + 5
        assert (
            abs(share - true_share) <= 2.5 / math.sqrt(n_sampled)
            if n_sampled
            else share is None
        )


def test_feature_hashing_changes_few_predictions(spark, data_dir, messages, exact):
    predictions = dict(rows(models.hashed_feature_model(spark, data_dir)))
    assert len(predictions) == len(messages)
    n_changed = sum(
        predictions[message_id] != exact.sentiment(body)
        for message_id, _, body, _, _ in messages
    )
    assert n_changed <= max(1, 0.02 * len(messages))


def test_clusters_converge_and_report_exact_cosine_similarities(
    spark, data_dir, messages, exact
):
    term_sets = {
        message_id: frozenset(exact.weights(body))
        for message_id, _, body, _, _ in messages
        if exact.weights(body) and exact.sentiment(body) == "negative"
    }
    message_ids, cluster_ids, similarities = zip(
        *rows(reports.cluster_negative_messages(spark, data_dir))
    )
    assert sorted(message_ids) == sorted(term_sets) and set(cluster_ids) == set(
        range(8)
    )
    assert len({*zip(map(term_sets.get, message_ids), cluster_ids)}) == len(
        {*term_sets.values()}
    )

    def normalize_rows(matrix):
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    vectors = normalize_rows(
        np.array(
            [[term in term_sets[key] for term in exact.idf] for key in message_ids]
        )
    )
    cosines = vectors @ normalize_rows(np.eye(8)[list(cluster_ids)].T @ vectors).T
    assigned_cosines = cosines[range(len(message_ids)), cluster_ids]
    assert similarities == pytest.approx(assigned_cosines)
    assert np.mean(cosines.max(axis=1) <= assigned_cosines + 1e-6) >= 0.95


@pytest.mark.parametrize(("n_distinct", "n_themes"), [(0, 0), (2, 2), (9, 4)])
def test_no_cluster_is_empty_while_another_can_be_split(spark, n_distinct, n_themes):
    texts = [(n, [*"abcd", f"own{n % n_distinct}"]) for n in range(3 * n_distinct)]
    clusters = cluster_texts(
        spark.createDataFrame(texts, "text_id long, terms array<string>"), k=4
    )
    cluster_sizes = rows(clusters.members.groupBy("cluster_id").count())
    assert len(cluster_sizes) == n_themes
    assert (
        rows(clusters.leading_terms(1).select("cluster_id", "n_messages"))
        == cluster_sizes
    )
