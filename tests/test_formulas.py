"""Check reports against textbook formulas implemented in plain Python, independently of SQL."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations, product
from statistics import fmean

import pytest

from moodline.plans.catalog import QUERIES
from moodline.session import run_concurrently
from tests import samples
from tests.by_hand import LABELS, NaiveBayes, terms
from tests.compare import assert_same_rows, rows
from tests.samples import timestamp_at

DOCUMENTS = [
    (n, n, text, [label if n % 7 else LABELS[n % 2]], timestamp_at(n % 3 * 86_400))
    for n, (label, text) in enumerate(samples.generate_labelled_texts(90, 5))
]
MESSAGES = [
    (
        n,
        "feed",
        text,
        None,
        timestamp_at(
            600 + 3600 * (30 if label == "negative" and n % 2 else 20 + n % 5)
        ),
    )
    for n, (label, text) in enumerate(samples.generate_labelled_texts(400, 6))
]
MODEL = NaiveBayes.of_table(DOCUMENTS)
QUERY_NAMES = (
    "cross_validate_model roc_curve calibration_table learning_curve term_drift term_chi_square "
    "explain_predictions trending_terms sentiment_shift_alerts semi_supervised_model "
    "propagate_tag_polarity"
).split()


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list[tuple]]:
    tmp_dir = tmp_path_factory.mktemp("formulas")
    data_dir = samples.write_tables(tmp_dir, corpus_docs=DOCUMENTS, messages=MESSAGES)
    actions = (
        lambda name=name: QUERIES[name](spark, data_dir).toArrow()
        for name in QUERY_NAMES
    )
    return dict(zip(QUERY_NAMES, run_concurrently(spark, *actions)))


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def compute_score_margins(results) -> list[tuple[float, bool]]:
    predictions = results["cross_validate_model"].to_pylist()
    return [
        (r["score_positive"] - r["score_negative"], r["label"] == "positive")
        for r in predictions
    ]


def test_roc_auc_equals_fraction_of_correctly_ranked_pairs(results):
    score_bins = group_by_key(
        (label, math.floor(100 * margin))
        for margin, label in compute_score_margins(results)
    )
    auc = fmean(
        (a > b) + (a == b) / 2 for a, b in product(score_bins[True], score_bins[False])
    )
    expected = []
    for threshold in {*score_bins[True], *score_bins[False]}:
        tp, fp = (
            sum(score_bin >= threshold for score_bin in score_bins[label])
            for label in (True, False)
        )
        expected.append(
            (threshold, tp, fp, tp / len(score_bins[1]), fp / len(score_bins[0]), auc)
        )
    assert_same_rows(results["roc_curve"], expected)


def test_calibration_compares_probabilities_with_outcomes(results):
    outcomes = [
        (1 / (1 + math.exp(-margin)), label)
        for margin, label in compute_score_margins(results)
    ]
    bins = group_by_key((min(int(10 * pair[0]), 9), pair) for pair in outcomes)
    expected = [
        (bin_id, len(pairs), *map(fmean, zip(*pairs))) for bin_id, pairs in bins.items()
    ]
    assert_same_rows(results["calibration_table"], expected)


def test_learning_curve_evaluates_each_day_with_model_trained_on_prior_days(results):
    expected = []
    for cutoff in (timestamp_at(86_400), timestamp_at(2 * 86_400)):
        train_rows = [row for row in DOCUMENTS if row[4] < cutoff]
        model = NaiveBayes.of_table(train_rows)
        is_correct = [
            [model.sentiment(row[2])] == row[3] for row in DOCUMENTS if row[4] == cutoff
        ]
        expected.append(
            (
                cutoff.date(),
                len(train_rows),
                len(model.idf),
                len(is_correct),
                sum(is_correct),
            )
        )
    assert_same_rows(results["learning_curve"], expected)


def test_term_drift_equals_jensen_shannon_divergence(results):
    def normalize_counts(counts: Counter, weight: float = 1) -> Counter:
        return Counter(
            {term: weight * n / counts.total() for term, n in counts.items()}
        )

    def entropy(distribution: Counter) -> float:
        return -sum(p * math.log2(p) for p in distribution.values())

    train_counts = Counter(term for row in DOCUMENTS for term in terms(row[2]))
    expected = []
    for day, bodies in group_by_key(
        (row[4].date(), row[2]) for row in MESSAGES
    ).items():
        daily_counts = Counter(term for body in bodies for term in terms(body))
        mean_entropy = (
            entropy(normalize_counts(train_counts))
            + entropy(normalize_counts(daily_counts))
        ) / 2
        mixture_entropy = entropy(
            normalize_counts(train_counts, 0.5) + normalize_counts(daily_counts, 0.5)
        )
        expected.append((day, daily_counts.total(), mixture_entropy - mean_entropy))
    assert_same_rows(results["term_drift"], expected)


def test_chi_square_matches_contingency_table_formula(results):
    label_counts = Counter(row[3][0] for row in DOCUMENTS)
    expected = []
    for term in MODEL.idf:
        observed = Counter((term in terms(row[2]), row[3][0]) for row in DOCUMENTS)
        statistic = 0.0
        for has_term, label in product((True, False), LABELS):
            expected_count = (
                sum(observed[has_term, cls] for cls in LABELS)
                * label_counts[label]
                / len(DOCUMENTS)
            )
            statistic += (
                observed[has_term, label] - expected_count
            ) ** 2 / expected_count
        expected.append(
            (term, observed[True, "positive"], observed[True, "negative"], statistic)
        )
    assert_same_rows(results["term_chi_square"], expected)


def test_explanations_list_top_contributing_terms(results):
    def log_likelihood_ratio(term: str, label: str) -> float:
        log_likelihoods = {
            cls: math.log(MODEL.masses[cls][term] / MODEL.totals[cls]) for cls in LABELS
        }
        return 2 * log_likelihoods[label] - sum(log_likelihoods.values())

    expected = []
    for message_id, _, body, *_ in MESSAGES:
        label = MODEL.sentiment(body)
        contributions = [
            (term, weight * log_likelihood_ratio(term, label))
            for term, weight in MODEL.weights(body).items()
        ]
        ranked = sorted(
            (p for p in contributions if p[1] > 5e-7),
            key=lambda p: (-round(p[1], 6), p[0]),
        )
        expected += [
            (message_id, rank, label, *pair) for rank, pair in enumerate(ranked[:3], 1)
        ]
    assert_same_rows(results["explain_predictions"], expected)


def test_trending_terms_are_ranked_by_hour_over_hour_growth(results):
    pairs = (
        ((row[4], term), row[2]) for row in MESSAGES for term in set(terms(row[2]))
    )
    bodies_by_hour_term = group_by_key(pairs)
    trends_by_hour = defaultdict(list)
    for (hour, term), bodies in bodies_by_hour_term.items():
        n_previous = len(bodies_by_hour_term.get((hour - timedelta(hours=1), term), []))
        n_positive = sum(MODEL.sentiment(body) == "positive" for body in bodies)
        if (n := len(bodies)) > n_previous:
            trends_by_hour[hour].append(
                (term, n, n_previous, (n + 1) / (n_previous + 1), n_positive)
            )
    expected = [
        (hour, rank, *row)
        for hour, trends in trends_by_hour.items()
        for rank, row in enumerate(
            sorted(trends, key=lambda r: (-r[3], -r[1], r[0]))[:10], 1
        )
    ]
    assert_same_rows(results["trending_terms"], expected)


def test_only_negative_sentiment_spike_triggers_down_alert(results):
    alerts_by_hour = {row[0]: row for row in rows(results["sentiment_shift_alerts"])}
    last_hour = max(alerts_by_hour)
    positive_flags = group_by_key(
        (row[4] == last_hour, MODEL.sentiment(row[2]) == "positive") for row in MESSAGES
    )
    current_share = fmean(positive_flags[True])
    baseline_share = fmean(positive_flags[False])
    z_score = (current_share - baseline_share) / math.sqrt(
        baseline_share * (1 - baseline_share) / len(positive_flags[True])
    )
    assert_same_rows(
        [alerts_by_hour.pop(last_hour)],
        [
            (
                last_hour,
                len(positive_flags[True]),
                current_share,
                baseline_share,
                z_score,
                "down",
            )
        ],
    )
    assert alerts_by_hour[min(alerts_by_hour)][3:] == (None, None, "none")
    assert "down" not in {row[-1] for row in alerts_by_hour.values()}


def test_soft_labels_are_recomputed_in_each_of_five_em_iterations(results):
    current_model = MODEL
    for _ in range(5):
        next_model = NaiveBayes.of_table(DOCUMENTS)
        for body in (row[2] for row in MESSAGES if MODEL.weights(row[2])):
            joint_probs = {
                label: math.exp(current_model.score(body, label)) for label in LABELS
            }
            for label in LABELS:
                posterior = joint_probs[label] / sum(joint_probs.values())
                next_model.sizes[label] += posterior
                for term, weight in MODEL.weights(body).items():
                    next_model.masses[label][term] += posterior * weight
                    next_model.totals[label] += posterior * weight
        current_model = next_model
    expected = [
        (
            message_id,
            *(current_model.score(body, label) for label in LABELS),
            current_model.sentiment(body),
        )
        for message_id, _, body, *_ in MESSAGES
    ]
    assert_same_rows(results["semi_supervised_model"], expected)


def test_polarity_propagates_between_cooccurring_tags(results):
    tagged_bodies = [
        ({w for w in row[2].lower().split() if w[0] == "#"}, row[2]) for row in MESSAGES
    ]
    sentiments_by_tag = group_by_key(
        (tag, MODEL.sentiment(body)) for tags, body in tagged_bodies for tag in tags
    )
    neighbors = group_by_key(
        pair for tags, _ in tagged_bodies for pair in permutations(tags, 2)
    )
    polarity = base_polarity = {
        tag: (labels.count("positive") + 1) / (len(labels) + 2)
        for tag, labels in sentiments_by_tag.items()
    }
    for _ in range(10):
        polarity = {
            tag: (base_polarity[tag] + fmean(map(polarity.get, neighbors[tag]))) / 2
            for tag in base_polarity
        }
    expected = [
        (tag, len(set(neighbors[tag])), base_polarity[tag], polarity[tag])
        for tag in base_polarity
    ]
    assert_same_rows(results["propagate_tag_polarity"], expected)
