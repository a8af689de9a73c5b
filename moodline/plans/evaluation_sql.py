"""The evaluation queries in DuckDB SQL. Every model is trained separately on its own rows."""

from moodline.functions.text import NEGATIONS, STOP_WORDS
from moodline.plans.corpus_sql import XML_DOCUMENTS, labelled_documents
from moodline.plans.inputs_sql import (
    DEFAULT_HYPERPARAMETERS,
    DELIVERED_CORPUS,
    XML_CORPUS,
    scoring_query,
    utc_day,
    sentiment_predictions,
    with_texts,
)
from moodline.plans.text_sql import with_terms

_N_CORRECT = "count(*) FILTER (sentiment = label) AS n_correct"
_N_KEPT_TERMS = (
    "(SELECT count(idf) FROM vocabulary v WHERE v.model = s.model) AS n_kept_terms"
)


def _join_model_settings(texts: str, settings: str, condition: str = "true") -> str:
    """Build SQL that repeats each text for every model whose settings match the join condition."""
    return f"""
        SELECT t.* REPLACE (s.model AS model) FROM ({texts}) t JOIN ({settings}) s ON {condition}"""


def _with_cv_folds(settings: str) -> str:
    fold_expr = "(doc_id % 5 + 5) % 5"
    training = _join_model_settings(DELIVERED_CORPUS, settings, f"{fold_expr} != fold")
    return with_texts(
        training,
        _join_model_settings(DELIVERED_CORPUS, settings, f"{fold_expr} = fold"),
        settings,
    )


HOLDOUT_REPORT = f"""
    SELECT name AS label, n_actual, n_predicted, n_correct,
        n_correct / nullif(n_predicted, 0) AS precision_rate,
        n_correct / nullif(n_actual, 0) AS recall_rate,
        2 * n_correct / nullif(n_actual + n_predicted, 0) AS f1,
        sum(n_correct) OVER () / nullif(sum(n_actual) OVER (), 0) AS accuracy
    FROM (
        SELECT name, count(*) FILTER (label = name) AS n_actual,
            count(*) FILTER (sentiment = name) AS n_predicted,
            count(*) FILTER (label = name AND sentiment = name) AS n_correct
        FROM (SELECT unnest(['negative', 'positive']) AS name)
        LEFT JOIN ({scoring_query(XML_CORPUS, DELIVERED_CORPUS)}) ON true
        GROUP BY name
    )"""

_FOLDS = (
    f"SELECT range AS model, range AS fold, {DEFAULT_HYPERPARAMETERS} FROM range(5)"
)

FOLD_PREDICTIONS = f"""{_with_cv_folds(_FOLDS)}
    SELECT row_id, model::INT AS fold, label, score_negative, score_positive, sentiment
    FROM ({sentiment_predictions()})"""

_MARGINS = f"""
    SELECT label, score_positive - score_negative AS margin FROM ({FOLD_PREDICTIONS})
    WHERE margin IS NOT NULL"""

ROC_POINTS = f"""
    WITH steps AS (
        SELECT floor(100 * margin)::BIGINT AS threshold_step,
            count(*) FILTER (label = 'positive') AS p, count(*) FILTER (label = 'negative') AS n
        FROM ({_MARGINS}) GROUP BY ALL
    ),
    points AS (
        SELECT *, sum(p) OVER higher::BIGINT AS n_true_positive,
            sum(n) OVER higher::BIGINT AS n_false_positive,
            nullif(sum(p) OVER (), 0) AS all_p, nullif(sum(n) OVER (), 0) AS all_n
        FROM steps WINDOW higher AS (ORDER BY threshold_step DESC)
    )
    SELECT threshold_step, n_true_positive, n_false_positive,
        n_true_positive / all_p AS true_positive_rate,
        n_false_positive / all_n AS false_positive_rate,
        sum(p * (all_n - n_false_positive + n / 2)) OVER () / (all_p * all_n) AS auc
    FROM points"""

CALIBRATION_BINS = f"""
    SELECT least(floor(10 * p), 9)::INT AS bin_no, count(*) AS n_docs, avg(p) AS mean_probability,
        avg((label = 'positive')::INT) AS positive_share
    FROM (SELECT label, 1 / (1 + exp(least(-margin, 700))) AS p FROM ({_MARGINS}))
    GROUP BY ALL"""

_PARAM_GRID = """
    SELECT (smoothing * 100 + min_df) * 10 + fold AS model, *, 'ratio_idf' AS weighting
    FROM unnest([1, 10, 100]) a(smoothing), unnest([2, 4, 16]) b(min_df), range(5) c(fold)"""

GRID_RESULTS = f"""{_with_cv_folds(_PARAM_GRID)}
    SELECT *, row_number() OVER (ORDER BY n_correct DESC, min_df DESC, smoothing) = 1 AS is_best
    FROM (
        SELECT smoothing, min_df, count(key) AS n_docs, {_N_CORRECT}
        FROM settings LEFT JOIN ({sentiment_predictions()}) USING (model) GROUP BY ALL
    )"""

_WEIGHTINGS = """
    SELECT weighting AS model, 4 AS min_df, 1 AS smoothing, weighting
    FROM unnest(['ratio_idf', 'log_idf', 'counts', 'presence']) w(weighting)"""
_WEIGHTING_DATASETS = [
    _join_model_settings(texts, _WEIGHTINGS) for texts in (XML_CORPUS, DELIVERED_CORPUS)
]

WEIGHTING_RESULTS = f"""{with_texts(*_WEIGHTING_DATASETS, _WEIGHTINGS)}
    SELECT weighting, count(key) AS n_docs, {_N_CORRECT},
        count(*) FILTER (sentiment = 'positive') AS n_predicted_positive
    FROM settings LEFT JOIN ({sentiment_predictions()}) USING (model) GROUP BY ALL"""


def _apply_analyzer_variants(documents: str) -> str:
    non_negation_stop_words = tuple(
        word for word in STOP_WORDS if word not in NEGATIONS
    )
    bigrams = "list_transform(terms[2:], lambda term, i: terms[i] || ' ' || term)"
    return f"""
        WITH source AS MATERIALIZED (SELECT doc_id, label, body FROM ({documents})),
        negations AS MATERIALIZED ({with_terms("FROM source", non_negation_stop_words)})
        SELECT 'standard' AS model, * FROM ({with_terms("FROM source")})
        UNION ALL SELECT 'unstemmed', * FROM ({with_terms("FROM source", stemming=False)})
        UNION ALL SELECT 'negations', * FROM negations
        UNION ALL SELECT 'pairs', * REPLACE (terms || {bigrams} AS terms) FROM negations"""


_ANALYZERS = f"SELECT unnest(['standard', 'unstemmed', 'negations', 'pairs']) AS model, {DEFAULT_HYPERPARAMETERS}"
_ANALYZER_DATASETS = [
    _apply_analyzer_variants(documents)
    for documents in (XML_DOCUMENTS, labelled_documents())
]

ANALYZER_RESULTS = f"""{with_texts(*_ANALYZER_DATASETS, _ANALYZERS)}
    SELECT s.model AS analyzer,
        (SELECT count(*) FROM vocabulary v WHERE v.model = s.model) AS n_vocabulary,
        {_N_KEPT_TERMS}, count(key) AS n_docs, {_N_CORRECT}
    FROM settings s LEFT JOIN ({sentiment_predictions()}) USING (model) GROUP BY s.model"""

_DAILY_MODEL_SETTINGS = f"""
    SELECT DISTINCT {utc_day("added_at")} AS model, {DEFAULT_HYPERPARAMETERS} FROM ({labelled_documents()})"""
_DAILY_TRAIN_TEST_SETS = [
    _join_model_settings(
        DELIVERED_CORPUS,
        _DAILY_MODEL_SETTINGS,
        f"{utc_day('added_at')} {operator} s.model",
    )
    for operator in ("<", "=")
]

LEARNING_CURVE = f"""{with_texts(*_DAILY_TRAIN_TEST_SETS, _DAILY_MODEL_SETTINGS)}
    SELECT s.model AS delivery_day, n_train, {_N_KEPT_TERMS}, count(*) AS n_test, {_N_CORRECT}
    FROM sizes s JOIN ({sentiment_predictions()}) USING (model) GROUP BY s.model, n_train"""
