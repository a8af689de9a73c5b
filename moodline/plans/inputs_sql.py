"""DuckDB SQL building blocks: time helpers, the corpora and a full Naive Bayes implementation.

A query may need several models, so training documents and texts have a `model` column,
and the settings table has one row per model.
"""

from moodline.plans.corpus_sql import XML_DOCUMENTS, labelled_documents
from moodline.plans.feeds_sql import PARSED_MESSAGES
from moodline.plans.text_sql import with_terms

LABEL_COUNTS = """count(*) FILTER (sentiment = 'positive') AS n_positive,
    count(*) FILTER (sentiment = 'negative') AS n_negative"""

DEFAULT_HYPERPARAMETERS = "4 AS min_df, 1 AS smoothing, 'ratio_idf' AS weighting"
SINGLE_MODEL_SETTINGS = f"SELECT 0 AS model, {DEFAULT_HYPERPARAMETERS}"


def period_start(timestamp: str, seconds: int, offset: str = "0") -> str:
    """Return SQL that floors `timestamp` to an epoch-aligned period and adds `offset` periods."""
    micros = f"{seconds * 1_000_000}::BIGINT"
    start = f"epoch_us({timestamp}) - (epoch_us({timestamp}) % {micros} + {micros}) % {micros}"
    return f"timezone('UTC', make_timestamp({start} + {offset} * {micros}))"


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of `timestamp`."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def explode_sliding_windows(source_sql: str, timestamp: str, slide_seconds: int) -> str:
    """Return SQL that explodes each row into its six sliding windows, identified by `window_end`."""
    return f"SELECT *, {period_start(timestamp, slide_seconds, 'unnest(range(1, 7))')} AS window_end FROM ({source_sql})"


def single_model_texts(source_sql: str) -> str:
    """Return SQL that adds `terms` and a constant `model` ID, for single-model queries."""
    return with_terms(f"SELECT *, 0 AS model FROM ({source_sql})")


def _term_weights(texts_table: str) -> str:
    return f"""
        SELECT *, CASE weighting
            WHEN 'ratio_idf' THEN tf * idf WHEN 'log_idf' THEN tf * ln(idf)
            WHEN 'counts' THEN n_occurrences ELSE 1
        END AS weight
        FROM (
            SELECT model, key, term, idf, weighting, count(*) AS n_occurrences,
                count(*) / sum(count(*)) OVER (PARTITION BY key) AS tf
            FROM (SELECT model, key, unnest(terms) AS term FROM {texts_table})
            JOIN vocabulary USING (model, term)
            WHERE idf IS NOT NULL
            GROUP BY model, key, term, idf, weighting
        )"""


def with_model(training_sql: str, settings_sql: str = SINGLE_MODEL_SETTINGS) -> str:
    """Build a WITH clause for `training`, `vocabulary`, `features`, `priors` and `parameters`."""
    return f"""
        WITH settings AS MATERIALIZED ({settings_sql}),
        training AS MATERIALIZED (SELECT *, row_number() OVER () AS key FROM ({training_sql})),
        sizes AS (
            SELECT model, count(*) AS n_train, count(DISTINCT label) AS n_labels
            FROM training GROUP BY model
        ),
        vocabulary AS MATERIALIZED (
            SELECT *, CASE WHEN df >= min_df THEN n_train / df END AS idf,
                row_number() OVER (PARTITION BY model ORDER BY term) - 1 AS term_id
            FROM (
                SELECT model, term, count(DISTINCT doc_id) AS df, count(*) AS n_uses
                FROM (SELECT model, doc_id, unnest(terms) AS term FROM training) GROUP BY ALL
            ) JOIN sizes USING (model) JOIN settings USING (model)
        ),
        features AS ({_term_weights("training")}),
        priors AS (
            SELECT model, label, ln((n + smoothing) / (n_train + smoothing * n_labels)) AS log_prior
            FROM (SELECT model, label, count(*) AS n FROM training GROUP BY ALL)
            JOIN sizes USING (model) JOIN settings USING (model)
        ),
        parameters AS (
            SELECT model, label, term, term_id, df, idf, log_prior,
                coalesce(total, 0) + smoothing AS mass,
                ln(mass / sum(mass) OVER (PARTITION BY model, label)) AS log_likelihood
            FROM vocabulary JOIN priors USING (model)
            LEFT JOIN (
                SELECT model, label, term, sum(weight) AS total
                FROM features JOIN training USING (model, key) GROUP BY ALL
            ) USING (model, label, term)
        )"""


def with_texts(
    training_sql: str, texts_sql: str, settings_sql: str = SINGLE_MODEL_SETTINGS
) -> str:
    """Extend the `with_model` clause with the `texts` and `weights` CTEs."""
    return f"""{with_model(training_sql, settings_sql)},
        texts AS MATERIALIZED (SELECT *, row_number() OVER () AS key FROM ({texts_sql})),
        weights AS MATERIALIZED ({_term_weights("texts")})"""


def label_scores(
    priors_table: str = "priors", parameters_table: str = "parameters"
) -> str:
    """Return SQL that computes a `score` per label for each row in `texts`."""
    return f"""
        SELECT model, key, label, log_prior + coalesce(evidence, 0) AS score, n_known
        FROM (SELECT model, key FROM texts) JOIN {priors_table} USING (model)
        LEFT JOIN (
            SELECT key, label, sum(weight * log_likelihood) AS evidence,
                sum(n_occurrences)::BIGINT AS n_known
            FROM weights JOIN {parameters_table} USING (model, term) GROUP BY ALL
        ) USING (key, label)"""


def sentiment_predictions(scores_sql: str = label_scores()) -> str:
    """Return SQL that adds `n_known`, the scores and the predicted `sentiment` to `texts`."""
    return f"""
        SELECT * REPLACE (coalesce(n_known, 0) AS n_known)
        FROM texts LEFT JOIN (
            SELECT key, max(n_known) AS n_known,
                max(score) FILTER (label = 'negative') AS score_negative,
                max(score) FILTER (label = 'positive') AS score_positive,
                max(score) AS best_score,
                first(label ORDER BY round(score, 9) DESC, label) AS sentiment
            FROM ({scores_sql}) GROUP BY key
        ) USING (key)"""


def scoring_query(
    training_sql: str, texts_sql: str, settings_sql: str = SINGLE_MODEL_SETTINGS
) -> str:
    """Build a complete query that trains each model and predicts the sentiment of its texts."""
    return (
        f"{with_texts(training_sql, texts_sql, settings_sql)} {sentiment_predictions()}"
    )


DELIVERED_CORPUS = single_model_texts(labelled_documents())
FIRST_DELIVERY = single_model_texts(
    f"{labelled_documents()} QUALIFY added_at = min(added_at) OVER ()"
)
XML_CORPUS = single_model_texts(XML_DOCUMENTS)
MESSAGES = single_model_texts("FROM messages")
STREAM_MESSAGES = single_model_texts(f"FROM ({PARSED_MESSAGES}) WHERE outcome = 'ok'")
DISTINCT_STREAM_MESSAGES = f"SELECT DISTINCT * FROM ({STREAM_MESSAGES})"
SCORED_MESSAGES = scoring_query(DELIVERED_CORPUS, MESSAGES)
