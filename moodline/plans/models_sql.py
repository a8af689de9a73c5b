"""The training and scoring queries in DuckDB SQL."""

from moodline.plans.corpus_sql import labelled_documents
from moodline.plans.inputs_sql import (
    DELIVERED_CORPUS,
    DISTINCT_STREAM_MESSAGES,
    FIRST_DELIVERY,
    MESSAGES,
    SCORED_MESSAGES,
    XML_CORPUS,
    label_scores,
    period_start,
    scoring_query,
    single_model_texts,
    sentiment_predictions,
    with_model,
    with_texts,
)

MODEL_PARAMETERS = f"""{with_model(XML_CORPUS)}
    SELECT label, term, term_id, idf, log_likelihood, log_prior FROM parameters"""

MESSAGE_SCORES = f"""
    SELECT message_id, n_known, score_negative, score_positive, sentiment
    FROM ({SCORED_MESSAGES})"""

THREE_CLASS_SCORES = f"""
    SELECT message_id, sentiment, best_score
    FROM ({scoring_query(single_model_texts(labelled_documents(("negative", "neutral", "positive"))), MESSAGES)})"""

HOURLY_MESSAGES = f"""
    SELECT shard_id, sequence_no, line_no, {period_start("arrived_at", 3600)} AS arrival_hour, posted_at,
        sentiment
    FROM ({scoring_query(XML_CORPUS, DISTINCT_STREAM_MESSAGES)})"""

UPDATED_PARAMETERS = f"""{with_model(DELIVERED_CORPUS)}
    SELECT label, term, term_id, idf, log_likelihood, log_prior,
        term NOT IN (SELECT unnest(terms) FROM ({FIRST_DELIVERY})) AS is_new
    FROM parameters"""

RESCORED_MESSAGES = f"""
    SELECT message_id, later.sentiment, nullif(earlier.sentiment, later.sentiment)
        AS previous_sentiment, IF(previous_sentiment IS NULL, 1, 2) AS model_version
    FROM ({scoring_query(FIRST_DELIVERY, MESSAGES)}) earlier
    JOIN ({SCORED_MESSAGES}) later USING (message_id)"""


def _em_iteration_ctes(step: int) -> str:
    previous_ctes = (
        ("priors", "parameters")
        if step == 1
        else (f"priors_{step - 1}", f"terms_{step - 1}")
    )
    return f""",
        soft_{step} AS MATERIALIZED (
            SELECT key, label, odds / sum(odds) OVER (PARTITION BY key) AS probability
            FROM (
                SELECT *, exp(score - max(score) OVER (PARTITION BY key)) AS odds
                FROM ({label_scores(*previous_ctes)}) WHERE n_known > 0
            )
        ),
        priors_{step} AS MATERIALIZED (
            SELECT 0 AS model, label, ln((sum(n) + 1) / sum(sum(n) + 1) OVER ()) AS log_prior
            FROM (
                SELECT label, 1 AS n FROM training
                UNION ALL SELECT label, probability FROM soft_{step}
            ) GROUP BY label
        ),
        terms_{step} AS MATERIALIZED (
            SELECT model, label, term, mass + coalesce(added, 0) AS grown,
                ln(grown / sum(grown) OVER (PARTITION BY label)) AS log_likelihood
            FROM parameters LEFT JOIN (
                SELECT label, term, sum(weight * probability) AS added
                FROM weights JOIN soft_{step} USING (key) GROUP BY ALL
            ) USING (label, term)
        )"""


ADAPTED_SCORES = f"""{with_texts(DELIVERED_CORPUS, MESSAGES)} {"".join(map(_em_iteration_ctes, range(1, 6)))}
    SELECT message_id, score_negative, score_positive, sentiment
    FROM ({sentiment_predictions(label_scores("priors_5", "terms_5"))})"""
