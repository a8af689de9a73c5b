"""The diagnostic queries in DuckDB SQL."""

from moodline.plans.inputs_sql import (
    DELIVERED_CORPUS,
    MESSAGES,
    SCORED_MESSAGES,
    XML_CORPUS,
    scoring_query,
    utc_day,
    sentiment_predictions,
    with_texts,
)

_MODEL_CTES = f"""{with_texts(DELIVERED_CORPUS, MESSAGES)},
    ratios AS (
        SELECT own.label, own.term, own.df, own.log_likelihood - other.log_likelihood AS log_ratio
        FROM parameters own JOIN parameters other ON own.term = other.term
        WHERE own.label != other.label AND own.idf IS NOT NULL
    ),
    uses AS (
        SELECT key, arrived_at, {utc_day("arrived_at")} AS arrival_day, unnest(terms) AS term
        FROM texts
    )"""

POLAR_TERMS = f"""{_MODEL_CTES}
    SELECT label, row_number() OVER (
            PARTITION BY label ORDER BY round(log_ratio, 9) DESC, term
        )::INT AS place,
        term, df, log_ratio
    FROM ratios QUALIFY place <= 50"""

EXPLANATIONS = f"""{_MODEL_CTES}
    SELECT message_id, row_number() OVER (
            PARTITION BY message_id ORDER BY round(weight * log_ratio, 6) DESC, term
        )::INT AS place,
        sentiment, term, weight * log_ratio AS contribution
    FROM ({sentiment_predictions()}) JOIN weights USING (key) JOIN ratios USING (term)
    WHERE label = sentiment AND round(weight * log_ratio, 6) > 0
    QUALIFY place <= 3"""

VOCABULARY_COVERAGE = f"""{_MODEL_CTES}
    SELECT {utc_day("texts.arrived_at")} AS arrival_day, feed, count(DISTINCT key) AS n_messages,
        count(idf) AS n_known, count(df) - count(idf) AS n_pruned,
        count(term) - count(df) AS n_unseen,
        count(DISTINCT key) - count(DISTINCT key) FILTER (idf IS NOT NULL) AS n_prior_only
    FROM texts LEFT JOIN uses USING (key) LEFT JOIN vocabulary USING (term)
    GROUP BY 1, 2"""

UNKNOWN_TERMS = f"""{_MODEL_CTES}
    SELECT row_number() OVER (ORDER BY n_messages DESC, term)::INT AS place, *
    FROM (
        SELECT term, count(DISTINCT key) AS n_messages, min(arrived_at) AS first_seen,
            count(df) > 0 AS was_pruned
        FROM uses LEFT JOIN vocabulary USING (term) WHERE idf IS NULL GROUP BY term
    ) QUALIFY place <= 100"""

TERM_DRIFT = f"""{_MODEL_CTES},
    daily AS (SELECT arrival_day, term, count(*) AS n FROM uses GROUP BY ALL),
    day_sizes AS (SELECT arrival_day, count(*) AS n_occurrences FROM uses GROUP BY ALL),
    corpus_shares AS (SELECT term, n_uses / sum(n_uses) OVER () AS share FROM vocabulary),
    shares AS (
        SELECT arrival_day, n_occurrences, coalesce(share, 0) AS p,
            coalesce(n, 0) / n_occurrences AS q
        FROM (SELECT arrival_day, term, share FROM day_sizes, corpus_shares)
        FULL JOIN daily USING (arrival_day, term) JOIN day_sizes USING (arrival_day)
    )
    SELECT arrival_day, n_occurrences, CASE WHEN max(p) > 0 THEN sum(
        IF(p > 0, p * log2(2 * p / (p + q)), 0) + IF(q > 0, q * log2(2 * q / (p + q)), 0)
    ) / 2 END AS divergence
    FROM shares GROUP BY arrival_day, n_occurrences"""

MODEL_AGREEMENT = f"""
    SELECT a.feed, a.sentiment AS current_sentiment, b.sentiment AS candidate_sentiment,
        count(*) AS n_messages
    FROM ({scoring_query(XML_CORPUS, MESSAGES)}) a JOIN ({SCORED_MESSAGES}) b USING (message_id)
    GROUP BY ALL"""
