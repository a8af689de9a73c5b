"""The vocabulary and feature queries in DuckDB SQL."""

from moodline.plans.corpus_sql import TRAINING_DOCUMENTS
from moodline.plans.inputs_sql import DELIVERED_CORPUS, MESSAGES, with_model, with_texts

_MODEL_CTES = with_model(DELIVERED_CORPUS)


def _vectors(weights_table: str) -> str:
    return f"""
        SELECT key, list(term_id ORDER BY term_id) AS ids, list(weight ORDER BY term_id) AS amounts,
            sum(n_occurrences) AS n_known
        FROM {weights_table} JOIN vocabulary USING (term) GROUP BY key"""


TERM_DICTIONARY = (
    f"{_MODEL_CTES} SELECT term, term_id, n_uses AS n_occurrences FROM vocabulary"
)

IDF_TABLE = f"{_MODEL_CTES} SELECT term, df, idf FROM vocabulary WHERE idf IS NOT NULL"

TFIDF_FEATURES = f"""{_MODEL_CTES}
    SELECT row_id, term, n_occurrences, tf, weight FROM features JOIN training USING (key)"""

TRAINING_VECTORS = f"""{_MODEL_CTES}
    SELECT row_id, (label = 'positive')::INT AS label_id,
        (SELECT count(*) FROM vocabulary) AS vector_size,
        coalesce(ids, []) AS term_ids, coalesce(amounts, []) AS weights
    FROM training LEFT JOIN ({_vectors("features")}) USING (key)"""

LABEL_TERM_WEIGHTS = f"""{_MODEL_CTES}
    SELECT label, term, count(*) AS n_vectors, sum(weight) AS total_weight
    FROM features JOIN training USING (key) GROUP BY ALL"""

MESSAGE_VECTORS = f"""{with_texts(DELIVERED_CORPUS, MESSAGES)}
    SELECT message_id, coalesce(ids, []) AS term_ids, coalesce(amounts, []) AS weights,
        (len(terms) - coalesce(n_known, 0))::BIGINT AS n_unknown
    FROM texts LEFT JOIN ({_vectors("weights")}) USING (key)"""

CLASS_PRIORS = f"""
    WITH labelled AS ({TRAINING_DOCUMENTS})
    SELECT topic AS label, (topic = 'positive')::INT AS label_id, count(*) AS n_listed,
        count(*) FILTER (topic = first_topic) AS n_docs,
        CASE WHEN n_docs > 0 THEN
            ln((n_docs + 1) / (SELECT count(*) + count(DISTINCT label) FROM labelled))
        END AS log_prior
    FROM (SELECT label AS first_topic, unnest(kept_topics) AS topic FROM labelled)
    GROUP BY topic"""

CORPUS_SUMMARY = f"""{_MODEL_CTES}
    SELECT (SELECT count(*) FROM corpus_docs) AS n_rows, count(*) AS n_docs,
        count(DISTINCT doc_id) AS n_doc_ids, coalesce(sum(len(terms)), 0)::BIGINT AS n_occurrences,
        (SELECT count(*) FROM vocabulary) AS n_vocabulary,
        (SELECT count(idf) FROM vocabulary) AS n_kept_terms,
        count(*) - (SELECT count(DISTINCT key) FROM features) AS n_featureless
    FROM training"""

CUTOFF_SWEEP = f"""{_MODEL_CTES},
    uses AS (
        SELECT key, term, df
        FROM (SELECT key, unnest(terms) AS term FROM training) JOIN vocabulary USING (term)
    )
    SELECT min_df, count(DISTINCT term) AS n_terms, count(term) AS n_occurrences,
        (SELECT count(*) FROM training) - count(DISTINCT key) AS n_featureless
    FROM (SELECT unnest([1, 2, 4, 8, 16, 32, 64]) AS min_df) LEFT JOIN uses ON df >= min_df
    GROUP BY min_df"""

TERM_CHI_SQUARE = f"""{_MODEL_CTES},
    holders AS (
        SELECT term, count(DISTINCT key) FILTER (label = 'positive') AS n_positive,
            count(DISTINCT key) FILTER (label = 'negative') AS n_negative
        FROM features JOIN training USING (key) GROUP BY term
    ),
    cells AS (
        SELECT *, n_positive::DOUBLE AS a, n_negative::DOUBLE AS b,
            (SELECT count(*) FROM training WHERE label = 'positive') - a AS c,
            (SELECT count(*) FROM training WHERE label = 'negative') - b AS d
        FROM holders
    )
    SELECT term, n_positive, n_negative,
        (a + b + c + d) * pow(a * d - b * c, 2) / nullif((a + b) * (c + d) * (a + c) * (b + d), 0)
            AS chi_square
    FROM cells"""
