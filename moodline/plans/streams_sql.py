"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from moodline.plans.corpus_sql import CONVERTED_RECORDS
from moodline.plans.feeds_sql import PARSED_MESSAGES, TRIAGED_STATUSES
from moodline.plans.inputs_sql import (
    DEFAULT_HYPERPARAMETERS,
    DELIVERED_CORPUS,
    DISTINCT_STREAM_MESSAGES,
    LABEL_COUNTS,
    MESSAGES,
    SCORED_MESSAGES,
    STREAM_MESSAGES,
    XML_CORPUS,
    explode_sliding_windows,
    period_start,
    scoring_query,
    single_model_texts,
    utc_day,
    sentiment_predictions,
    with_texts,
)

_FORWARDED = f"FROM ({TRIAGED_STATUSES}) WHERE outcome = 'forwarded'"
_ARRIVAL_WINDOWS = explode_sliding_windows(
    scoring_query(XML_CORPUS, STREAM_MESSAGES), "arrived_at", 10
)
_IS_EARLY = """2 * epoch_us(arrived_at) < (
    SELECT epoch_us(min(arrived_at)) + epoch_us(max(arrived_at)) FROM stream_records
)"""

PRODUCED_MESSAGES = f"""
    SELECT line_id, body AS content, pieces[6] AS msg_year, pieces[2] AS msg_month,
        pieces[3] AS msg_date, pieces[4] AS msg_time
    {_FORWARDED}"""

WINDOW_SNAPSHOTS = f"""
    SELECT window_end, sentiment, count(*) AS n_messages,
        row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, sentiment)::INT AS place,
        '(' || count(*) || ',' || sentiment || ')' AS snapshot_line
    FROM ({_ARRIVAL_WINDOWS}) WHERE sentiment IS NOT NULL GROUP BY window_end, sentiment"""

RESUMED_WINDOWS = f"""
    SELECT window_end, sentiment, count(*) AS n_messages,
        count(*) FILTER ({_IS_EARLY}) AS n_before_stop
    FROM ({_ARRIVAL_WINDOWS}) WHERE sentiment IS NOT NULL GROUP BY window_end, sentiment"""

_CONVERTED_CORPUS = single_model_texts(
    f"FROM ({CONVERTED_RECORDS}) WHERE label IS NOT NULL"
)

STATUS_WINDOWS = f"""
    SELECT window_end, {LABEL_COUNTS}
    FROM ({explode_sliding_windows(scoring_query(_CONVERTED_CORPUS, single_model_texts(_FORWARDED)), "received_at", 10)})
    WHERE sentiment IS NOT NULL GROUP BY window_end"""

CLASSIFIED_MESSAGES = f"""
    SELECT shard_id, sequence_no, line_no, arrived_at, n_known, sentiment
    FROM ({scoring_query(DELIVERED_CORPUS, DISTINCT_STREAM_MESSAGES)})"""

_ON_TIME = f"""
    FROM ({scoring_query(DELIVERED_CORPUS, DISTINCT_STREAM_MESSAGES)})
    WHERE abs(epoch_us(arrived_at) - epoch_us(posted_at)) <= 120000000 AND sentiment IS NOT NULL"""

POSTING_WINDOWS = f"""
    SELECT window_end, sentiment, count(*) AS n_messages
    FROM ({explode_sliding_windows(_ON_TIME, "posted_at", 10)}) GROUP BY ALL"""

_LATER_MESSAGES = single_model_texts(
    f"FROM ({PARSED_MESSAGES}) WHERE outcome = 'ok' AND NOT {_IS_EARLY}"
)

SHARD_PROGRESS = f"""
    SELECT shard_id, first_sequence_no, last_sequence_no, n_records, {LABEL_COUNTS}
    FROM (
        SELECT shard_id, min(sequence_no) AS first_sequence_no,
            max(sequence_no) AS last_sequence_no, count(*) AS n_records
        FROM stream_records WHERE NOT {_IS_EARLY} GROUP BY shard_id
    ) LEFT JOIN ({scoring_query(DELIVERED_CORPUS, _LATER_MESSAGES)}) USING (shard_id)
    GROUP BY ALL"""

HOURLY_TOTALS = f"""
    SELECT feed, {period_start("coalesce(posted_at, arrived_at)", 3600)} AS posting_hour, {LABEL_COUNTS},
        max(arrived_at) AS last_arrived_at
    FROM ({SCORED_MESSAGES}) GROUP BY ALL"""

TOP_TERMS = f"""
    SELECT window_end, sentiment, row_number() OVER (
            PARTITION BY window_end, sentiment ORDER BY count(*) DESC, term
        )::INT AS place,
        term, count(*) AS n_messages
    FROM (
        SELECT {period_start("arrived_at", 600, "1")} AS window_end, sentiment,
            unnest(list_distinct(terms)) AS term
        FROM ({scoring_query(DELIVERED_CORPUS, STREAM_MESSAGES)}) WHERE sentiment IS NOT NULL
    ) GROUP BY window_end, sentiment, term QUALIFY place <= 10"""

NEGATIVE_BURSTS = f"""
    WITH paused AS (
        SELECT feed, arrived_at, epoch_us(arrived_at)
            - lag(epoch_us(arrived_at)) OVER (PARTITION BY feed ORDER BY arrived_at) AS pause
        FROM ({SCORED_MESSAGES}) WHERE sentiment = 'negative'
    )
    SELECT feed, min(arrived_at) AS burst_start, max(arrived_at) AS burst_end,
        count(*) AS n_messages
    FROM (
        SELECT *, count(*) FILTER (pause > 300000000) OVER (PARTITION BY feed ORDER BY arrived_at)
            AS burst
        FROM paused
    ) GROUP BY feed, burst"""

_DAILY_MODEL_SETTINGS = f"SELECT DISTINCT {utc_day('arrived_at')} AS model, {DEFAULT_HYPERPARAMETERS} FROM messages"
_EARLIER_DOCUMENTS = f"""
    SELECT d.* REPLACE (s.model AS model)
    FROM ({DELIVERED_CORPUS}) d JOIN ({_DAILY_MODEL_SETTINGS}) s ON {utc_day("added_at")} < s.model"""
_DATED_MESSAGES = (
    f"SELECT * REPLACE ({utc_day('arrived_at')} AS model) FROM ({MESSAGES})"
)

DAILY_MODEL_LABELS = f"""{with_texts(_EARLIER_DOCUMENTS, _DATED_MESSAGES, _DAILY_MODEL_SETTINGS)}
    SELECT message_id, model AS model_day, coalesce(n_train, 0) AS n_train, sentiment
    FROM ({sentiment_predictions()}) LEFT JOIN sizes USING (model)"""

DOCUMENT_FREQUENCIES = f"""
    SELECT term, count(*) AS df, min(since) AS first_seen,
        list(since ORDER BY since)[4] AS kept_since
    FROM (
        SELECT term, min(added_at) AS since
        FROM (SELECT *, unnest(terms) AS term FROM ({DELIVERED_CORPUS})) GROUP BY term, doc_id
    ) GROUP BY term"""

FEED_HEALTH = f"""
    SELECT {period_start("received_at", 60)} AS minute_start, count(*) AS n_lines,
        count(*) FILTER (outcome = 'forwarded') AS n_forwarded,
        count(*) FILTER (outcome = 'other_language') AS n_other_language,
        count(*) FILTER (outcome IN ('blank', 'no_text')) AS n_without_text,
        count(*) FILTER (outcome IN ('bad_json', 'bad_time')) AS n_broken
    FROM ({TRIAGED_STATUSES}) GROUP BY ALL"""
