"""The archive reports in DuckDB SQL."""

from moodline.plans.inputs_sql import (
    LABEL_COUNTS,
    SCORED_MESSAGES,
    explode_sliding_windows,
    period_start,
    utc_day,
)

_SCORED_CTE = f"WITH scored AS MATERIALIZED ({SCORED_MESSAGES})"
_ARRIVAL_HOUR = f"{period_start('arrived_at', 3600)} AS arrival_hour"

FEED_WINDOWS = f"""{_SCORED_CTE}
    SELECT feed, window_end, {LABEL_COUNTS},
        IF(n_positive > n_negative, 'positive', 'negative') AS leader
    FROM ({explode_sliding_windows("FROM scored WHERE posted_at IS NOT NULL", "posted_at", 3600)})
    GROUP BY feed, window_end"""

ROLLUP = f"""{_SCORED_CTE}
    SELECT ['feed_day', 'feed', 'day', 'total'][grouping(feed, posting_day) + 1] AS grain,
        feed, posting_day, count(*) AS n_messages,
        count(*) FILTER (sentiment = 'positive') AS n_positive,
        n_positive / n_messages AS positive_share
    FROM (SELECT *, {utc_day("posted_at")} AS posting_day FROM scored)
    GROUP BY CUBE (feed, posting_day) HAVING count(*) > 0"""

_TAG_CTES = rf"""{_SCORED_CTE},
    tagged AS MATERIALIZED (
        SELECT DISTINCT message_id, sentiment, arrived_at, lower(written) AS tag
        FROM (
            SELECT *, unnest(regexp_extract_all(' ' || body, '[^\pL\pN_]([#@][\pL\pN_]+)', 1))
                AS written
            FROM scored
        )
    ),
    tag_counts AS (
        SELECT tag, count(*) AS n_messages, {LABEL_COUNTS},
            min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
        FROM tagged GROUP BY tag
    )"""

TAG_SENTIMENT = f"{_TAG_CTES} SELECT * FROM tag_counts"

TRENDING_TERMS = f"""{_SCORED_CTE},
    hourly AS (
        SELECT arrival_hour, term, count(*) AS n_messages, {LABEL_COUNTS}
        FROM (SELECT {_ARRIVAL_HOUR}, sentiment, unnest(list_distinct(terms)) AS term FROM scored)
        GROUP BY ALL
    ),
    compared AS (
        SELECT h.*, coalesce(b.n_messages, 0) AS n_before,
            (h.n_messages + 1) / (n_before + 1) AS growth
        FROM hourly h LEFT JOIN hourly b
            ON h.term = b.term AND epoch(h.arrival_hour) = epoch(b.arrival_hour) + 3600
    )
    SELECT arrival_hour, row_number() OVER (
            PARTITION BY arrival_hour ORDER BY growth DESC, n_messages DESC, term
        )::INT AS place,
        term, n_messages, n_before, growth, n_positive
    FROM compared WHERE n_messages > n_before QUALIFY place <= 10"""

SHIFT_ALERTS = f"""{_SCORED_CTE},
    hourly AS (SELECT {_ARRIVAL_HOUR}, count(*) AS n_messages, {LABEL_COUNTS} FROM scored GROUP BY ALL),
    shares AS (
        SELECT arrival_hour, n_messages, n_positive / n_messages AS positive_share,
            sum(n_positive) OVER day_before / sum(n_messages) OVER day_before AS baseline_share
        FROM hourly WINDOW day_before AS (
            ORDER BY epoch(arrival_hour) RANGE BETWEEN 86400 PRECEDING AND 3600 PRECEDING
        )
    )
    SELECT *, (positive_share - baseline_share)
            / nullif(sqrt(baseline_share * (1 - baseline_share) / n_messages), 0) AS z_score,
        CASE WHEN round(z_score, 9) > 3 THEN 'up' WHEN round(z_score, 9) < -3 THEN 'down'
            ELSE 'none' END AS alert
    FROM shares"""

COMMON_PHRASES = f"""{_SCORED_CTE},
    counts AS (
        SELECT sentiment, phrase, count(DISTINCT message_id) AS n_messages
        FROM (
            SELECT *, unnest(list_transform(terms[2:], lambda t, i: terms[i] || ' ' || t)) AS phrase
            FROM scored WHERE sentiment IS NOT NULL
        ) GROUP BY ALL
    )
    SELECT sentiment,
        row_number() OVER (PARTITION BY sentiment ORDER BY n_messages DESC, phrase)::INT AS place,
        phrase, n_messages,
        (sum(n_messages) OVER (PARTITION BY phrase) - n_messages)::BIGINT AS n_other
    FROM counts QUALIFY place <= 100"""


def _propagation_step_ctes(step: int) -> str:
    return f""",
        values_{step} AS MATERIALIZED (
            SELECT own.tag, count(neighbour) AS n_neighbours, own.polarity AS base_polarity,
                (own.polarity + coalesce(sum(weight * other.polarity) / sum(weight), own.polarity))
                    / 2 AS polarity
            FROM values_0 own LEFT JOIN links USING (tag)
            LEFT JOIN values_{step - 1} other ON other.tag = neighbour
            GROUP BY own.tag, own.polarity
        )"""


TAG_POLARITY = f"""{_TAG_CTES},
    values_0 AS MATERIALIZED (
        SELECT tag, (n_positive + 1) / (n_messages + 2) AS polarity
        FROM tag_counts WHERE prefix(tag, '#')
    ),
    links AS MATERIALIZED (
        SELECT a.tag, b.tag AS neighbour, count(*) AS weight
        FROM tagged a JOIN tagged b USING (message_id)
        WHERE a.tag != b.tag AND prefix(b.tag, '#') GROUP BY ALL
    ) {"".join(map(_propagation_step_ctes, range(1, 11)))}
    SELECT * FROM values_10"""
