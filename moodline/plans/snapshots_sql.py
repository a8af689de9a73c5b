"""The snapshot queries in DuckDB SQL."""

from moodline.plans.inputs_sql import period_start

SNAPSHOTS = r"""
    WITH valid AS MATERIALIZED (
        SELECT * FROM snapshot_lines
        WHERE regexp_full_match(file_path, '[^/]+/sentiment/no_[0-9]{13}/part-[0-9]+')
            AND regexp_full_match(raw_line, '\([0-9]{1,10},(positive|negative)\)')
    )
    SELECT split_part(file_path, '/', 1) AS site,
        timezone('UTC', epoch_ms(split_part(file_path, '/', 3)[4:]::BIGINT)) AS saved_at,
        coalesce(max(n) FILTER (contains(raw_line, 'positive')), 0) AS n_positive,
        coalesce(max(n) FILTER (contains(raw_line, 'negative')), 0) AS n_negative
    FROM (SELECT *, regexp_extract(raw_line, '[0-9]+')::BIGINT AS n FROM valid)
    GROUP BY ALL"""

HOURLY_TREND = f"""
    SELECT site, {period_start("saved_at", 3600)} AS saved_hour, count(*) AS n_snapshots,
        avg(volume) AS mean_volume, sum(n_positive) / nullif(sum(volume), 0) AS positive_share,
        max(volume) AS peak_volume, first(saved_at ORDER BY volume DESC, saved_at) AS peak_at
    FROM (SELECT *, n_positive + n_negative AS volume FROM ({SNAPSHOTS}))
    GROUP BY 1, 2"""

GAPS = f"""
    SELECT *, epoch_ms(gap_end) - epoch_ms(gap_start) AS gap_millis
    FROM (
        SELECT site, lag(saved_at) OVER (PARTITION BY site ORDER BY saved_at) AS gap_start,
            saved_at AS gap_end
        FROM ({SNAPSHOTS})
    ) WHERE gap_millis > 30000"""

LEAD_RUNS = f"""
    WITH led AS (
        SELECT *, CASE WHEN n_positive > n_negative THEN 'positive'
            WHEN n_positive < n_negative THEN 'negative' ELSE 'tie' END AS leader
        FROM ({SNAPSHOTS})
    )
    SELECT site, min(saved_at) AS run_start, max(saved_at) AS run_end, leader,
        count(*) AS n_snapshots, max(abs(n_positive - n_negative)) AS max_lead
    FROM (
        SELECT *, row_number() OVER (PARTITION BY site ORDER BY saved_at)
            - row_number() OVER (PARTITION BY site, leader ORDER BY saved_at) AS run
        FROM led
    ) GROUP BY site, leader, run"""

COMBINED_SERIES = f"""
    WITH saved AS (SELECT *, epoch_ms(saved_at) AS millis FROM ({SNAPSHOTS})),
    ticks AS (
        SELECT DISTINCT site, (millis // 10000 + ahead) * 10000 AS tick
        FROM saved, range(5) AS steps(ahead)
    )
    SELECT timezone('UTC', epoch_ms(tick)) AS tick_at, count(*) AS n_sites,
        sum(n_positive)::BIGINT AS n_positive, sum(n_negative)::BIGINT AS n_negative,
        sum(n_positive) / nullif(sum(n_positive + n_negative), 0) AS positive_share
    FROM ticks ASOF JOIN saved ON ticks.site = saved.site AND tick >= millis
    WHERE tick - millis <= 30000
    GROUP BY tick"""
