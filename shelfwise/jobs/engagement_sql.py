"""DuckDB reference queries for the engagement jobs, using per-user windows and plain joins."""

from shelfwise.jobs.collaborative_sql import valid_requests_sql
from shelfwise.jobs.popularity_sql import ranked_articles_sql
from shelfwise.jobs.streams_sql import STREAM_SERVE_REQUESTS
from shelfwise.jobs.updates_sql import MERGE_FEED_INTO_LOG

_SESSION_VIEWS = f"""
WITH marked AS (
    SELECT *, row_number() OVER reading AS place,
           coalesce(viewed_at > lag(viewed_at) OVER reading + INTERVAL 30 MINUTE, true) AS opens
    FROM ({MERGE_FEED_INTO_LOG})
    WHERE user_id IS NOT NULL AND article_id IS NOT NULL AND viewed_at IS NOT NULL
    WINDOW reading AS (PARTITION BY user_id ORDER BY viewed_at, seq)
),
cut AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY place) AS session FROM marked
)
SELECT v.seq, v.user_id, v.article_id, v.session, v.opens,
       min(epoch_us(later.viewed_at) - epoch_us(v.viewed_at)) / 1e6 AS dwell,
       count(DISTINCT nullif(later.article_id, v.article_id)) AS downstream_reads
FROM cut v LEFT JOIN cut later
    ON later.user_id = v.user_id AND later.session = v.session AND later.place > v.place
GROUP BY ALL
"""

ARTICLE_ENGAGEMENT = f"""
SELECT article_id, count(*) AS views, count(DISTINCT (user_id, session)) AS sessions,
       count(*) FILTER (opens) AS entries, count(*) - count(dwell) AS exits,
       median(dwell) AS median_dwell, avg(downstream_reads) AS mean_downstream_reads
FROM ({_SESSION_VIEWS}) GROUP BY article_id
"""

AB_TEST_REPLAY = f"""
WITH assigned AS (
    SELECT *, md5('ab:42:' || user_id) < '8' AS control FROM ({valid_requests_sql("user_requests")})
    WHERE user_id IS NOT NULL AND requested_at IS NOT NULL
),
listed AS (
    SELECT assigned.*, article_id FROM assigned
    JOIN ({ranked_articles_sql()}) ON rank <= least(wanted, 10) WHERE control
    UNION ALL
    SELECT assigned.*, article_id FROM assigned
    JOIN ({STREAM_SERVE_REQUESTS}) USING (request_id) WHERE NOT control
),
clicks AS (
    SELECT request_id, first(seq ORDER BY viewed_at, seq) AS seq
    FROM listed JOIN view_feed USING (user_id, article_id)
    WHERE viewed_at > requested_at AND viewed_at <= requested_at + INTERVAL 1 HOUR
    GROUP BY request_id
),
per_user AS (
    SELECT control, unnest(['ctr', 'dwell', 'downstream_reads']) AS metric,
           unnest([count(seq) / count(*), avg(dwell), avg(downstream_reads)]) AS value
    FROM assigned LEFT JOIN clicks USING (request_id) LEFT JOIN ({_SESSION_VIEWS}) USING (seq)
    GROUP BY assigned.user_id, control
)
SELECT metric,
       count(value) FILTER (control) AS control_users, avg(value) FILTER (control) AS control_mean,
       count(value) FILTER (NOT control) AS treatment_users,
       avg(value) FILTER (NOT control) AS treatment_mean,
       treatment_mean - control_mean AS difference,
       sqrt(var_samp(value) FILTER (control) / control_users
            + var_samp(value) FILTER (NOT control) / treatment_users) AS std_error
FROM (VALUES ('ctr'), ('dwell'), ('downstream_reads')) AS metrics(metric)
LEFT JOIN per_user USING (metric) GROUP BY metric
"""
