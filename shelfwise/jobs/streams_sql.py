"""Batch DuckDB SQL for the output of the streaming jobs once all input has been processed."""

from shelfwise.jobs.collaborative_sql import (
    ORDER_BY_ACTIVITY,
    top_ten_recs_sql,
    valid_requests_sql,
)
from shelfwise.jobs.matrix_sql import EMAIL_MAPPER, PAIRS, distinct_pairs_sql
from shelfwise.jobs.popularity_sql import ranked_articles_sql, with_titles_sql

_FEED = "(SELECT DISTINCT * FROM view_feed)"

STREAM_ARTICLE_RANKING = f"""
SELECT article_id, title, views, rank FROM ({with_titles_sql(ranked_articles_sql(_FEED), _FEED)})
"""

STREAM_TRENDING_ARTICLES = f"""
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, article_id)::INT
           AS rank,
       article_id, count(*) AS views
FROM (
    SELECT article_id,
           time_bucket(INTERVAL 6 HOUR, viewed_at) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start
    FROM {_FEED} WHERE article_id IS NOT NULL AND viewed_at IS NOT NULL
) GROUP BY window_start, article_id QUALIFY rank <= 10
"""

STREAM_USER_ACTIVITY = f"""
SELECT user_id, count(*) AS views, count(DISTINCT article_id) AS articles,
       first(article_id ORDER BY viewed_at DESC, seq DESC)
           FILTER (article_id IS NOT NULL AND viewed_at IS NOT NULL) AS last_article_id,
       max(viewed_at) FILTER (article_id IS NOT NULL) AS last_viewed_at
FROM {_FEED} WHERE user_id IS NOT NULL GROUP BY user_id
"""

STREAM_NEW_PAIRS = f"{distinct_pairs_sql('view_feed')} EXCEPT {PAIRS}"

STREAM_SERVE_REQUESTS = f"""
WITH asked AS ({valid_requests_sql("user_requests")})
SELECT request_id, rank, article_id, 'neighbors' AS source
FROM asked JOIN ({top_ten_recs_sql(ORDER_BY_ACTIVITY, 30)}) USING (user_id) WHERE rank <= wanted
UNION ALL
SELECT request_id, rank::INT, article_id, 'popular'
FROM asked ANTI JOIN ({PAIRS}) USING (user_id)
JOIN ({ranked_articles_sql()}) ON rank <= least(wanted, 10)
"""

STREAM_REQUEST_HITS = f"""
SELECT r.request_id, count(v.seq) AS following_views, min(rank) AS best_rank,
       min(rank) IS NOT NULL AS hit
FROM ({valid_requests_sql("user_requests")}) r
LEFT JOIN {_FEED} v
    ON v.user_id = r.user_id AND v.article_id IS NOT NULL
    AND v.viewed_at > r.requested_at AND v.viewed_at <= r.requested_at + INTERVAL 1 HOUR
LEFT JOIN ({STREAM_SERVE_REQUESTS}) a ON a.request_id = r.request_id AND a.article_id = v.article_id
WHERE r.user_id IS NOT NULL AND r.requested_at IS NOT NULL GROUP BY r.request_id
"""

# Surrogate keys for new email addresses assume that the feed arrives in a single micro-batch.
STREAM_EMAIL_USERS = f"""
WITH known AS ({EMAIL_MAPPER}),
addresses AS (
    SELECT email, user_key, false AS is_new FROM known
    UNION ALL
    SELECT email, (SELECT count(*) FROM known) + row_number() OVER (ORDER BY min(seq)), true
    FROM view_feed ANTI JOIN known USING (email) WHERE email IS NOT NULL GROUP BY email
)
SELECT seq, email AS user_id, user_key, is_new, article_id
FROM {_FEED} LEFT JOIN addresses USING (email)
"""
