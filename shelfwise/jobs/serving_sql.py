"""DuckDB SQL for live recommendations, comparing each request's history with every stored user."""

from shelfwise.jobs.collaborative_sql import valid_requests_sql
from shelfwise.jobs.matrix_sql import PAIRS
from shelfwise.jobs.popularity_sql import ranked_articles_sql

LIVE_HISTORY_RECS = f"""
WITH asked AS ({valid_requests_sql("user_requests")}),
pairs AS ({PAIRS}),
popular AS ({ranked_articles_sql()}),
history AS (
    SELECT request_id, article_id FROM asked JOIN pairs USING (user_id)
    UNION
    SELECT request_id, article_id FROM asked JOIN view_feed USING (user_id)
    WHERE viewed_at < requested_at AND article_id IS NOT NULL
),
sizes AS (SELECT request_id, count(*) AS history_size FROM history GROUP BY request_id),
others AS (SELECT user_id AS neighbor_id, count(*) AS size FROM pairs GROUP BY user_id),
shared AS (
    SELECT request_id, user_id AS neighbor_id, count(*) AS similarity
    FROM history JOIN pairs USING (article_id) GROUP BY ALL
),
walked AS (
    SELECT request_id, wanted, history_size, neighbor_id, size - coalesce(similarity, 0) AS adds
    FROM asked JOIN sizes USING (request_id) JOIN others ON neighbor_id != user_id
    LEFT JOIN shared USING (request_id, neighbor_id)
    QUALIFY sum(adds) OVER (
        PARTITION BY request_id ORDER BY similarity DESC NULLS LAST, size DESC, neighbor_id
    ) - adds < 3 * wanted
),
added AS (
    SELECT DISTINCT request_id, wanted, history_size, article_id
    FROM walked JOIN pairs ON user_id = neighbor_id ANTI JOIN history USING (request_id, article_id)
)
SELECT request_id, place::INT AS rank, article_id, source, history_size FROM (
    SELECT *, 'neighbors' AS source,
           row_number() OVER (PARTITION BY request_id ORDER BY rank) AS place
    FROM added JOIN popular USING (article_id) QUALIFY place <= wanted
)
UNION ALL
SELECT request_id, rank::INT, article_id, 'popular', 0
FROM asked ANTI JOIN sizes USING (request_id) JOIN popular ON rank <= wanted
"""
