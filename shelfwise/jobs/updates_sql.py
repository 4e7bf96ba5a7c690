"""DuckDB SQL for the update jobs, as a full recompute from the merged log."""

from shelfwise.jobs.collaborative_sql import ORDER_BY_ACTIVITY, top_ten_recs_sql
from shelfwise.jobs.popularity_sql import ranked_articles_sql, with_titles_sql

MERGE_FEED_INTO_LOG = """
SELECT DISTINCT f.*,
       CASE WHEN i.seq IS NULL THEN 'inserted'
            WHEN f.seq IN (SELECT seq FROM (FROM view_feed EXCEPT FROM interactions)) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM view_feed f LEFT JOIN interactions i ON i.seq = f.seq
UNION ALL
SELECT *, 'unchanged' FROM interactions ANTI JOIN view_feed USING (seq)
"""

_MERGED = f"({MERGE_FEED_INTO_LOG})"

_COUNTS = f"""
SELECT article_id, coalesce(earlier.views, 0) AS views_before,
       coalesce(later.views, 0) AS views, coalesce(later.readers, 0) AS readers
FROM ({ranked_articles_sql()}) earlier FULL JOIN ({ranked_articles_sql(_MERGED)}) later USING (article_id)
"""

UPSERT_ARTICLE_STATS = with_titles_sql(_COUNTS, _MERGED)

REFRESH_USER_RECS = f"""
SELECT user_id, article_id, earlier.rank AS old_rank, later.rank AS new_rank,
       CASE WHEN earlier.rank IS NULL THEN 'insert'
            WHEN later.rank IS NULL THEN 'delete' ELSE 'update' END AS action
FROM ({top_ten_recs_sql(ORDER_BY_ACTIVITY, 30)}) earlier
FULL JOIN ({top_ten_recs_sql(ORDER_BY_ACTIVITY, 30, _MERGED)}) later USING (user_id, article_id)
WHERE earlier.rank IS DISTINCT FROM later.rank
"""
