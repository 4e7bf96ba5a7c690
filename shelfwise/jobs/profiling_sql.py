"""DuckDB SQL for the profiling jobs."""

LOG_PREVIEW = """
SELECT *,
       (SELECT count(*) FROM interactions) AS total_rows,
       (SELECT count(*)::INT FROM (DESCRIBE interactions)) AS total_columns,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE interactions)) AS column_names
FROM interactions ORDER BY seq LIMIT 10
"""

USER_VIEWS = """
SELECT user_id, count(*) AS views, count(DISTINCT article_id) AS articles
FROM interactions WHERE user_id IS NOT NULL GROUP BY user_id
"""

EDA_SUMMARY = f"""
WITH users AS ({USER_VIEWS}),
best AS (
    SELECT article_id, count(*) AS views FROM interactions WHERE article_id IS NOT NULL
    GROUP BY article_id ORDER BY views DESC, article_id LIMIT 1
)
SELECT count(*) AS interactions,
       count(DISTINCT user_id) AS unique_users,
       count(DISTINCT article_id) AS unique_articles,
       coalesce((SELECT nullif(count(*), 0) FROM platform_articles), count(DISTINCT article_id))
           AS total_articles,
       (SELECT median(views)::DOUBLE FROM users) AS median_user_views,
       (SELECT avg(views) FROM users) AS mean_user_views,
       (SELECT max(views) FROM users) AS max_user_views,
       (SELECT article_id FROM best) AS most_viewed_article_id,
       (SELECT views FROM best) AS max_article_views
FROM interactions
"""

USER_VIEW_HISTOGRAM = f"""
SELECT views, users,
       sum(users) OVER (ORDER BY views) / sum(users) OVER () AS cum_user_share,
       sum(users * views) OVER (ORDER BY views) / sum(users * views) OVER () AS cum_view_share
FROM (SELECT views, count(*) AS users FROM ({USER_VIEWS}) GROUP BY views)
"""

CATALOG_SIZE = """
SELECT count(p.article_id) AS listed,
       count(v.article_id) AS viewed,
       count(*) FILTER (p.article_id = v.article_id) AS listed_and_viewed,
       count(*) FILTER (v.article_id IS NULL) AS never_viewed,
       count(*) FILTER (p.article_id IS NULL) AS unlisted,
       coalesce(nullif(count(p.article_id), 0), count(v.article_id)) AS total_articles
FROM platform_articles p
FULL JOIN (SELECT DISTINCT article_id FROM interactions WHERE article_id IS NOT NULL) v
    ON p.article_id = v.article_id
"""
