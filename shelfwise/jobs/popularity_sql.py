"""DuckDB SQL for the popularity and title jobs. The query builders accept any log table."""


def ranked_articles_sql(log_table: str = "interactions") -> str:
    """Build SQL for each article's view count, reader count and rank."""
    return f"""
    SELECT article_id, count(*) AS views, count(DISTINCT user_id) AS readers,
           row_number() OVER (ORDER BY count(*) DESC, article_id) AS rank
    FROM {log_table} WHERE article_id IS NOT NULL GROUP BY article_id
    """


def modal_titles_sql(log_table: str = "interactions") -> str:
    """Build SQL for the most frequent title of each titled article."""
    return f"""
    SELECT article_id, first(title ORDER BY shown DESC, first_seq) AS title,
           max(shown) AS title_rows, sum(shown)::BIGINT AS titled_rows, count(*) AS variants
    FROM (
        SELECT article_id, title, count(*) AS shown, min(seq) AS first_seq FROM {log_table}
        WHERE article_id IS NOT NULL AND title IS NOT NULL GROUP BY article_id, title
    ) GROUP BY article_id
    """


def with_titles_sql(query: str, log_table: str = "interactions") -> str:
    """Build SQL that joins titles to `query` on `article_id`, with a placeholder if missing."""
    return f"""
    SELECT r.*, coalesce(t.title, 'Article ' || r.article_id) AS title
    FROM ({query}) r LEFT JOIN ({modal_titles_sql(log_table)}) t ON r.article_id = t.article_id
    """


MODAL_TITLES = modal_titles_sql()

ARTICLE_VIEWS = f"""
SELECT *, sum(views) OVER (ORDER BY rank) / sum(views) OVER () AS cum_share
FROM ({ranked_articles_sql()})
"""

TOP_ARTICLES = f"""
SELECT rank::INT AS rank, article_id, title, views FROM ({with_titles_sql(ranked_articles_sql())})
WHERE rank <= 10
"""

ARTICLE_CATALOG = f"""
SELECT article_id, title, false AS synthesized FROM ({MODAL_TITLES})
UNION ALL
SELECT DISTINCT article_id, 'Article ' || article_id, true FROM interactions
WHERE article_id IS NOT NULL AND (SELECT count(title) FROM interactions) = 0
"""

ARTICLE_NAMES = with_titles_sql("""
SELECT list_id, generate_subscripts(article_ids, 1)::INT AS position,
       unnest(article_ids) AS article_id
FROM reading_lists
""")

NEW_USER_TITLES = f"""
SELECT user_id, rank, article_id, title
FROM (
    SELECT user_id FROM view_feed WHERE user_id IS NOT NULL
    EXCEPT SELECT user_id FROM interactions WHERE article_id IS NOT NULL
), ({TOP_ARTICLES})
"""

COLD_START_COVERAGE = """
WITH warm AS (FROM interactions WHERE user_id IS NOT NULL AND article_id IS NOT NULL),
marked AS (
    SELECT DISTINCT *,
           user_id IN (SELECT user_id FROM warm) AS warm_user,
           article_id IN (SELECT article_id FROM warm) AS warm_article
    FROM view_feed WHERE viewed_at IS NOT NULL
)
SELECT viewed_at::DATE AS view_date, count(*) AS views,
       count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (NOT warm_user) AS cold_users,
       count(DISTINCT article_id) AS articles,
       count(DISTINCT article_id) FILTER (NOT warm_article) AS cold_articles,
       count(*) FILTER (warm_user AND warm_article) / count(*) AS warm_share
FROM marked GROUP BY view_date
"""

POPULARITY_BACKTEST = """
WITH used AS (
    SELECT user_id, article_id, date_trunc('week', viewed_at)::DATE AS week_start
    FROM interactions WHERE article_id IS NOT NULL AND viewed_at IS NOT NULL
),
starts AS (
    SELECT user_id, min(week_start) AS week_start FROM used WHERE user_id IS NOT NULL GROUP BY 1
),
lists AS (
    SELECT w.week_start, article_id, true AS listed
    FROM (SELECT DISTINCT week_start FROM starts) w JOIN used u ON u.week_start < w.week_start
    GROUP BY w.week_start, article_id
    QUALIFY row_number() OVER (PARTITION BY w.week_start ORDER BY count(*) DESC, article_id) <= 10
)
SELECT week_start, count(DISTINCT user_id) AS new_users,
       count(DISTINCT user_id) FILTER (listed) AS hits, hits / new_users AS hit_rate
FROM starts JOIN used USING (user_id, week_start) LEFT JOIN lists USING (week_start, article_id)
GROUP BY week_start
"""
