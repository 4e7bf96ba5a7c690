"""DuckDB reference queries for the collaborative filtering jobs, comparing all user pairs."""

from shelfwise.jobs.matrix_sql import PAIRS, distinct_pairs_sql
from shelfwise.jobs.popularity_sql import ranked_articles_sql, with_titles_sql

ORDER_BY_ID = "neighbor_id"
ORDER_BY_ACTIVITY = "num_interactions DESC, neighbor_id"


def ranked_neighbors_sql(tie_breaker: str, log: str = "interactions") -> str:
    """Build SQL ranking all other users per user, with a running total of earlier candidates."""
    return f"""
    WITH pairs AS ({distinct_pairs_sql(log)}),
    users AS (SELECT user_id, count(*) AS num_interactions FROM pairs GROUP BY user_id),
    shared AS (
        SELECT a.user_id, b.user_id AS neighbor_id, count(*) AS similarity
        FROM pairs a JOIN pairs b USING (article_id) GROUP BY ALL
    )
    SELECT *, (row_number() OVER walk)::INT AS rank,
           sum(num_interactions - similarity) OVER walk - (num_interactions - similarity)
               AS added_before
    FROM (
        SELECT u.user_id, v.user_id AS neighbor_id, coalesce(s.similarity, 0) AS similarity,
               v.num_interactions
        FROM users u JOIN users v ON u.user_id != v.user_id
        LEFT JOIN shared s ON s.user_id = u.user_id AND s.neighbor_id = v.user_id
    )
    WINDOW walk AS (
        PARTITION BY user_id ORDER BY similarity DESC, {tie_breaker} ROWS UNBOUNDED PRECEDING)
    """


def neighbor_candidates_sql(
    tie_breaker: str, budget: int | str, log: str = "interactions"
) -> str:
    """Build SQL for the unread articles from each neighbor visited before `budget` is reached."""
    return f"""
    SELECT n.*, p.article_id
    FROM ({ranked_neighbors_sql(tie_breaker, log)}) n JOIN ({distinct_pairs_sql(log)}) p ON p.user_id = n.neighbor_id
    ANTI JOIN ({distinct_pairs_sql(log)}) own ON own.user_id = n.user_id AND own.article_id = p.article_id
    WHERE added_before < {budget}
    """


def top_ten_recs_sql(tie_breaker: str, budget: int, log: str = "interactions") -> str:
    """Build SQL for each user's ten most viewed candidate articles."""
    return f"""
    SELECT user_id, place::INT AS rank, article_id, views FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rank) AS place
        FROM (SELECT DISTINCT user_id, article_id FROM ({neighbor_candidates_sql(tie_breaker, budget, log)}))
        JOIN ({ranked_articles_sql(log)}) USING (article_id)
    ) WHERE place <= 10
    """


def valid_requests_sql(table: str) -> str:
    """Build SQL for distinct requests with a positive `top_n` (default 10), aliased as `wanted`."""
    return f"""
    SELECT DISTINCT *, coalesce(top_n, 10)::BIGINT AS wanted FROM {table} WHERE wanted >= 1
    """


def request_recs_sql(tie_breaker: str, budget_per_rec: int) -> str:
    """Build SQL for each user request's recommendations, with titles.

    Recommendations come from neighbors, falling back to popular articles for cold-start users.
    """
    recs_query = f"""
    WITH asked AS (SELECT *, {budget_per_rec} * wanted AS budget
                   FROM ({valid_requests_sql("user_requests")})),
    popular AS ({ranked_articles_sql()}),
    added AS (
        SELECT DISTINCT request_id, user_id, wanted, article_id
        FROM asked JOIN ({neighbor_candidates_sql(tie_breaker, "(SELECT max(budget) FROM asked)")}) USING (user_id)
        WHERE added_before < budget
    )
    (
        SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY rank) AS place,
               user_id, article_id, 'neighbors' AS source
        FROM added JOIN popular USING (article_id) QUALIFY place <= wanted
    )
    UNION ALL
    SELECT request_id, rank, user_id, article_id, 'popular'
    FROM asked ANTI JOIN ({PAIRS}) USING (user_id) JOIN popular ON rank <= wanted
    """
    return f"""
    SELECT request_id, place::INT AS rank, user_id, article_id, title, source
    FROM ({with_titles_sql(recs_query)})
    """


USER_OVERLAP = f"""
SELECT a.user_id, b.user_id AS neighbor_id, count(*) AS similarity
FROM ({PAIRS}) a JOIN ({PAIRS}) b USING (article_id)
WHERE a.user_id < b.user_id GROUP BY ALL HAVING count(*) >= 2
"""

SIMILAR_USERS = f"""
SELECT user_id, rank, neighbor_id, similarity FROM ({ranked_neighbors_sql(ORDER_BY_ID)}) WHERE rank <= 10
"""

TOP_SORTED_USERS = f"""
SELECT user_id, rank, neighbor_id, similarity, num_interactions
FROM ({ranked_neighbors_sql(ORDER_BY_ACTIVITY)}) WHERE rank <= 10
"""

NTH_SIMILAR_USER = f"""
SELECT p.user_id, nth, neighbor_id, similarity
FROM (SELECT DISTINCT * FROM neighbor_probes WHERE user_id IS NOT NULL AND nth >= 1) p
LEFT JOIN ({ranked_neighbors_sql(ORDER_BY_ID)}) n ON n.user_id = p.user_id AND n.rank = p.nth
"""

CO_READ_ARTICLES = f"""
SELECT article_id,
       row_number() OVER (PARTITION BY article_id ORDER BY shared_readers DESC, similar_id)::INT
           AS rank,
       similar_id, shared_readers
FROM (
    SELECT a.article_id, b.article_id AS similar_id, count(*) AS shared_readers
    FROM ({PAIRS}) a JOIN ({PAIRS}) b USING (user_id)
    WHERE a.article_id != b.article_id GROUP BY ALL
) QUALIFY rank <= 10
"""

CF_CANDIDATES = f"""
SELECT user_id, article_id, count(*) AS supporters,
       arg_min(neighbor_id, rank) AS first_neighbor_id, arg_min(similarity, rank) AS similarity
FROM ({neighbor_candidates_sql(ORDER_BY_ACTIVITY, 30)}) GROUP BY user_id, article_id
"""

USER_USER_RECS = top_ten_recs_sql(ORDER_BY_ID, 10)

USER_USER_RECS_IMPROVED = f"""
SELECT user_id, rank, article_id, title, views FROM ({with_titles_sql(top_ten_recs_sql(ORDER_BY_ACTIVITY, 30))})
"""

RECS_WITH_COLD_START = request_recs_sql(ORDER_BY_ACTIVITY, 3)

DIVERSIFIED_RECS = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY popularity)::INT AS rank,
       article_id, category
FROM (
    SELECT user_id, article_id, category, rank AS popularity
    FROM ({CF_CANDIDATES}) JOIN ({ranked_articles_sql()}) USING (article_id)
    LEFT JOIN platform_articles USING (article_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, category ORDER BY rank) <= 3
) QUALIFY rank <= 10
"""
