"""DuckDB reference queries for the content-based jobs, comparing all title pairs."""

from shelfwise.jobs.collaborative_sql import (
    ORDER_BY_ACTIVITY,
    top_ten_recs_sql,
    valid_requests_sql,
)
from shelfwise.jobs.matrix_sql import PAIRS
from shelfwise.jobs.popularity_sql import ARTICLE_CATALOG, ranked_articles_sql


def term_counts_sql(titles_query: str) -> str:
    """Build SQL for the term counts of each title in `titles_query`."""
    return rf"""
    SELECT article_id, term, count(*) AS term_count
    FROM (
        SELECT article_id,
               unnest(regexp_extract_all(lower(title), '[\p{{L}}\p{{N}}_]{{2,}}')) AS term
        FROM ({titles_query})
    ) WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY article_id, term
    """


def tfidf_weights_sql(titles_query: str) -> str:
    """Build SQL for L2-normalized TF-IDF title vectors. Requires a `vocabulary` table."""
    return f"""
    SELECT article_id, term,
           term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY article_id))
               AS weight
    FROM ({term_counts_sql(titles_query)}) JOIN vocabulary USING (term)
    """


def title_space_ctes(catalog_query: str = ARTICLE_CATALOG) -> str:
    """Build the `titles`, `vocabulary`, `weights` and `cosines` CTEs."""
    return f"""
    titles AS ({catalog_query}),
    vocabulary AS (
        SELECT term, sum(term_count)::BIGINT AS total_count, count(*) AS doc_count,
               ln((1 + (SELECT count(*) FROM titles)) / (1 + count(*))) + 1 AS idf
        FROM ({term_counts_sql("FROM titles")}) GROUP BY term ORDER BY total_count DESC, term LIMIT 5000
    ),
    weights AS ({tfidf_weights_sql("FROM titles")}),
    cosines AS ({cosine_similarities_sql("FROM weights")})
    """


def cosine_similarities_sql(vectors_query: str) -> str:
    """Build SQL for positive cosine similarities against `weights`, excluding self-matches."""
    return f"""
    SELECT a.article_id, b.article_id AS similar_id, sum(a.weight * b.weight) AS cosine
    FROM ({vectors_query}) a JOIN weights b USING (term) WHERE a.article_id != b.article_id GROUP BY ALL
    """


def top_ten_similar_sql(similarities_query: str) -> str:
    """Build SQL for each article's ten nearest neighbors by cosine similarity."""
    return f"""
    SELECT article_id,
           row_number() OVER (
               PARTITION BY article_id ORDER BY round(cosine, 9) DESC, similar_id)::INT AS rank,
           similar_id, cosine
    FROM ({similarities_query}) QUALIFY rank <= 10
    """


def content_recs_sql(
    pairs_query: str = PAIRS, catalog_query: str = ARTICLE_CATALOG
) -> str:
    """Build SQL for each user's top ten unread articles by title similarity."""
    return f"""
    WITH {title_space_ctes(catalog_query)},
    scored AS (
        SELECT user_id, similar_id AS article_id, sum(cosine) AS score
        FROM ({pairs_query}) JOIN ({top_ten_similar_sql("FROM cosines")}) USING (article_id) GROUP BY 1, 2
    )
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, article_id)::INT
               AS rank,
           article_id, score
    FROM scored ANTI JOIN ({pairs_query}) USING (user_id, article_id) QUALIFY rank <= 10
    """


_POINTS_CTE = """
points AS (
    SELECT article_id, category FROM titles JOIN platform_articles USING (article_id)
    WHERE category IS NOT NULL
),
couples AS (
    SELECT a.article_id, a.category, b.article_id AS similar_id, b.category AS other_category,
           coalesce(cosine, 0) AS cosine
    FROM points a JOIN points b ON a.article_id != b.article_id
    LEFT JOIN cosines c ON c.article_id = a.article_id AND c.similar_id = b.article_id
)
"""

_HEADLINES = """
SELECT article_id, headline AS title FROM platform_articles ANTI JOIN titles USING (article_id)
"""

TITLE_TERMS = term_counts_sql(ARTICLE_CATALOG)

TITLE_VOCABULARY = f"WITH {title_space_ctes()} SELECT * FROM vocabulary"

TITLE_TFIDF = f"WITH {title_space_ctes()} SELECT * FROM weights"

HEADLINE_TFIDF = f"WITH {title_space_ctes()} {tfidf_weights_sql(_HEADLINES)}"

NEW_ARTICLE_NEIGHBORS = f"WITH {title_space_ctes()} {top_ten_similar_sql(cosine_similarities_sql(tfidf_weights_sql(_HEADLINES)))}"

NEW_ARTICLE_AUDIENCE = f"""
WITH {title_space_ctes()},
profiles AS (
    SELECT user_id, term,
           sum(weight) / sqrt(sum(sum(weight) ** 2) OVER (PARTITION BY user_id)) AS taste
    FROM ({PAIRS}) JOIN weights USING (article_id) GROUP BY user_id, term
),
matches AS (
    SELECT article_id, user_id, sum(weight * taste) AS cosine
    FROM ({tfidf_weights_sql(_HEADLINES)}) JOIN profiles USING (term) GROUP BY ALL
)
SELECT article_id,
       row_number() OVER (
           PARTITION BY article_id ORDER BY round(cosine, 9) DESC, pairs DESC, user_id
       )::INT AS rank,
       user_id, cosine
FROM matches JOIN (SELECT user_id, count(*) AS pairs FROM ({PAIRS}) GROUP BY ALL) USING (user_id)
ANTI JOIN ({PAIRS}) USING (user_id, article_id)
QUALIFY rank <= 10
"""

CATEGORY_SILHOUETTE = f"""
WITH {title_space_ctes()}, {_POINTS_CTE},
squares AS (
    SELECT *, (article_id IN (SELECT article_id FROM weights))::INT
              + (similar_id IN (SELECT article_id FROM weights))::INT - 2 * cosine AS square
    FROM couples
),
means AS (
    SELECT article_id, category, other_category, avg(sqrt(if(square < 1e-13, 0, square))) AS mean
    FROM squares GROUP BY ALL
),
sides AS (
    SELECT article_id, category, max(mean) FILTER (category = other_category) AS a,
           min(mean) FILTER (category != other_category) AS b
    FROM means GROUP BY ALL HAVING b IS NOT NULL
),
scores AS (
    SELECT category, if(a IS NULL OR a + b = 0, 0, (b - a) / greatest(a, b)) AS score FROM sides
)
SELECT category, count(*) AS articles, avg(score) AS silhouette,
       (SELECT avg(score) FROM scores) AS overall_silhouette
FROM scores GROUP BY category
"""

SIMILAR_ARTICLES_ON_REQUEST = f"""
WITH {title_space_ctes()}, {_POINTS_CTE}
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(cosine, 9) DESC, similar_id)::INT
           AS rank,
       article_id, similar_id, cosine
FROM ({valid_requests_sql("article_requests")}) JOIN couples USING (article_id)
WHERE category = other_category QUALIFY rank <= wanted
"""

CONTENT_USER_RECS = content_recs_sql()

BLENDED_RECS = f"""
WITH popular AS (
    SELECT user_id, article_id,
           row_number() OVER (PARTITION BY user_id ORDER BY rank)::INT AS popular_rank
    FROM (
        FROM (SELECT DISTINCT user_id FROM interactions WHERE user_id IS NOT NULL),
             ({ranked_articles_sql()})
    ) ANTI JOIN ({PAIRS}) USING (user_id, article_id) QUALIFY popular_rank <= 10
),
fused AS (
    SELECT user_id, article_id, coalesce(1 / rank, 0) + coalesce(1 / popular_rank, 0) AS score,
           rank AS content_rank, popular_rank
    FROM ({CONTENT_USER_RECS}) FULL JOIN popular USING (user_id, article_id)
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, article_id)::INT
           AS rank,
       article_id, score, content_rank, popular_rank
FROM fused QUALIFY rank <= 10
"""

REC_LIST_DIVERSITY = f"""
WITH {title_space_ctes()}, lists AS ({top_ten_recs_sql(ORDER_BY_ACTIVITY, 30)})
SELECT a.user_id, max(a.rank) AS list_size,
       avg(coalesce(cosine, 0)) FILTER (a.rank < b.rank) AS mean_cosine,
       max(coalesce(cosine, 0)) FILTER (a.rank < b.rank) AS max_cosine
FROM lists a JOIN lists b USING (user_id)
LEFT JOIN cosines c ON c.article_id = a.article_id AND c.similar_id = b.article_id
GROUP BY a.user_id
"""
