"""DuckDB SQL for the matrix jobs."""

from shelfwise.jobs.popularity_sql import with_titles_sql


def distinct_pairs_sql(log_table: str = "interactions") -> str:
    """Build SQL for the distinct non-null user-article pairs in `log_table`."""
    return f"""
    SELECT DISTINCT user_id, article_id FROM {log_table}
    WHERE user_id IS NOT NULL AND article_id IS NOT NULL
    """


PAIRS = distinct_pairs_sql()

EMAIL_MAPPER = """
SELECT email, row_number() OVER (ORDER BY min(seq)) AS user_key, min(seq) AS first_seq
FROM interactions WHERE email IS NOT NULL GROUP BY email
"""

USER_ARTICLES = with_titles_sql(f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY article_id)::INT AS position,
       article_id
FROM ({PAIRS})
""")

USER_ITEM_MATRIX = f"""
SELECT *, dense_rank() OVER (ORDER BY user_id) - 1 AS user_index,
       dense_rank() OVER (ORDER BY article_id) - 1 AS article_index
FROM ({PAIRS})
"""

WIDE_MATRIX_EXPORT = f"""
SELECT user_id, max(max(article_index) + 1) OVER () AS width,
       list(article_index ORDER BY article_index) AS ones,
       list(article_id ORDER BY article_index) AS article_ids
FROM ({USER_ITEM_MATRIX}) GROUP BY user_id
"""
