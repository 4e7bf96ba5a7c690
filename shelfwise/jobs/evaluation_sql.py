"""DuckDB SQL for the train/test split and evaluation jobs."""

from shelfwise.jobs.collaborative_sql import (
    ORDER_BY_ID,
    ORDER_BY_ACTIVITY,
    top_ten_recs_sql,
)
from shelfwise.jobs.content_sql import CONTENT_USER_RECS, content_recs_sql
from shelfwise.jobs.matrix_sql import PAIRS
from shelfwise.jobs.popularity_sql import ARTICLE_CATALOG, ranked_articles_sql

_SAMPLING_HASH = "md5('42:' || user_id || ':' || article_id)"

EVAL_POPULATION = f"""
SELECT *, eligible OR count(*) FILTER (eligible) OVER () < 20 AS evaluated
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS user_pairs, user_pairs >= 2 AS eligible
    FROM ({PAIRS})
)
"""

_EVAL_POOL = f"SELECT *, count(*) OVER () AS n FROM ({EVAL_POPULATION}) WHERE evaluated"

CAN_STRATIFY = f"""
SELECT count(*) AS pairs, count(DISTINCT user_id) AS users, count(DISTINCT article_id) AS articles,
       min(user_pairs) AS min_user_pairs,
       users >= 2 AND articles >= 3 AND min_user_pairs >= 2 AS can_stratify,
       ceil(pairs / 10) >= users AS enough_test_pairs
FROM ({_EVAL_POOL})
"""


def random_split_sql(test_denominator: int) -> str:
    """Build SQL that holds out the `1 / test_denominator` of pairs with the lowest hashes."""
    return f"""
    SELECT user_id, article_id,
           if(row_number() OVER (ORDER BY {_SAMPLING_HASH}) <= ceil(n / {test_denominator}), 'test', 'train') AS split
    FROM ({_EVAL_POOL}) WHERE n >= 2
    """


RANDOM_SPLIT = random_split_sql(10)

STRATIFIED_SPLIT = f"""
WITH pool AS (SELECT *, n - ceil(n / 10)::BIGINT AS t FROM ({_EVAL_POOL}) WHERE n >= 2),
quotas AS (
    SELECT user_id,
           user_pairs * t // n + (
               row_number() OVER (ORDER BY user_pairs * t % n DESC, md5('42:' || user_id))
               <= t - sum(user_pairs * t // n) OVER ())::INT AS places
    FROM (SELECT DISTINCT user_id, user_pairs, n, t FROM pool)
)
SELECT user_id, article_id,
       if(row_number() OVER (PARTITION BY user_id ORDER BY {_SAMPLING_HASH} DESC) <= places, 'train', 'test')
           AS split
FROM pool JOIN quotas USING (user_id)
"""

SPLIT_WITH_FALLBACK = f"""
SELECT * FROM (
    SELECT *, 'non-stratified' AS method FROM ({RANDOM_SPLIT})
    UNION ALL SELECT *, 'stratified by user_id' FROM ({STRATIFIED_SPLIT})
    UNION ALL SELECT *, 'non-stratified (fallback)' FROM ({random_split_sql(20)})
) WHERE method = (
    SELECT CASE WHEN NOT can_stratify THEN 'non-stratified'
                WHEN enough_test_pairs THEN 'stratified by user_id'
                ELSE 'non-stratified (fallback)' END
    FROM ({CAN_STRATIFY})
)
"""

TIME_SPLIT = """
SELECT *, if(rank() OVER (ORDER BY first_viewed_at) <= ceil(9 * count(*) OVER () / 10),
             'train', 'test') AS split
FROM (
    SELECT user_id, article_id, min(viewed_at) AS first_viewed_at FROM interactions
    WHERE user_id IS NOT NULL AND article_id IS NOT NULL AND viewed_at IS NOT NULL GROUP BY ALL
)
"""

_RECOMMENDER_QUERIES = {
    "cf_basic": top_ten_recs_sql(ORDER_BY_ID, 10, "train"),
    "cf_improved": top_ten_recs_sql(ORDER_BY_ACTIVITY, 30, "train"),
    "content": content_recs_sql(
        "FROM train", f"FROM ({ARTICLE_CATALOG}) SEMI JOIN train USING (article_id)"
    ),
}


def user_metrics_sql(
    split_sql: str, recommenders: list[str], cutoffs: list[int]
) -> str:
    """Build SQL for `hit`, `recall` and `average_precision` per recommender, k and test user."""
    personalized_recs_sql = "".join(
        f"UNION ALL SELECT '{name}', user_id, rank, article_id FROM ({query})\n"
        for name, query in _RECOMMENDER_QUERIES.items()
        if name in recommenders
    )
    return f"""
    WITH sides AS MATERIALIZED ({split_sql}),
    train AS MATERIALIZED (SELECT user_id, article_id FROM sides WHERE split = 'train'),
    test AS (SELECT user_id, article_id FROM sides WHERE split = 'test'),
    tested AS (
        SELECT user_id, count(*) AS relevant, unnest({recommenders}) AS recommender,
               if(user_id IN (SELECT user_id FROM train), 'known', 'new') AS segment
        FROM test GROUP BY user_id
    ),
    lists AS (
        SELECT recommender, user_id, rank, article_id FROM tested, ({ranked_articles_sql("train")})
        WHERE rank <= 10 AND (recommender = 'popular' OR segment = 'new')
        {personalized_recs_sql}
    ),
    found AS (
        SELECT *, row_number() OVER (PARTITION BY recommender, user_id ORDER BY rank) AS so_far
        FROM lists JOIN test USING (user_id, article_id)
    )
    SELECT recommender, segment, k, user_id, count(*) FILTER (rank <= k) > 0 AS hit,
           count(*) FILTER (rank <= k) / relevant AS recall,
           coalesce(sum(so_far / rank) FILTER (rank <= k), 0) / least(k, relevant)
               AS average_precision
    FROM (SELECT *, unnest({cutoffs}) AS k FROM tested)
    LEFT JOIN found USING (recommender, user_id)
    GROUP BY recommender, segment, k, user_id, relevant
    """


_METRIC_AGGREGATES = """
count(user_id) AS users_evaluated, coalesce(avg(hit::INT), 0) AS hit_rate,
coalesce(avg(recall), 0) AS recall, coalesce(avg(average_precision), 0) AS mean_average_precision
"""
_BASELINES = ["popular", "cf_basic", "cf_improved"]
_CUTOFFS = [1, 3, 5, 10]

HIT_RATE = f"""
SELECT recommender, count(user_id) AS users_evaluated, count(*) FILTER (hit) AS hits,
       coalesce(avg(hit::INT), 0) AS hit_rate
FROM (SELECT unnest({_BASELINES}) AS recommender)
LEFT JOIN ({user_metrics_sql(SPLIT_WITH_FALLBACK, _BASELINES, [10])}) USING (recommender)
GROUP BY recommender
"""

RANKING_METRICS = f"""
SELECT k, {_METRIC_AGGREGATES} FROM (SELECT unnest({_CUTOFFS}) AS k)
LEFT JOIN ({user_metrics_sql(TIME_SPLIT, ["cf_improved"], _CUTOFFS)}) USING (k) GROUP BY k
"""

# The comparison excludes the latent factor model, which cannot be trained in SQL.
COMPARE_EXACT_METHODS = f"""
SELECT recommender, segment, {_METRIC_AGGREGATES}
FROM (
    SELECT *, unnest(['known', 'new']) AS segment
    FROM (SELECT unnest({[*_BASELINES, "content"]}) AS recommender)
)
LEFT JOIN ({user_metrics_sql(TIME_SPLIT, [*_BASELINES, "content"], [10])}) USING (recommender, segment)
GROUP BY recommender, segment
"""

REC_COVERAGE_NOVELTY = f"""
WITH readers AS (SELECT article_id, count(*) AS readers FROM ({PAIRS}) GROUP BY article_id),
lists AS (
    SELECT 'cf_basic' AS recommender, user_id, rank, article_id FROM ({top_ten_recs_sql(ORDER_BY_ID, 10)})
    UNION ALL
    SELECT 'cf_improved', user_id, rank, article_id FROM ({top_ten_recs_sql(ORDER_BY_ACTIVITY, 30)})
    UNION ALL
    SELECT 'content', user_id, rank, article_id FROM ({CONTENT_USER_RECS})
)
SELECT recommender, count(rank) AS recommendations, count(DISTINCT user_id) AS users_served,
       count(*) FILTER (rank = 10) AS full_lists, count(DISTINCT article_id) AS articles_shown,
       count(DISTINCT article_id) FILTER (readers > 0) / (SELECT greatest(count(*), 1) FROM readers)
           AS article_coverage,
       avg(log2((SELECT greatest(count(DISTINCT user_id), 1) FROM ({PAIRS}))
                / coalesce(readers, 1))) FILTER (rank > 0) AS novelty
FROM (SELECT unnest(['cf_basic', 'cf_improved', 'content']) AS recommender)
LEFT JOIN lists USING (recommender) LEFT JOIN readers USING (article_id)
GROUP BY recommender
"""
