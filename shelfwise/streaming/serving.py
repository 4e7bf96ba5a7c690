"""Serve streaming requests from precomputed recommendations and attribute later views to them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shelfwise.functions.times import (
    MICROSECONDS_PER_UNIT,
    to_epoch_micros,
    to_time_bucket,
)
from shelfwise.operators import collaborative
from shelfwise.operators.matrix import PAIR_COLUMNS, known_users
from shelfwise.operators.popularity import top_article_ids
from shelfwise.operators.requests import check_requests
from shelfwise.plans.joins import join_prefix, skew_safe_join
from shelfwise.plans.lineage import materialize, temporary_steps
from shelfwise.plans.ranking import top_n_per_group, running_totals
from shelfwise.sources.store import AppendOnlyTable, Store
from shelfwise.streaming.sinks import batch_writer

# A view is attributed to a request if it occurs within the following hour.
ATTRIBUTION_WINDOW_MICROSECONDS = MICROSECONDS_PER_UNIT["hour"]


class StoredLists:
    """Precomputed collaborative recommendations, with a popularity fallback for unknown users."""

    def __init__(self, store: Store):
        self._personal = store.table("personal_lists")
        self._popular = store.table("popular_list")

    def exists(self) -> bool:
        """Return whether `refresh` has completed at least once."""
        return self._personal.exists()

    def refresh(self, interactions: DataFrame, users: DataFrame | None = None) -> None:
        """Rebuild the lists for `users` (default: all). Streams use them from their next batch."""
        self._popular.replace(top_article_ids(interactions))
        # Known users without candidates keep one null row so they are not treated as unknown.
        all_users = known_users(interactions.filter("article_id IS NOT NULL"))
        with temporary_steps(interactions.sparkSession):
            recs = materialize(collaborative.recommend(interactions, users=users))
            users_without_recs = all_users.join(
                recs.filter("rank = 1"), "user_id", "left_anti"
            )
            self._personal.replace(
                recs.unionByName(users_without_recs, allowMissingColumns=True)
            )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Join valid requests to recommendations, adding `rank`, `article_id` and `source`."""
        user_recs = self._personal.read().join(
            known_users(requests), "user_id", "left_semi"
        )
        personalized = requests.join(user_recs, "user_id").filter("rank <= top_n")
        columns = [
            *requests.columns,
            "rank",
            "article_id",
            F.lit("neighbors").alias("source"),
        ]
        cold_start_requests = requests.join(user_recs, "user_id", "left_anti")
        return personalized.select(*columns).unionByName(
            self.popular(cold_start_requests)
        )

    def popular(self, requests: DataFrame) -> DataFrame:
        """Return the most popular articles for every request, with the same schema as `answer`."""
        recs = join_prefix(requests, self._popular.read(), [], F.col("top_n"))
        return recs.selectExpr(
            *requests.columns, "rank", "article_id", "'popular' AS source"
        )


def serve_requests(
    requests: DataFrame, lists: StoredLists, store: Store
) -> DataStreamWriter:
    """Append each request's recommendations exactly once, quarantining invalid `top_n` requests."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid, rejected = check_requests(batch_df)
        store.table("rejected_requests").append(rejected, batch_id)
        responses = lists.answer(valid).select(
            "request_id", "rank", "article_id", "source"
        )
        store.table("answers").append(responses, batch_id)

    return batch_writer(
        requests.dropDuplicates(["request_id"]), store, "answers", process_batch
    )


def answers(store: Store) -> DataFrame:
    """Read all recommendations written by `serve_requests`."""
    schema = "request_id bigint, rank int, article_id string, source string"
    return store.table("answers").read(schema)


def track_hits(
    requests: DataFrame, feed: DataFrame, lists: StoredLists, store: Store
) -> DataStreamWriter:
    """Write a request's outcome whenever the request or a potentially attributable view arrives.

    Either side can be arbitrarily late, so no watermark could finalize a stream-stream outer join.
    Both sides are persisted instead. Each request is stored as "watch" rows: one wildcard row that
    matches any article, plus one row per recommended article.
    """
    valid, _ = check_requests(
        requests.filter("user_id IS NOT NULL AND requested_at IS NOT NULL")
    )
    request_events = valid.select(
        "request_id", "user_id", "top_n", to_epoch_micros("requested_at").alias("at")
    )
    view_events = feed.select(
        "seq", *PAIR_COLUMNS, to_epoch_micros("viewed_at").alias("at")
    )
    view_events = view_events.dropna().dropDuplicates(["seq"])
    watches_table = store.journal("request_watches", "day")
    views_table = store.journal("request_views", "day")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = batch_df.withColumn("day", to_time_bucket("at", "day"))
        new_requests = batch_df.filter("request_id IS NOT NULL").select(
            *request_events.columns, "day"
        )
        watches = lists.answer(new_requests).unionByName(
            new_requests, allowMissingColumns=True
        )
        watches = watches.drop("top_n", "source")
        views = batch_df.filter("seq IS NOT NULL").select(*view_events.columns, "day")
        watches_table.append(watches)
        views_table.append(views)

        affected = materialize(
            _read_near_anchors(watches_table, watches.schema, batch_df, hours=(-1, 0))
        )
        outcomes = match_views(
            affected,
            _read_near_anchors(views_table, views.schema, affected, hours=(0, 1)),
        )
        store.journal("request_outcomes").append(outcomes)

    events = request_events.unionByName(view_events, allowMissingColumns=True)
    return batch_writer(events, store, "request_outcomes", process_batch)


def request_outcomes(store: Store) -> DataFrame:
    """Read the latest outcome per request as `(request_id, following_views, best_rank, hit)`."""
    schema = "request_id bigint, following_views bigint, best_rank int, hit boolean"
    outcomes = store.journal("request_outcomes").read(schema)
    return top_n_per_group(
        outcomes, ["request_id"], [F.desc("following_views")], 1
    ).drop("rank")


def match_views(watches: DataFrame, views: DataFrame) -> DataFrame:
    """Attribute views to the requests in `watches` and return one outcome per request.

    The view count for a watch row is the running total at the end of its attribution window minus
    the total at the start. Merging requests and views in time order this way avoids a many-to-many
    join for highly active users.
    """
    view_counts = views.selectExpr(
        "user_id", "explode(array(article_id, NULL)) AS article_id", "at", "1 AS views"
    )
    view_counts = view_counts.groupBy(*PAIR_COLUMNS, "at").agg(
        F.sum("views").alias("views")
    )
    window_bounds = watches.withColumn("sign", F.explode(F.lit([-1, 1]))).withColumns(
        {
            "at": F.expr(f"if(sign < 0, at, at + {ATTRIBUTION_WINDOW_MICROSECONDS})"),
            "views": F.lit(0),
        }
    )
    timeline = window_bounds.unionByName(view_counts, allowMissingColumns=True)
    return (
        running_totals(
            timeline,
            PAIR_COLUMNS,
            ["at", F.asc_nulls_first("request_id")],
            so_far="views",
        )
        .filter("request_id IS NOT NULL")
        .groupBy("request_id", "rank")
        .agg(F.expr("sum(sign * so_far) AS views"))
        .groupBy("request_id")
        .agg(
            F.expr("max(views) FILTER (WHERE rank IS NULL) AS following_views"),
            F.expr("min(rank) FILTER (WHERE views > 0) AS best_rank"),
        )
        .withColumn("hit", F.col("best_rank").isNotNull())
    )


def _read_near_anchors(
    table: AppendOnlyTable,
    schema: StructType,
    anchors: DataFrame,
    hours: tuple[int, int],
) -> DataFrame:
    """Read distinct rows for each anchor's user in hour buckets within `hours` of the anchor's."""
    hour = to_time_bucket("at", "hour")
    nearby_hours = F.explode(F.sequence(hour + hours[0], hour + hours[1])).alias("hour")
    join_keys = anchors.select("user_id", nearby_hours).distinct()
    days = [
        day
        for (day,) in join_keys.select(F.floor(F.col("hour") / 24)).distinct().collect()
    ]
    candidates = (
        table.read(schema).filter(F.col("day").isin(days)).withColumn("hour", hour)
    )
    return (
        skew_safe_join(candidates, join_keys, join_keys.columns)
        .drop("hour", "day")
        .distinct()
    )
