"""Streams and updates restarted after a failure between two writes match an uninterrupted run."""

import pytest

from shelfwise.jobs import streams, streams_sql, updates, updates_sql
from shelfwise.jobs.collaborative_sql import ORDER_BY_ACTIVITY, top_ten_recs_sql
from shelfwise.jobs.matrix_sql import PAIRS, distinct_pairs_sql
from shelfwise.sources.tables import stream_email_feed
from shelfwise.streaming import views
from shelfwise.streaming.sinks import run_available_now
from tests import datasets
from tests.support import assert_same_table, rows_of, run_sql, stop_before_writing

TABLES = datasets.odd_tables()


def write_input_batch(data_dir, batch_id: int) -> None:
    """Write half of the feed and requests. Duplicates and consecutive events span both batches."""
    for name in ("view_feed", "user_requests"):
        path = data_dir / f"{name}.parquet" / f"{batch_id}.parquet"
        datasets.write_table(path, name, TABLES[name][batch_id::2] + TABLES[name][:5])


@pytest.fixture
def folder(tmp_path):
    data_dir = tmp_path / "data"
    datasets.write_table(
        data_dir / "interactions.parquet", "interactions", TABLES["interactions"]
    )
    write_input_batch(data_dir, 0)
    return data_dir


@pytest.mark.parametrize(
    ("name", "last_table"),
    [
        ("stream_article_ranking", "article_popularity"),
        ("stream_trending_articles", "trending_articles"),
        ("stream_user_activity", "user_profiles"),
        ("stream_new_pairs", "matrix_new_cells"),
        ("stream_serve_requests", "answers"),
        ("stream_request_hits", "request_outcomes"),
    ],
)
def test_stream_recovers_from_mid_batch_failure(spark, folder, store, name, last_table):
    def run_job():
        return getattr(streams, name)(spark, str(folder), store.folder)

    run_job()
    write_input_batch(folder, 1)
    with stop_before_writing(last_table):
        run_job()
    assert_same_table(
        run_job().toArrow(), run_sql(folder, getattr(streams_sql, name.upper()))
    )

    if name == "stream_new_pairs":
        all_pairs = run_sql(folder, f"{PAIRS} UNION {distinct_pairs_sql('view_feed')}")
        assert rows_of(views.matrix(store)) == rows_of(all_pairs)
    if name == "stream_serve_requests":
        invalid = run_sql(
            folder, "SELECT DISTINCT request_id FROM user_requests WHERE top_n < 1"
        )
        assert rows_of(
            store.table("rejected_requests").read(), "request_id"
        ) == rows_of(invalid)


def test_email_surrogate_keys_are_stable_across_batches_and_restarts(
    spark, folder, store
):
    def run_job():
        return rows_of(streams.stream_email_users(spark, str(folder), store.folder))

    initial_rows = run_job()
    write_input_batch(folder, 1)
    # Synthetic late-arriving email: it has the lowest `seq` but arrives in the second batch.
    late = [(-1, None, "late@x", None, None, None)]
    datasets.write_table(
        folder / "view_feed.parquet" / "late.parquet", "view_feed", late
    )
    for table in ("addresses", "keyed_views"):
        with stop_before_writing(table):
            run_job()

    def emails_by_seq(rows: list[tuple]) -> list[str]:
        return [
            view[2]
            for view in sorted(rows, key=lambda view: view[0])
            if view[2] is not None
        ]

    feed = TABLES["view_feed"]
    known = emails_by_seq(TABLES["interactions"])
    emails = (
        known + emails_by_seq(feed[::2] + feed[:5]) + emails_by_seq(feed[1::2] + late)
    )
    keys = {
        email: (n, email not in known)
        for n, email in enumerate(dict.fromkeys(emails), 1)
    }
    expected = {
        (row[0], row[2], *keys.get(row[2], (None, None)), row[3]) for row in feed + late
    }
    assert run_job() == sorted(expected) and set(initial_rows) < expected


def test_user_profiles_can_be_keyed_by_email(spark, folder, store):
    run_available_now(
        views.write_user_activity(stream_email_feed(spark, str(folder)), store)
    )
    query = "SELECT email, count(DISTINCT seq) FROM view_feed WHERE email IS NOT NULL GROUP BY 1"
    activity_df = views.read_user_activity(store, user_type="string")
    assert rows_of(activity_df, "user_id", "views") == rows_of(run_sql(folder, query))


@pytest.mark.parametrize(
    ("name", "table"),
    [("merge_feed_into_log", "log"), ("upsert_article_stats", "article_stats")],
)
def test_incremental_updates_are_idempotent(spark, folder, store, name, table):
    def run_job():
        return getattr(updates, name)(spark, str(folder), store.folder)

    run_job()
    write_input_batch(folder, 1)
    with stop_before_writing(table):
        run_job()
    for _ in range(2):
        assert_same_table(
            run_job().toArrow(), run_sql(folder, getattr(updates_sql, name.upper()))
        )


def test_recommendation_refresh_matches_full_recompute_and_is_idempotent(
    spark, folder, store
):
    assert rows_of(updates.refresh_user_recs(spark, str(folder), store.folder))
    assert rows_of(updates.refresh_user_recs(spark, str(folder), store.folder)) == []
    expected = run_sql(
        folder,
        top_ten_recs_sql(ORDER_BY_ACTIVITY, 30, f"({updates_sql.MERGE_FEED_INTO_LOG})"),
    )
    stored_df = store.table("user_lists").read()
    assert rows_of(stored_df) == rows_of(expected, *stored_df.columns)
