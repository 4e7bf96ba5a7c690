"""Tests that a subset of users is sessionised without sorting the full view log."""

from shelfwise.jobs.engagement import read_sessions
from tests.support import log_table, rows_of, small_table


def test_sessions_for_user_subset_match_full_run(spark, tmp_path):
    log = log_table(spark, [(u, f"a{a}") for u in range(200) for a in range(3)])
    log.write.parquet(str(tmp_path / "interactions.parquet"))
    log_table(spark, [(1, "moved")]).write.parquet(str(tmp_path / "view_feed.parquet"))
    subset = read_sessions(
        spark, str(tmp_path), small_table(spark, [(0,), (1,)], "user_id bigint")
    )
    all_sessions = read_sessions(spark, str(tmp_path))
    assert rows_of(subset.filter("user_id < 2")) == rows_of(
        all_sessions.filter("user_id < 2")
    )
    assert 6 <= subset.count() < 60
