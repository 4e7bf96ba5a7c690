"""Sessionization needs one shuffle and gives the same result when skewed users span tasks."""

from shelfwise.operators import sessions
from tests.support import rows_of


def test_sessionize_shuffles_once_and_matches_skew_handling_path(
    spark, monkeypatch, capsys
):
    log_df = spark.range(900).selectExpr(
        "id AS seq",
        "if(id % 3 = 0, 0, nullif(id % 7, 5)) AS user_id",
        "string(pmod(hash(id, 1), 6)) AS article_id",
        "timestamp_seconds(pmod(hash(id), 400) * 600)::timestamp_ntz AS viewed_at",
    )
    sessions_df = sessions.sessionize(log_df)
    sessions_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    expected = rows_of(sessions_df)
    for max_views in (0, 200):
        monkeypatch.setattr(sessions, "MAX_VIEWS_PER_USER", max_views)
        assert rows_of(sessions.sessionize(log_df)) == expected
