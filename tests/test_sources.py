"""Tests for reading logs and CSV files. All data, including malformed input, is synthetic."""

import csv
import io
import random

import pytest
from shelfwise.operators.catalog import modal_titles
from shelfwise.sources.columns import normalize_log
from shelfwise.sources.tables import read_csv_log, read_parquet_log
from tests.support import rows_of, small_table


@pytest.mark.parametrize(
    ("header", "repaired"),
    [
        ("_c0,Unnamed: 0,Article_ID,Title,Email", "article_id,title,email,user_id"),
        ("index,user_id,article", "user_id,article_id,title"),
        ("Index,index,user_id,article_id", "index,user_id,article_id,title"),
        ("user_id,article_name,article_no", "user_id,article_id,article_no,title"),
    ],
)
def test_normalizes_columns(spark, header, repaired):
    df = spark.range(1).selectExpr(*(f"id AS `{name}`" for name in header.split(",")))
    assert normalize_log(df).columns == repaired.split(",")


@pytest.mark.parametrize(
    "header", ["article_id,title", "user_id,item", "user_id,article,Article"]
)
def test_rejects_missing_or_ambiguous_columns(spark, header):
    df = spark.range(1).selectExpr(*(f"id AS {name}" for name in header.split(",")))
    with pytest.raises(ValueError):
        normalize_log(df)


def test_float_ids_keep_decimal_point_without_scientific_notation(spark):
    ids = [7.0, 20006198.0, 1.5, float("nan"), None]
    df = normalize_log(
        small_table(spark, list(enumerate(ids)), "user_id int, article_id double")
    )
    assert [row[1] for row in rows_of(df)] == ["7.0", "20006198.0", "1.5", None, None]


def test_file_order_breaks_title_ties_when_seq_is_missing(spark, tmp_path):
    views = [(1, "a", "zeta"), (2, "a", "alpha")]
    df = small_table(spark, views, "user_id int, article_id string, title string")
    df.coalesce(1).write.parquet(str(tmp_path / "log"))
    assert (
        modal_titles(read_parquet_log(spark, str(tmp_path / "log"))).first().title
        == "zeta"
    )


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    title = 'say "hi", ' * 30_000
    with open(tmp_path / "log.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [["user_id", "article_id", "title"], [1, "a", title]]
        )
    assert read_csv_log(spark, str(tmp_path / "log.csv")).first().title == title


def test_read_csv_log_casts_types_and_assigns_seq(spark, tmp_path):
    (tmp_path / "1.csv").write_text(
        ",User_ID,Article,Viewed_At\n0,10.0,7,2024-01-02T03:04\n1,,8.0,x\n"
    )
    (tmp_path / "2.csv").write_text(
        "\ufeffuser_id,article_id,title\n9,7,NA\n9,7,too,long\n"
    )
    df = read_csv_log(spark, str(tmp_path))
    assert rows_of(
        df.selectExpr("seq", "user_id", "article_id", "title", "hour(viewed_at)")
    ) == [
        (1, 10, "7.0", None, 3),
        (2, None, "8.0", None, None),
        (3, 9, "7", None, None),
    ]


def test_read_csv_log_preserves_extra_columns(spark, tmp_path):
    (tmp_path / "1.csv").write_text(",user_id,Article,Seq,Page.Kind\n0,1,7,x,home\n")
    (tmp_path / "2.csv").write_text("user_id,article_id,device\n2,7,phone\n")
    df = read_csv_log(spark, str(tmp_path))
    assert df.columns[6:] == ["device", "page.kind", "original_seq"]
    assert [row[6:] for row in rows_of(df)] == [
        (None, "home", "x"),
        ("phone", None, None),
    ]
