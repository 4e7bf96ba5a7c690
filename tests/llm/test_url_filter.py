"""Tests for the URL digest index against a linear scan of all rules. All hosts are fictitious."""

import random

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import url_filter
from shelfwise.llm.url_filter import build_index, classify_urls
from shelfwise.plans.lineage import small_table
from tests.llm.corpora import with_clashing_columns
from tests.support import rows_of


def build_rule_index(spark, rules, index_dir, **options):
    rules_df = small_table(spark, rules, "host string, path string, verdict string")
    return build_index(rules_df, str(index_dir), **options)


def pages(spark, urls):
    return with_clashing_columns(
        small_table(spark, list(enumerate(urls)), "page_id long, url string")
    )


@pytest.mark.parametrize("colliding", [False, True])
def test_multi_segment_index_matches_linear_scan(
    spark, tmp_path, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(
            url_filter, "digest", lambda rule: F.shiftleft(F.xxhash64(rule), 61)
        )
    rng = random.Random(5)

    def generate_host_and_path() -> tuple[str, str]:
        path = "/" + "".join(rng.choices("pé/", k=rng.randint(0, 4)))
        return ".".join(rng.choices("abcd", k=rng.randint(1, 4))), rng.choice(
            [path] * 9 + [""]
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    lookups = [generate_host_and_path() for _ in range(600)]
    expected = []
    for page_id, (host, path) in enumerate(lookups):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        best = max(
            matching_rules,
            key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]),
            default=None,
        )
        expected.append(
            (page_id, best[0] + best[1], best[2]) if best else (page_id, None, "block")
        )

    index = build_rule_index(spark, rules, tmp_path, per_segment=40)
    result = classify_urls(
        pages(spark, [f"http://{h}{p}" for h, p in lookups]), index, default="block"
    )
    assert len(index.segments) > 4
    assert rows_of(result, "page_id", "rule", "verdict") == expected


def test_handles_invalid_rules_and_empty_input(spark, tmp_path):
    index = build_rule_index(
        spark, [(None, "/", "block"), ("a.b", "c", "block")], tmp_path / "none"
    )
    assert rows_of(classify_urls(pages(spark, ["http://a.bc"]), index), "verdict") == [
        ("allow",)
    ]
    assert classify_urls(pages(spark, []), index).isEmpty()
    with pytest.raises(ValueError, match="allow or block"):
        build_rule_index(spark, [("a", "/", None)], tmp_path / "odd")
