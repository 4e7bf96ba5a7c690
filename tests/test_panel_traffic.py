"""Tests that a popular article's largest sets are pruned to the items its queries can match."""

from shelfwise.operators import overlap
from shelfwise.operators.overlap_tiles import RankingSpec
from tests.support import rows_of, small_table


def test_candidate_sets_drop_items_rarer_than_tile_item(spark):
    codes = [
        overlap.first_code_above(overlap.RARE_HOLDERS) + offset for offset in range(4)
    ]
    schema = "id bigint, size bigint, items array<bigint>, hidden bigint, dropped int, quota bigint"
    sets = small_table(spark, [(1, 4, codes, 0, 0, 10)], schema)
    tiles = overlap._panel_tiles(sets, sets, RankingSpec(False, True, 10)).filter(
        "offered"
    )
    expected = [(code, codes[i:]) for i, code in enumerate(codes)]
    assert rows_of(tiles, "item", "items") == expected
