"""Longest common prefix (LCP) intervals: nested suffix array ranges that share a prefix.

Adjacent intervals are merged bottom-up, longest LCP first (Abouelhoda, Kurtz and Ohlebusch, 2004).
Each block of slots is merged as far as possible independently of the other blocks. This leaves at
most two open nodes per prefix length, which are grouped into the blocks of the next level.
"""

from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfwise.llm.storage import step
from shelfwise.llm.suffix_array import POSITION_COLUMNS
from shelfwise.plans.ranking import max_size

BLOCK_SLOTS = 1 << 16
BLOCKS_PER_BLOCK = 256

_FIELDS = ["slot", "lcp", "length", "copies", "before", *POSITION_COLUMNS]


class _IntervalNode(NamedTuple):
    """An interval starting at `slot` whose suffixes share a prefix of `length` symbols.

    `lcp` is the common prefix length with the previous slot. `before` is the symbol preceding all
    of the suffixes, if they have one in common. `first` is their earliest position.
    """

    slot: int
    lcp: int
    length: int
    copies: int
    before: int | None
    first: tuple


def merge_intervals(suffix_array: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge LCP intervals and return the repeats and each suffix's longest earlier match.

    `suffix_array` is the output of `build_suffix_array` and must include a `before` column.

    Repeats are `(*POSITION_COLUMNS, length, copies, before)` for the first occurrence of each
    right-maximal repeat. Matches are `(*POSITION_COLUMNS, length, source)`, where the first
    occurrence of a suffix shares a prefix with an earlier suffix in document `source`.
    """
    nodes = suffix_array.selectExpr(
        *_FIELDS[:2], "remaining AS length", *_FIELDS[3:5], "first.*"
    )
    schema = nodes.selectExpr("*", "id AS source", "'' AS kind").schema.toNullable()
    levels = []
    block_size = BLOCK_SLOTS
    max_slot = max_size(suffix_array, "slot")
    while True:
        is_last_level = block_size > max_slot

        def merge_block(block: pa.Table) -> pa.Table:
            rows = zip(
                *(
                    column.to_pylist()
                    for column in block.sort_by("slot").select(_FIELDS)
                )
            )
            records = _merge_nodes(
                [_IntervalNode(*row[:5], row[5:]) for row in rows], is_last_level
            )
            columns = list(zip(*records)) or [[]] * len(schema)
            return pa.table(columns, schema=to_arrow_schema(schema))

        blocks = nodes.withColumn("block", F.expr(f"slot DIV {block_size}")).groupBy(
            "block"
        )
        levels.append(step(blocks.applyInArrow(merge_block, schema)))
        if is_last_level:
            break
        nodes = levels[-1].where("kind = 'open'").select(_FIELDS)
        block_size = block_size * BLOCKS_PER_BLOCK

    results = reduce(DataFrame.union, levels)
    repeats = results.where("kind = 'repeat'").select(
        *POSITION_COLUMNS, "length", "copies", "before"
    )
    return repeats, results.where("kind = 'match'").select(
        *POSITION_COLUMNS, "length", "source"
    )


def _merge_nodes(nodes: list[_IntervalNode], is_last_level: bool) -> list[tuple]:
    """Merge consecutive nodes and return `(*_FIELDS, source, kind)` records."""
    records, stack = [], []

    def emit(kind: str, node: _IntervalNode, source: int | None = None) -> None:
        records.append((*node[:5], *node.first, source, kind))

    # At the last level, two sentinel nodes with an LCP of 0 flush any intervals that are still open.
    for node in nodes + [nodes[-1]._replace(lcp=0, length=0)] * 2 * is_last_level:
        while len(stack) > 1 and stack[-1].lcp >= max(node.lcp, stack[-2].lcp):
            right, left = stack.pop(), stack.pop()
            for child in (left, right):
                if child.length > right.lcp and child.copies > 1:
                    emit("repeat", child)
            earlier, later = (
                (left, right) if left.first < right.first else (right, left)
            )
            if right.lcp:
                emit("match", later._replace(length=right.lcp), earlier.first[0])
            preceding_symbol = left.before if left.before == right.before else None
            copies = left.copies + right.copies
            stack.append(
                _IntervalNode(
                    left.slot,
                    left.lcp,
                    right.lcp,
                    copies,
                    preceding_symbol,
                    earlier.first,
                )
            )
        stack.append(node)
    for node in () if is_last_level else stack:
        emit("open", node)
    return records
