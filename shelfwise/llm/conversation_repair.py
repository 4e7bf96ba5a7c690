"""Repair conversation structure with minimum-cost edits and an audit trail of every edit.

A valid conversation is empty, or has an optional system turn followed by one or more user/assistant
exchanges. Roles are identified by their first letter. Each turn is a layer of transitions between
the states of that grammar, and `audit_search` finds the minimum-cost path through the layers.

Each search is limited to `SEGMENT_LAYERS` layers. Longer conversations are split into segments,
each of which is collapsed into one layer of a coarser search, recursively, until a single search
suffices. The entry and exit states are then propagated back down to each segment.
"""

import json
from functools import cache
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.audit_search import (
    Layer,
    Transition,
    collapse_layers,
    find_best_path,
)
from shelfwise.llm.digests import aggregate_consecutive_rows
from shelfwise.llm.documents import NON_BLANK_PATTERN, join_findings
from shelfwise.llm.storage import step
from shelfwise.plans.joins import skew_safe_join
from shelfwise.plans.ranking import with_row_number

SEGMENT_LAYERS = 1024

# Cost by edit code: Keep, Reassign role, Delete and Insert.
EDIT_COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
# Additional penalty for retaining a truncated turn.
TRUNCATION_COST = 3
LEGAL_NEIGHBORS = ("su", "ua", "au")

START, INSTRUCTED, ASKED, ANSWERED, END = range(5)
# Maps each state to the initial of the expected role and the next state.
_DUE = dict.fromkeys((START, INSTRUCTED, ANSWERED), ("u", ASKED)) | {
    ASKED: ("a", ANSWERED)
}
# Insertions needed to complete a conversation that ends in each state.
_CLOSING = {START: "", INSTRUCTED: "II", ASKED: "I", ANSWERED: ""}

_ORDER = ["turn", "role", "text"]
_SEGMENT = ["conv", "segment"]
_MOVE = pa.struct(
    {"entry": "int32", "exit": "int32", "cost": "int64", "letters": "string"}
)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Return one row per edit in the minimum-cost repair of each conversation.

    `turns` has `(conv_id, turn, role, text)`. Each output row has `conv_id`, an `edit_no` that
    increases within the conversation, the `edit`, its `cost`, and the resulting `role` and `text`.
    Filter out `D` edits to get the repaired turns. Except for insertions, rows also have the
    original `turn` and `old_role`, the preceding `gap` in turn numbers, an `illegal` flag for an
    invalid role transition, and the first applicable `fault`: `blank`, `duplicate` (same role and
    text as an earlier turn) or `truncated` (ends mid-sentence). Blank and duplicate turns are always
    deleted. Ties in cost are broken by the lexicographic order of the edit codes.

    Rows are ordered by `turn` (nulls first), then role and text. Repeated rows count as duplicates.
    Null roles and texts are treated as empty, and rows with a null id form one conversation. Texts
    and conversations may have any length. Other columns are ignored; empty input returns no edits.
    """
    turns = turns.select(
        "conv_id",
        F.col("turn").cast("long"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    conv_sizes = turns.groupBy(F.struct("conv_id").alias("conv")).agg(
        F.count("*").alias("rows")
    )
    long_convs = step(conv_sizes.filter(F.col("rows") > SEGMENT_LAYERS))
    if long_convs.isEmpty():
        return _explode_edits(_search_short_conversations(turns))
    turns = turns.withColumn("conv", F.struct("conv_id"))
    short_repairs = _search_short_conversations(
        turns.join(long_convs, "conv", "left_anti")
    )
    return _explode_edits(short_repairs).union(
        _explode_edits(_search_long_conversations(turns.join(long_convs, "conv")))
    )


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """Summarize the faults and edits from `repair_conversations` for each `conv_id`.

    Returns counts of missing turn numbers (`gaps`), of `blank`, `duplicate` and `truncated` turns
    and of `illegal` role transitions, the total `cost`, the concatenated edit codes as `audit`, and
    the `repaired_sha256` of the `role:text` lines.
    """
    faults = ("blank", "duplicate", "truncated")
    metrics = {
        "gaps": F.col("gap"),
        **{fault: F.col("fault") == fault for fault in faults},
        "illegal": F.col("illegal"),
        "cost": F.col("cost"),
    }
    line = F.when(F.col("edit") != "D", F.concat_ws(":", "role", "text"))
    return aggregate_consecutive_rows(
        edits.repartition("conv_id").sortWithinPartitions("conv_id", "edit_no"),
        "conv_id",
        sums=metrics,
        texts={"audit": F.col("edit")},
        digests={"repaired_sha256": (line, "\n")},
    )


def _search_short_conversations(turns: DataFrame) -> DataFrame:
    """Add the best `move` to each turn of single-segment conversations, using one shuffle."""
    conv_window = Window.partitionBy("conv_id")
    ordered_window = conv_window.orderBy(_ORDER)
    numbered = turns.withColumns(
        {
            "place": F.row_number().over(ordered_window).cast("long") - 1,
            "rows": F.count("*").over(conv_window),
            "previous": F.lag(F.struct("turn", "role")).over(ordered_window),
        }
    )
    first_occurrence = F.min("place").over(
        Window.partitionBy("conv_id", "role", "text")
    )
    layers = _with_layer_keys(numbered.withColumn("first_copy", first_occurrence))
    return _with_best_transitions(_with_boundary_states(layers), ["conv_id"])


def _search_long_conversations(turns: DataFrame) -> DataFrame:
    """Like `_search_short_conversations`, but distributed across tasks by joins and range slices."""
    numbered = with_row_number(turns, ["conv"], _ORDER, "place").withColumn(
        "place", F.col("place") - 1
    )
    numbered = step(numbered.withColumn("digest", F.unhex(F.sha2("text", 256))))
    content_key = ["conv", "role", "digest"]
    position_key = ["conv", "place"]
    first_occurrences = numbered.groupBy(content_key).agg(
        F.min("place").alias("first_copy")
    )
    occurrences = skew_safe_join(numbered, first_occurrences, content_key)
    previous_turns = numbered.selectExpr(
        "conv", "place + 1 AS place", "struct(turn, role) AS previous"
    )
    numbered = join_findings(
        numbered, occurrences.select(*position_key, "first_copy"), on=position_key
    )
    return _search_segments(
        step(
            _with_layer_keys(
                join_findings(numbered, previous_turns, "left", position_key)
            )
        )
    )


def _search_segments(layers: DataFrame) -> DataFrame:
    """Add the best `move` to `(conv, place, layer)` rows, where `place` is zero-based."""
    layers = layers.withColumn("segment", F.expr(f"place DIV {SEGMENT_LAYERS}"))
    if layers.filter("segment > 0").isEmpty():
        return _with_best_transitions(_with_boundary_states(layers), _SEGMENT)

    @F.arrow_udf("string")
    def collapse_segments(segments: pa.Array) -> pa.Array:
        summaries = (
            collapse_layers(_parse_layers(segment)) for segment in segments.to_pylist()
        )
        return pa.array(map(json.dumps, summaries), pa.string())

    sorted_layers = F.sort_array(F.collect_list(F.struct("place", "layer")))["layer"]
    segments = layers.groupBy(_SEGMENT).agg(
        F.concat_ws("\n", sorted_layers).alias("layers")
    )
    coarse = step(
        segments.select(*_SEGMENT, collapse_segments("layers")).toDF(
            "conv", "place", "layer"
        )
    )
    coarse = _search_segments(coarse)
    boundary_states = coarse.selectExpr(
        "conv", "place AS segment", "move.entry", "move.exit"
    )
    return _with_best_transitions(
        join_findings(layers, boundary_states, on=_SEGMENT), _SEGMENT
    )


def _with_boundary_states(layers: DataFrame) -> DataFrame:
    return layers.withColumns({"entry": F.lit(START), "exit": F.lit(END)})


def _with_best_transitions(layers: DataFrame, segment_key: list[str]) -> DataFrame:
    """Add each layer's `move` on the minimum-cost path from its segment's `entry` to its `exit`."""

    @F.arrow_udf("entry int, exit int, cost long, letters string")
    def select_transitions(*columns: pa.Array) -> pa.Array:
        # Memoize so that conversations with the same roles and faults share one search.
        search = cache(
            lambda layers, *states: find_best_path(_parse_layers(layers), *states)
        )
        rows = zip(*(column.to_pylist() for column in columns))
        return pa.array(
            [search(*search_args)[position] for position, *search_args in rows], _MOVE
        )

    segment_window = Window.partitionBy(segment_key).orderBy("place")
    segment_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        layers.withColumn("layers", F.listagg("layer", "\n").over(segment_window))
        .withColumn(
            "move",
            select_transitions(
                F.col("place") % SEGMENT_LAYERS, "layers", "entry", "exit"
            ),
        )
        .drop("layers")
    )


def _with_layer_keys(turns: DataFrame) -> DataFrame:
    """Add each turn's `fault` and a `layer` column holding its `_TURN_LAYERS` key."""
    text = F.col("text")
    fault = F.col("fault")
    initial = F.left("role", F.lit(1))
    last_char = F.right(F.rtrim(text, F.lit(" \t\n\v\f\r")), F.lit(1))
    first_fault = (
        F.when(~text.rlike(NON_BLANK_PATTERN), "blank")
        .when(F.col("place") > F.col("first_copy"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    layer_key = F.concat(
        F.when(initial.isin(*"sua"), initial).otherwise("?"),
        F.coalesce(F.left(fault, F.lit(1)), F.lit("-")),
        F.when(F.col("place") + 1 == F.col("rows"), ".").otherwise(""),
    )
    return turns.withColumn("fault", first_fault).withColumn("layer", layer_key)


def _build_turn_layer(initial: str, fault: str, is_last: bool) -> list[Transition]:
    """Enumerate the transitions for one turn. Two consecutive insertions only help at the end."""
    transitions = []
    for entry, insertion in product(_DUE, ("", "I")):
        state = _DUE[entry][1] if insertion else entry
        expected_initial, next_state = _DUE[state]
        outcomes = {"D": state}
        if fault in "-t":
            outcomes["K" if initial == expected_initial else "R"] = next_state
            if (initial, state) == ("s", START):
                outcomes["K"] = INSTRUCTED
        for edit, exit_state in outcomes.items():
            edit_codes = insertion + edit + _CLOSING[exit_state] * is_last
            cost = sum(map(EDIT_COSTS.get, edit_codes))
            cost += TRUNCATION_COST * (fault == "t" and edit != "D")
            transitions.append(
                Transition(entry, END if is_last else exit_state, cost, edit_codes)
            )
    return sorted(transitions, key=lambda transition: transition.cost)


# Keyed by the initials of a turn's role and fault, with a "." suffix for the last turn.
_TURN_LAYERS = {
    initial + fault + suffix: _build_turn_layer(initial, fault, bool(suffix))
    for initial, fault, suffix in product("sua?", "-bdt", ("", "."))
}


def _parse_layers(lines: str) -> list[Layer]:
    return [
        _TURN_LAYERS.get(line) or [Transition(*fields) for fields in json.loads(line)]
        for line in lines.split("\n")
    ]


def _explode_edits(turns: DataFrame) -> DataFrame:
    """Explode each turn's `move` into one row per edit code."""
    edit, edit_idx = F.col("edit"), F.col("nth")
    edit_codes = F.regexp_extract_all("move.letters", F.lit("."), 0)
    # Inserted and reassigned roles alternate from the expected role, skipping deleted and system turns.
    counted_pattern = F.when(F.left("role", F.lit(1)) == "s", "[IR]").otherwise("[IRK]")
    prior_count = F.regexp_count(F.left("move.letters", edit_idx), counted_pattern)
    is_assistant = (prior_count + (F.col("move.entry") == ASKED).cast("int")) % 2 == 1
    new_role = F.when(is_assistant, "assistant").otherwise("user")

    def null_if_inserted(value: Column | str) -> Column:
        return F.when(edit != "I", F.col(value) if isinstance(value, str) else value)

    initials = F.concat(*(F.left(role, F.lit(1)) for role in ("previous.role", "role")))
    base_cost = F.create_map(
        *(F.lit(part) for item in EDIT_COSTS.items() for part in item)
    )[edit]
    stays_truncated = edit.isin("K", "R") & F.col("fault").eqNullSafe("truncated")
    return turns.select("*", F.posexplode(edit_codes).alias("nth", "edit")).select(
        "conv_id",
        (4 * F.col("place") + edit_idx).alias("edit_no"),
        "edit",
        (base_cost + TRUNCATION_COST * stays_truncated.cast("int"))
        .cast("long")
        .alias("cost"),
        F.when(edit.isin("I", "R"), new_role).otherwise(F.col("role")).alias("role"),
        null_if_inserted("text").otherwise("").alias("text"),
        null_if_inserted("turn").alias("turn"),
        null_if_inserted("role").alias("old_role"),
        null_if_inserted(
            F.greatest(F.try_subtract("turn", "previous.turn") - 1, F.lit(0))
        ).alias("gap"),
        null_if_inserted(
            F.coalesce(~initials.isin(*LEGAL_NEIGHBORS), F.lit(False))
        ).alias("illegal"),
        null_if_inserted("fault").alias("fault"),
    )
