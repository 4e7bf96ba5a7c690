"""Format conversations as training text, with loss spans that mark the assistant responses.

A turn consists of `<|im_start|>`, the role, a newline, the text, `<|im_end|>` and a newline. In
roles and texts, `<|` is escaped by inserting a backslash between the two characters, in addition to
any already there. This prevents special token injection and keeps the encoding lossless.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.documents import join_findings, let
from shelfwise.llm.reply_trees import turns_to_chains, select_best_branches
from shelfwise.llm.storage import step
from shelfwise.plans.ranking import with_row_number

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LOSS_ROLE = "assistant"
TURNS_PER_PART = 1024

_MESSAGE_KEY = ["tree_id", "message_id"]
_TURN_COLUMNS = ["depth", "role", "text"]
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def format_reply_trees(
    messages: DataFrame, per_tree: int = 1, links: DataFrame | None = None
) -> DataFrame:
    """Format the branches that `select_best_branches` picks from each tree as conversations.

    `messages` has `(tree_id, message_id, role, text)`. `parent_id` and `score` come from `links` if
    given, otherwise from `messages`. Returns `tree_id`, `branch`, `score`, the formatted `text`, and
    `loss_spans`: the `(start, end)` of each assistant text as zero-based code point offsets, end
    exclusive. In trees with more than `TURNS_PER_PART` rows, branches are flagged as `parted` and
    split into rows of up to that many turns, indexed from 0 by `part`.

    Null roles and texts are treated as empty, and long texts are not truncated. Rows that share
    ids, including exact duplicates, all become turns, ordered by role and text. Other columns are
    ignored, and empty input returns no rows.
    """
    paths = select_best_branches(messages if links is None else links, per_tree)
    messages = messages.select(
        *_MESSAGE_KEY,
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    tree_sizes = messages.groupBy(F.col("tree_id").alias("large")).count()
    large_trees = step(tree_sizes.filter(F.col("count") > TURNS_PER_PART))
    if large_trees.isEmpty():
        return _format_turns(_join_turns_by_tree(messages, paths), parted=False)

    def filter_inputs(how: str) -> list[DataFrame]:
        return [
            df.join(large_trees, F.expr("tree_id <=> large"), how)
            for df in (messages, paths)
        ]

    paths = step(paths)
    unsplit = _format_turns(
        _join_turns_by_tree(*filter_inputs("left_anti")), parted=False
    )
    return unsplit.union(
        _format_turns(_join_turns_by_message(*filter_inputs("left_semi")), parted=True)
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Apply `format_reply_trees` to flat `(conv_id, turn, role, text)` rows, null turns first."""
    links, messages = turns_to_chains(turns)
    formatted = format_reply_trees(messages, links=links)
    return formatted.withColumnRenamed("tree_id", "conv_id").drop("branch", "score")


def parse_turns(text: Column) -> Column:
    """Parse formatted text back into an array of `(role, text)` structs."""

    def parse_turn(encoded: Column) -> Column:
        header = F.substring_index(encoded, "\n", 1)
        length = F.length(encoded) - F.length(header) - 1 - len(TURN_END)
        body = F.substring(encoded, F.length(header) + 2, length)
        return F.struct(
            _decode_role(header).alias("role"), _unescape_markers(body).alias("text")
        )

    encoded_turns = F.split(text, re.escape(TURN_START))
    return F.transform(F.filter(encoded_turns, lambda _, index: index > 0), parse_turn)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return an array with the original, unescaped text of each span in `loss_spans`."""

    def extract_span(span: Column) -> Column:
        return _unescape_markers(
            F.substring(text, span.start + 1, span.end - span.start)
        )

    return F.transform(loss_spans, extract_span)


def _join_turns_by_tree(messages: DataFrame, paths: DataFrame) -> DataFrame:
    """Emit each message once per path through it. Formatting reuses the single shuffle by tree."""
    positions = paths.select(
        *_MESSAGE_KEY, F.struct("branch", "score", "depth").alias("place")
    )
    return (
        messages.unionByName(positions, allowMissingColumns=True)
        .repartition("tree_id")
        .withColumn(
            "places", F.collect_list("place").over(Window.partitionBy(_MESSAGE_KEY))
        )
        .filter("place IS NULL")
        .selectExpr("tree_id", "0L AS part", "inline(places)", "role", "text")
    )


def _join_turns_by_message(messages: DataFrame, paths: DataFrame) -> DataFrame:
    """Like `_join_turns_by_tree`, but for trees too large for a single task."""
    messages, paths = (
        df.withColumn("node", F.struct(*_MESSAGE_KEY)) for df in (messages, paths)
    )
    turns = join_findings(messages, paths.drop(*_MESSAGE_KEY), on=["node"]).drop("node")
    numbered = with_row_number(turns, ["tree_id", "branch"], _TURN_COLUMNS, "place")
    return numbered.withColumn("part", F.expr(f"(place - 1) DIV {TURNS_PER_PART}"))


def _format_turns(turns: DataFrame, parted: bool) -> DataFrame:
    def encode_turn(turn: Column) -> Column:
        return F.struct(
            F.concat(F.lit(TURN_START), _encode_role(turn.role), F.lit("\n")).alias(
                "header"
            ),
            _escape_markers(turn.text).alias("body"),
            (turn.role == LOSS_ROLE).alias("learned"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.chars + F.length(turn.header)
        span = F.struct(
            start.alias("start"), (start + F.length(turn.body)).alias("end")
        )
        spans = F.when(turn.learned, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return F.struct((span.end + len(TURN_END)).alias("chars"), spans.alias("spans"))

    def render_chat(encoded_turns: Column) -> Column:
        texts = F.transform(
            encoded_turns, lambda t: F.concat(t.header, t.body, F.lit(TURN_END))
        )
        initial_acc = F.expr(
            f"struct(0L AS chars, CAST(array() AS {_SPANS_SCHEMA}) AS spans)"
        )
        spans = F.aggregate(encoded_turns, initial_acc, accumulate_spans).spans
        return F.struct(F.concat_ws("", texts).alias("text"), spans.alias("loss_spans"))

    keys = ["tree_id", "branch", "score", "part"]
    parts = turns.groupBy(keys).agg(
        F.sort_array(F.collect_list(F.struct(*_TURN_COLUMNS))).alias("turns")
    )
    chat = let(F.transform("turns", encode_turn), render_chat)
    return parts.select(*keys, F.lit(parted).alias("parted"), F.inline(F.array(chat)))


def _escape_markers(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def _unescape_markers(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _encode_role(role: Column) -> Column:
    """Escape a role. Newlines would end it, so they become a marker escaped text cannot contain."""
    return F.replace(_escape_markers(role), F.lit("\n"), F.lit("<|br|>"))


def _decode_role(header: Column) -> Column:
    return _unescape_markers(F.replace(header, F.lit("<|br|>"), F.lit("\n")))
