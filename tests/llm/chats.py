"""Synthetic test conversations and a pure-Python reference implementation of their repair."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans.lineage import small_table
from tests.llm.corpora import random_text, with_clashing_columns

WHITESPACE = " \t\n\v\f\r"

EDGE_CASE_TURNS = [
    (901, None, None, None),
    (902, None, "assistant", "Numbered like the next."),
    (902, None, "user", "Numbered like the last."),
    (902, 2**40, "assistant", "Ünï çödé 😀 文字. "),
    *[(903, 0, "user", "Listed twice?\r\n")] * 2,
    (903, -7, "sage", "An odd role with the right initial."),
    (903, 5, "", "No role."),
    (903, 6, "User\nassistant", "A role of two lines!"),
    (904, 0, "system", "Nothing follows."),
    (905, 0, "user", random_text(5, 200_000) + "."),
    (905, 1, "assistant", ""),
    (None, 0, "user", "No id."),
    (None, 1, "user", " \n\t"),
]


def turn_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition `(conv_id, turn, role, text)` DataFrame plus clashing columns."""
    df = small_table(spark, rows, "conv_id long, turn long, role string, text string")
    extra_names = "conv place rows layer move edit cost fault tree_id message_id parent_id part".split()
    return with_clashing_columns(df).selectExpr(
        "*", *(f"'extra' AS {name}" for name in extra_names)
    )


def make_messy_turns(seed: int, lengths: list[int]) -> list[tuple]:
    """Generate conversations with random roles and often blank, duplicate or truncated text."""
    rng, rows = random.Random(seed), []
    for conv_id, length in enumerate(lengths):
        for turn in rng.choices(range(2 * length), k=length):
            role = rng.choice(["user", "assistant"] * 3 + ["system", "tool"])
            text = rng.choice(["", "Same.", f"Cut {turn}", *[f"Turn {turn}."] * 3])
            rows.append((conv_id, turn, role, text))
    return rows


def group_conversations(rows: list[tuple]) -> dict[int, list[tuple]]:
    """Group rows by conversation ID into sorted lists of `(turn, role, text)`."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(
            turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
        for conv_id, turns in grouped.items()
    }


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of `text`."""
    return hashlib.sha256(text.encode()).hexdigest()


def find_turn_faults(turns: list[tuple]) -> list[str | None]:
    """Return the first failed check for each turn, or None if the turn is valid."""
    seen, faults = set(), []
    for _, role, text in turns:
        last_char = text.rstrip(WHITESPACE)[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        faults.append(next(filter(checks.get, checks), None))
        seen.add((role, text))
    return faults


def reference_report(turns: list[tuple]) -> tuple:
    """Compute a conversation's expected repair report row.

    Uses backward dynamic programming and compares full audit strings.
    """
    faults = find_turn_faults(turns)
    # Best `(cost, audit, lines)` for the suffix processed so far, keyed by its first role's initial.
    best = {"": (0, "", ())}

    def prepend_edits(suffixes: dict, options: list[tuple]) -> list[tuple]:
        return [
            (role[0], (cost + edit_cost, edit + audit, (f"{role}:{text}", *lines)))
            for next_initial, (cost, audit, lines) in suffixes.items()
            for edit, edit_cost, role, text in options
            if role and re.fullmatch("a|au|ua|su", role[0] + next_initial)
        ]

    def min_per_key(candidates: list[tuple]) -> dict:
        return dict(sorted(candidates, reverse=True))

    def with_insertions(suffixes: dict) -> dict:
        for _ in range(3):
            inserted = prepend_edits(
                suffixes, [("I", 3, "user", ""), ("I", 3, "assistant", "")]
            )
            suffixes = min_per_key([*suffixes.items(), *inserted])
        return suffixes

    for (_, role, text), fault in zip(turns[::-1], faults[::-1]):
        suffixes, penalty = with_insertions(best), 3 * (fault == "truncated")
        options = [("K", penalty, role, text)]
        options += [
            ("R", 3 + penalty, new_role, text) for new_role in ("user", "assistant")
        ]
        deleted = [
            (key, (path[0] + 4, "D" + path[1], path[2]))
            for key, path in suffixes.items()
        ]
        best = min_per_key(
            deleted
            + prepend_edits(suffixes, options * (fault not in ("blank", "duplicate")))
        )
    cost, audit, lines = min(
        path for key, path in with_insertions(best).items() if key != "a"
    )

    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    role_transitions = [a[1][:1] + b[1][:1] for a, b in pairwise(turns)]
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(initials not in ("su", "ua", "au") for initials in role_transitions),
        cost,
        audit,
        sha256("\n".join(lines)),
    )
