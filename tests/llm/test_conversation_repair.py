"""Test conversation repair against a string-based reference implementation, on synthetic turns."""

import random
from itertools import product

import pytest

from shelfwise.llm import audit_search, conversation_repair
from shelfwise.llm.audit_search import (
    Audit,
    Transition,
    collapse_layers,
    find_best_path,
)
from shelfwise.llm.conversation_repair import repair_conversations, summarize_repairs
from tests.llm.chats import (
    EDGE_CASE_TURNS,
    group_conversations,
    make_messy_turns,
    reference_report,
    turn_table,
)
from tests.support import rows_of


def assert_reports_match_reference(spark, rows):
    actual = rows_of(summarize_repairs(repair_conversations(turn_table(spark, rows))))
    expected = {
        conv_id: reference_report(turns)
        for conv_id, turns in group_conversations(rows).items()
    }
    assert len(actual) == len(expected)
    assert {row[0]: row[1:] for row in actual} == expected


@pytest.mark.parametrize("modulus", [audit_search.HASH_MODULUS, 3, 1])
def test_audits_compare_lexicographically_despite_hash_collisions(monkeypatch, modulus):
    monkeypatch.setattr(audit_search, "HASH_MODULUS", modulus)
    rng = random.Random(modulus)
    audits = [("", Audit())]
    for _ in range(200):
        text, audit = rng.choice(audits[-8:])
        edit_codes = "".join(rng.choices("DK", k=rng.randint(1, 4)))
        audits.append((text + edit_codes, audit.extended(edit_codes)))
    for (text, audit), (other_text, other_audit) in product(audits, repeat=2):
        assert (audit < other_audit) == (text < other_text)


def test_best_path_matches_brute_force_on_full_and_collapsed_layers():
    rng = random.Random(0)
    for _ in range(50):
        layers = [
            [
                Transition(source, target, rng.randrange(2), edit_code)
                for source in range(3)
                for target, edit_code in enumerate(rng.sample("DKR", 3))
            ]
            for _ in range(4)
        ]
        paths = [
            [
                layer[3 * a + b]
                for layer, a, b in zip(layers, (0, *states), (*states, 2))
            ]
            for states in product(range(3), repeat=3)
        ]
        expected = min(
            paths,
            key=lambda path: (sum(t.cost for t in path), [t.letters for t in path]),
        )
        assert find_best_path(layers, 0, 2) == expected
        collapsed = [collapse_layers(layers[:2]), collapse_layers(layers[2:])]
        assert find_best_path(collapsed, 0, 2)[0].exit == expected[1].exit


def test_records_an_edit_for_every_turn(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 4, "assistant", "I was about to"),
        (1, 5, "user", "Go on!"),
    ]
    edits = repair_conversations(turn_table(spark, rows))
    assert [row[2:] for row in rows_of(edits)] == [
        ("K", 0, "system", "Be brief.", 0, "system", 0, False, None),
        ("K", 0, "user", "Hello?", 1, "user", 0, False, None),
        ("D", 4, "user", "Hello?", 1, "user", 0, True, "duplicate"),
        ("K", 3, "assistant", "I was about to", 4, "assistant", 2, False, "truncated"),
        ("K", 0, "user", "Go on!", 5, "user", 0, False, None),
        ("I", 3, "assistant", "", None, None, None, None, None),
    ]


def test_finds_optimal_repair_for_all_short_conversations(spark):
    turn_variants = list(
        product(("system", "user", "assistant", "tool"), ("Whole {}.", "Cut {}", ""))
    )
    conversations = [
        turns for length in (1, 2, 3) for turns in product(turn_variants, repeat=length)
    ]
    rows = [
        (conv_id, turn, role, text.format(turn))
        for conv_id, turns in enumerate(conversations)
        for turn, (role, text) in enumerate(turns)
    ]
    assert_reports_match_reference(spark, rows)


def test_repairs_malformed_conversations_across_arrow_batches(spark, configure):
    configure({"execution.arrow.maxRecordsPerBatch": "7"})
    assert_reports_match_reference(
        spark, make_messy_turns(1, [*range(1, 40), 300]) + EDGE_CASE_TURNS
    )


def test_recursively_segmented_conversations_match_reference(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "SEGMENT_LAYERS", 4)
    null_id_turns = [(None, *row[1:]) for row in make_messy_turns(3, [20])]
    tied_cost_turns = [(99, turn, "user", f"Again {turn}.") for turn in range(61)]
    assert_reports_match_reference(
        spark,
        make_messy_turns(2, [*range(60)])
        + EDGE_CASE_TURNS
        + null_id_turns
        + tied_cost_turns,
    )


def test_repaired_conversations_have_no_illegal_role_transitions(spark):
    edits = repair_conversations(turn_table(spark, make_messy_turns(4, [12] * 30)))
    repaired = edits.filter("edit != 'D'").selectExpr(
        "conv_id", "edit_no AS turn", "role", "text"
    )
    assert repair_conversations(repaired).filter("illegal").isEmpty()


def test_empty_input_returns_empty_report(spark):
    report = summarize_repairs(repair_conversations(turn_table(spark, [])))
    assert rows_of(report) == [] and report.columns[-2:] == ["audit", "repaired_sha256"]
