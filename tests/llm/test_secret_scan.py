"""Tests for secret spans against Python regexes, and for ownership-based status classification.

All credentials in this file are fake.
"""

import hashlib
import random
import re
from shelfwise.llm.secret_scan import scan_secrets
from tests.llm.corpora import assert_preserves_extra_columns, documents

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
TEXT_FRAGMENTS = "token Secret API_KEY passwd = : ' AKIA AKIA0123456789 0123456789ab 😀 é . Zz".split()


def reference_spans(text: str | None) -> list[str]:
    matches = sorted(
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [span for *_, span in matches]


def test_ownership_distinguishes_examples_from_live_secrets(spark):
    vendor_token = "ghp_" + "madeUp4Test" * 2
    rows = [
        *(
            (n, f"token=Zq81hd02Lm {vendor_token}0", f"owner {n % 40}")
            for n in range(300)
        ),
        *((400 + n, "token=Pw93kd71Xb", "one owner") for n in range(5)),
        (500, "token=Nv64ja20Rc", "first"),
        (501, "token=Nv64ja20Rc", None),
        (600, "password=changeme1", "first"),
        *[(700, f"see {vendor_token}1", None)] * 3,
        (800, "db://user:Hk27sl94Te@host", "first"),
    ]
    result = scan_secrets(documents(spark, rows, ", source string"))
    assert_preserves_extra_columns(result, "secrets")
    actual = [(row.doc_id, list(map(tuple, row.secrets))) for row in result.collect()]
    spans = dict(actual)

    assert len(actual) == len(rows)
    assert spans[0] == [("assign", 6, 16, "example", 40, 300)]
    assert spans[400] == [(kind, 6, 16, "live", 1, 5) for kind in ("assign", "live")]
    assert spans[500] == [("assign", 6, 16, "shared", 2, 2)]
    assert spans[600] == [("assign", 9, 18, "placeholder", 1, 1)]
    assert spans[700] == [("live", 4, 31, "live", 1, 1)]
    assert spans[800] == [("live", 10, 20, "live", 1, 1)]


def test_statuses_match_distinct_owner_and_repository_counts(spark):
    rng, rows, expected = random.Random(9), [], {}
    for i in range(120):
        looks_random = i % 4 > 0
        value = f"Zq8hdLm{i}" if looks_random else f"changeme{i}"
        occurrences = [
            (rng.choice([None, "a", "b", "c"]), rng.choice([None, "x", "y", "z"]))
            for _ in range(rng.randint(1, 6))
        ]
        n_owners, n_repositories = (len(set(column)) for column in zip(*occurrences))
        if n_owners >= 3 and n_repositories >= 3:
            status = "example"
        elif not looks_random:
            status = "placeholder"
        else:
            status = "live" if n_owners == 1 or n_repositories == 1 else "shared"
        kinds = ["assign", "live"] if status == "live" else ["assign"]
        spans = [
            (kind, 6, 6 + len(value), status, n_owners, n_repositories)
            for kind in kinds
        ]
        for occurrence in occurrences:
            expected[len(rows)] = spans
            rows.append((len(rows), f"token={value}", *occurrence))

    docs = documents(spark, rows + rows[::7], ", source string, project string")
    actual = scan_secrets(docs, repository="project").collect()
    assert {row.doc_id: list(map(tuple, row.secrets)) for row in actual} == expected
    assert len({spans[0][3] for spans in expected.values()}) == 4


def test_handles_empty_input(spark):
    assert (
        scan_secrets(documents(spark, [], ", source string"))
        .select("secrets")
        .isEmpty()
    )
