"""Tests for distinguishing truncated CSV records from multiline fields, using synthetic data."""

import random

import pytest
from shelfwise.sources.tables import read_csv_log
from tests.support import rows_of

HEADER = "user_id,article_id,title"
# Final records and their expected titles. Each contains a quote that could be mistaken for the
# closing quote of a field truncated 1,000 lines earlier.
ENDINGS = {
    'u9,9,"fine"': ["fine"],
    'u9,9,Monitor 27"': ['Monitor 27"'],
    'u9,9,"': [],
    'u9,9,", and more"': [", and more"],
}


@pytest.fixture
def far_quotes(tmp_path, configure):
    configure({"files.maxPartitionBytes": "4000"})
    export_dir = tmp_path / "exports"
    valid_records = [f"u{n},{n},title {n}" for n in range(1000)]
    export_dir.mkdir()
    for i, last_record in enumerate(ENDINGS):
        records = [HEADER, "u1,1,good", 'u2,2,"cut off', *valid_records, last_record]
        (export_dir / f"{i}.csv").write_text("\n".join(records) + "\n")
    return str(export_dir)


def expected_titles_with_distant_quotes() -> list[str]:
    valid_titles = [f"title {n}" for n in range(1000)]
    return [
        title for last in ENDINGS.values() for title in ("good", *valid_titles, *last)
    ]


def test_read_csv_log_keeps_records_before_distant_quote_and_warns(
    spark, far_quotes, caplog
):
    views = rows_of(read_csv_log(spark, far_quotes), "seq", "title")
    assert [title for _, title in views] == expected_titles_with_distant_quotes()
    assert "3 records" in caplog.text and "5 malformed" in caplog.text


def damaged_file(rng: random.Random) -> list[str]:
    """Generate a CSV header in random column order, followed by valid and malformed records.

    Records may be truncated, contain stray quotes, or have too few or too many fields.
    """
    quoted = [
        '"a, b"',
        '", and more"',
        '"say ""hi"""',
        '"two\nlines"',
        '"a,\nb, c\n\nd"',
        '""',
    ]
    columns = rng.sample([*HEADER.split(","), *["device"] * rng.randrange(2)], 3)
    columns += [name for name in HEADER.split(",") if name not in columns]
    records = [",".join(columns)]
    for i in range(rng.randrange(40)):
        title = rng.choice([*quoted, 'Monitor 27"', '5" nail', *["plain"] * 12])
        fields = [title if name == "title" else str(i) for name in columns]
        truncated = [
            *fields[: columns.index("title")],
            rng.choice(['"', '"cut off', '"cut, ""off""']),
        ]
        malformed = [[], fields[:-1], [*fields, "more"], truncated, truncated]
        records.append(",".join(rng.choice(malformed + [fields] * 25)))
    return records
