"""Small synthetic text corpora for the tests."""

import random
import re
from collections import Counter, defaultdict
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.lineage import small_table

# Names that collide with the operators' internal or output columns, plus two that need quoting.
CLASHING_NAMES = (
    "id digest row spans start end first slot shard size group rank ranks bits found host score "
    "kept stratum ids position slice N_WORDS runs passages secrets fingerprint a.b c`d"
).split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n "),
    (9004, "one"),
    (9005, "Ünï çödé 😀 文字\u00a0列 nul\0byte İstanbul"),
    (9006, "listed twice"),
    (9006, "listed twice"),
    (9006, "same id, other text"),
    (None, "a row without an id"),
    (None, None),
    (-5, "a negative id"),
    (2**40, "an id beyond 32 bits"),
]


def random_text(seed: int, num_words: int, per_line: int | None = None) -> str:
    """Generate random text that is unlikely to share word 5-grams with text from other seeds."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sa vé nor ib ul the zo qua des fi gro".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    step = per_line or max(num_words, 1)
    return "\n".join(" ".join(words[i : i + step]) for i in range(0, num_words, step))


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    """Deduplicate lines by brute force, comparing each position with all earlier ones.

    Expects `(doc_id, text)` rows sorted by ID.
    """
    line_counts = Counter(line for _, text in rows for line in text.split("\n"))
    seen_suffixes, result = defaultdict(set), []

    def line_weight(line: str) -> int:
        return any(map(str.isalnum, line)) * (
            20 if line_counts[line] >= 10 else len(line.strip(" "))
        )

    for doc_id, text in rows:
        lines, dropped = text.split("\n"), set()
        line_numbers = [
            line_no for line_no, line in enumerate(lines) if split_words(line)
        ]
        for i, line_no in enumerate(line_numbers):
            suffix = tuple(lines[j] for j in line_numbers[i:])
            matches = (
                commonprefix([suffix, other]) for other in seen_suffixes[suffix[0]]
            )
            longest_match = max(matches, key=len, default=())
            if sum(map(line_weight, longest_match)) >= 20:
                dropped.update(
                    range(line_no, line_numbers[i + len(longest_match) - 1] + 1)
                )
            seen_suffixes[suffix[0]].add(suffix)
        result.append(
            (
                doc_id,
                "\n".join(line for n, line in enumerate(lines) if n not in dropped),
            )
        )
    return result


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition `(doc_id, text, ...)` DataFrame plus clashing columns."""
    return with_clashing_columns(
        small_table(spark, rows, f"doc_id long, text string{extra_schema}")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Repartition `df` and add a constant column for each name in `CLASHING_NAMES`."""
    extra_columns = (F.lit("extra").alias(name) for name in CLASHING_NAMES)
    return df.repartition(3, F.hash(*df.columns)).select("*", *extra_columns)


def assert_preserves_extra_columns(result: DataFrame, *replaced: str) -> None:
    """Assert each clashing column appears once and is still a string, unless it is `replaced`."""
    names = [name.lower() for name in result.columns]
    dtypes = dict(zip(names, (dtype for _, dtype in result.dtypes)))
    for name in map(str.lower, CLASHING_NAMES):
        assert names.count(name) == 1
        assert name in replaced or dtypes[name] == "string"
