"""Secret scanning that uses owner counts to distinguish live credentials from examples.

A value shared by many unrelated owners is assumed to come from documentation. A random-looking
value with a single owner is probably real, however many repositories contain it. Values are hashed
on extraction, so no secret is shuffled or stored. Only built-in Spark SQL functions are used.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.documents import (
    DOC_KEY,
    join_findings,
    wrap_with_doc_key,
    unwrap_rows,
)
from shelfwise.llm.storage import step
from shelfwise.plans.joins import skew_safe_join
from shelfwise.plans.ranking import require_positive


class SecretDetector(NamedTuple):
    """A regex whose capture `group` is the candidate secret and must end where the match ends."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Matches from these detectors are always reported.
BASE_DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretDetector("access", r"AKIA[A-Z0-9]{16,}"),
    SecretDetector("hex", r"[0-9a-f]{24,}"),
)
# Matches from these detectors are reported only when corpus statistics classify them as live.
EXTRA_DETECTORS = (
    SecretDetector(
        "prefixed",
        r"(?:gh[opsru]_|github_pat_|glpat-|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{16,}",
    ),
    SecretDetector("bearer", r"Bearer\x20+([A-Za-z0-9+/_.=~-]{20,})", group=1),
    SecretDetector("url", r"://[^\s:/@]+:([^\s:/@]{6,})(?=@)", group=1),
)
DETECTORS = BASE_DETECTORS + EXTRA_DETECTORS

PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|your[_-]|xxxx|123456"
)
MIN_DISTINCT_CHARACTERS = 6


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 3,
    whole_matches: bool = False,
) -> DataFrame:
    """Add `secrets`, an array of `(kind, start, end, status, owners, repositories)`, to every row.

    The array contains the leftmost non-overlapping matches of each base detector, plus a span of
    kind `live` for every live candidate from any detector. A span covers only the value, in code
    points, end exclusive. With `whole_matches`, a base detector's span covers the full match, such
    as the name in an assignment. Spans are sorted by start, then by detector, with `live` last.

    A value is an `example` if it has at least `example_owners` owners and as many repositories, and
    otherwise a `placeholder` if it does not look random. Any other value is `live` if it has a
    single owner or a single repository, and `shared` if not.

    Null and empty texts have no spans, and long texts are not truncated. A null owner or repository
    counts as one distinct value. Duplicate rows do not affect either count and get the same spans.
    """
    require_positive(example_owners=example_owners)
    rows = wrap_with_doc_key(
        docs, owner=F.struct(owner), repository=F.struct(repository)
    )
    match_arrays = (
        _matches(F.col("row.text"), detector_idx)
        for detector_idx in range(len(DETECTORS))
    )
    matches = step(
        rows.select(*DOC_KEY, "owner", "repository", F.inline(F.concat(*match_arrays)))
    )

    secret_counts = (
        matches.filter("long_enough")
        .groupBy("secret")
        .agg(
            F.count_distinct("owner").alias("owners"),
            F.count_distinct("repository").alias("repositories"),
        )
    )
    independent_count = F.least("owners", "repositories")
    status = (
        F.when(independent_count >= example_owners, "example")
        .when(~F.col("looks_random"), "placeholder")
        .when(independent_count == 1, "live")
        .otherwise("shared")
    )
    match_window = Window.partitionBy(*DOC_KEY, "detector").orderBy("place")
    candidates = (
        matches.drop("owner", "repository")
        .distinct()
        .withColumn("end", F.sum("advance").over(match_window))
        .filter("long_enough")
    )
    classified = skew_safe_join(candidates, secret_counts, "secret").withColumn(
        "status", status
    )
    findings = _aggregate_secrets(classified, whole_matches)
    return unwrap_rows(
        join_findings(rows, step(findings), "left"),
        secrets=F.coalesce("secrets", F.array()),
    )


def _matches(text: Column, detector_idx: int) -> Column:
    """Extract a detector's matches. `advance` counts characters between consecutive match ends."""
    detector = DETECTORS[detector_idx]
    pattern = F.lit(detector.pattern)

    def build_match_struct(match: Column, match_idx: Column) -> Column:
        value = match.value
        has_enough_distinct = (
            F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT_CHARACTERS
        )
        looks_random = (
            has_enough_distinct
            & value.rlike("[0-9]|.[A-Z]")
            & ~value.rlike(PLACEHOLDER_PATTERN)
        )
        return F.struct(
            F.lit(detector_idx).alias("detector"),
            match_idx.alias("place"),
            (F.length(match.gap) + F.length(match.whole)).alias("advance"),
            F.length(match.whole).alias("match_length"),
            F.length(value).alias("length"),
            (F.length(value) >= detector.min_length).alias("long_enough"),
            F.unhex(F.sha2(value, 256)).alias("secret"),
            looks_random.alias("looks_random"),
        )

    parts = F.arrays_zip(
        F.split(text, detector.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, detector.group).alias("value"),
    )
    matches = F.transform(
        F.filter(parts, lambda part: part.whole.isNotNull()), build_match_struct
    )
    return F.when(text.rlike(detector.pattern), matches).otherwise(F.array())


def _aggregate_secrets(candidates: DataFrame, whole_matches: bool) -> DataFrame:
    """Return `(*DOC_KEY, secrets)` for documents with at least one reported secret."""
    kinds = [*(detector.kind for detector in BASE_DETECTORS), "live"]
    base_order = F.when(F.col("detector") < len(BASE_DETECTORS), F.col("detector"))
    live_order = F.when(F.col("status") == "live", len(BASE_DETECTORS))
    kind = F.lit(kinds)[F.col("order")].alias("kind")
    use_whole_match = F.lit(whole_matches) & (F.col("order") < len(BASE_DETECTORS))
    length = F.when(use_whole_match, F.col("match_length")).otherwise(F.col("length"))
    span = F.struct(kind, "start", "end", "status", "owners", "repositories").alias(
        "span"
    )
    return (
        candidates.withColumn(
            "order", F.explode(F.array_compact(F.array(base_order, live_order)))
        )
        .withColumn("start", F.col("end") - length)
        .groupBy(*DOC_KEY)
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "order", span))).span.alias(
                "secrets"
            )
        )
    )
