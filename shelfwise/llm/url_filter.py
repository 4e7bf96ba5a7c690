"""URL filtering against blocklists and allowlists of any size.

Rules are sorted by XXH64 digest and partitioned into Arrow segment files by the digest's top bits.
Each executor fetches the files once and its tasks memory-map them, so the index uses the OS page
cache instead of the heap, and the input pages are never shuffled.
"""

import uuid
from dataclasses import asdict, dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.arrays import flat
from shelfwise.llm.documents import let, unwrap_rows, wrap_rows
from shelfwise.llm.storage import (
    new_file,
    qualify_path,
    read_manifest,
    create_output_folder,
    step,
    write_manifest,
)
from shelfwise.llm.vectors import concat_ranges
from shelfwise.plans.lineage import release
from shelfwise.plans.ranking import require_positive

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
VERDICTS = ("allow", "block")


@dataclass(frozen=True)
class DigestIndex:
    """Metadata for a stored rule index, including its maximum host depth and its path lengths."""

    uri: str
    name: str
    segment_bits: int
    segments: list[int]
    max_labels: int
    path_lengths: list[int]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "DigestIndex":
        """Load the index that `build_index` wrote to `folder`."""
        uri = qualify_path(spark, folder)
        return cls(**read_manifest(uri) | {"uri": uri})


def digest(rule: Column) -> Column:
    """Hash a rule's text to its 64-bit lookup key."""
    return F.xxhash64(rule)


def build_index(
    rules: DataFrame, folder: str, per_segment: int = 1 << 20
) -> DigestIndex:
    """Write `(host, path, verdict)` rules to segment files of up to roughly `per_segment` rules.

    A null path is treated as empty and matches every path. If a rule has both verdicts, `block`
    takes precedence. Rules that cannot match any URL are dropped: those without a host, or with a
    non-empty path that does not start with `/`. A verdict other than `allow` or `block` raises
    `ValueError`.
    """
    require_positive(per_segment=per_segment)
    if invalid_row := rules.filter(
        F.col("verdict").isNull() | ~F.col("verdict").isin(*VERDICTS)
    ).first():
        raise ValueError(f"a verdict is allow or block, not {invalid_row.verdict!r}")
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    distinct_rules = step(
        rules.filter(host.rlike(r"\A[^/?#]+\z") & path.rlike(r"\A(/|\z)"))
        .groupBy(host.alias("host"), path.alias("path"))
        .agg(F.bool_or(F.col("verdict") == "block").alias("blocks"))
    )
    num_rules, max_labels, path_lengths = distinct_rules.agg(
        F.count("*"),
        F.max(_count_host_labels(F.col("host"))),
        F.collect_set(F.length("path")),
    ).first()
    segment_bits = max((num_rules // per_segment).bit_length(), 1)
    uri = create_output_folder(rules.sparkSession, folder)
    name = uuid.uuid4().hex

    def write_segment(rows: pa.Table) -> pa.Table:
        segment = rows.drop_columns("segment").sort_by("digest").combine_chunks()
        with new_file(
            f"{uri}/{_segment_file_name(name, rows['segment'][0].as_py())}"
        ) as stream:
            with pa.ipc.new_file(stream, segment.schema) as writer:
                writer.write_table(segment)
        return rows.select(["segment"])[:1]

    written_segments = (
        distinct_rules.select(F.concat("host", "path").alias("rule"), "blocks")
        .withColumn("digest", digest(F.col("rule")))
        .withColumn(
            "segment",
            F.shiftright("digest", 64 - segment_bits) + 2 ** (segment_bits - 1),
        )
        .groupBy("segment")
        .applyInArrow(write_segment, "segment long")
    )
    segments = sorted(row.segment for row in written_segments.collect())
    release(distinct_rules)
    index = DigestIndex(
        uri, name, segment_bits, segments, max_labels or 1, sorted(path_lengths)
    )
    write_manifest(uri, asdict(index))
    return index


def classify_urls(
    pages: DataFrame, index: DigestIndex, default: str = "allow"
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the best matching `rule` and a `verdict`.

    The host runs from the first `://` up to `/`, `?` or `#`, with A-Z lowercased, and the path runs
    from there up to `?` or `#`. Both are empty for a null URL or one without `://`. A rule matches
    its host and all subdomains if its path is a prefix of the URL's path. The longest match wins,
    with ties broken by the longer host. If nothing matches, `rule` is null and `default` applies.
    Rows are classified independently, so duplicates get the same verdict. Long URLs are not
    truncated.
    """
    if default not in VERDICTS:
        raise ValueError(f"a verdict is allow or block, not {default!r}")
    for segment in index.segments:
        pages.sparkSession.sparkContext.addFile(
            f"{index.uri}/{_segment_file_name(index.name, segment)}"
        )

    @F.arrow_udf("struct<rule: string, blocks: boolean>")
    def find_longest_match(keys: pa.Array, digests: pa.Array) -> pa.Array:
        candidates = pc.list_flatten(keys)
        row_indices = pc.list_parent_indices(keys).to_numpy()
        is_match, is_blocked = _probe_index(index, candidates, flat(digests))
        matches = np.flatnonzero(is_match)
        matches = matches[
            np.argsort(
                -pc.utf8_length(candidates.take(matches)).to_numpy(), kind="stable"
            )
        ]
        matched_rows, first_indices = np.unique(row_indices[matches], return_index=True)
        best_matches = np.full(len(keys), -1)
        best_matches[matched_rows] = matches[first_indices]
        best_matches = pa.array(best_matches, mask=best_matches < 0)
        fields = [
            candidates.take(best_matches),
            pa.array(is_blocked).take(best_matches),
        ]
        return pa.StructArray.from_arrays(fields, ["rule", "blocks"])

    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, HOST_AND_PATH, group) for group in (1, 2))
    rows = wrap_rows(pages, host=_ascii_lower(host), path=path).withColumn(
        "keys", _generate_candidate_rules(index)
    )
    rows = rows.withColumn(
        "found", find_longest_match("keys", F.transform("keys", digest))
    )
    is_blocked = F.coalesce("found.blocks", F.lit(default == "block"))
    return unwrap_rows(
        rows,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("found.rule"),
        verdict=F.when(is_blocked, "block").otherwise("allow"),
    )


def _generate_candidate_rules(index: DigestIndex) -> Column:
    """Generate the rules that would match `host` and `path`, longest host first.

    Candidates are limited to the index's maximum host depth and its path lengths.
    """
    depths = F.sequence(
        F.least(_count_host_labels(F.col("host")), F.lit(index.max_labels)), F.lit(1)
    )
    host_suffixes = F.transform(
        depths,
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    prefix_lengths = F.lit(index.path_lengths).cast("array<int>")
    prefix_lengths = F.filter(prefix_lengths, lambda n: n <= F.length("path"))
    return let(
        F.transform(prefix_lengths, lambda n: F.left("path", n)),
        lambda path_prefixes: F.flatten(
            F.transform(
                host_suffixes,
                lambda host: F.transform(
                    path_prefixes, lambda path: F.concat(host, path)
                ),
            )
        ),
    )


def _probe_index(
    index: DigestIndex, texts: pa.Array, digests: np.ndarray
) -> np.ndarray:
    """Return two stacked boolean masks: which `texts` are in the index, and which of those block."""
    is_match, is_blocked = masks = np.zeros((2, len(texts)), bool)
    order = digests.argsort()
    segment_ids = (digests[order] >> (64 - index.segment_bits)) + 2 ** (
        index.segment_bits - 1
    )
    for segment in np.intersect1d(segment_ids, index.segments).astype(int):
        probe_indices = order[slice(*segment_ids.searchsorted([segment, segment + 1]))]
        with pa.memory_map(
            SparkFiles.get(_segment_file_name(index.name, segment))
        ) as mapped_file:
            rules = pa.ipc.open_file(mapped_file).get_batch(0)
            rule_digests = rules["digest"].to_numpy()
            match_starts = rule_digests.searchsorted(digests[probe_indices])
            match_counts = (
                rule_digests.searchsorted(digests[probe_indices], "right")
                - match_starts
            )
            probe_indices, rule_indices = probe_indices.repeat(
                match_counts
            ), concat_ranges(match_starts, match_counts)
            is_exact = np.asarray(
                pc.equal(texts.take(probe_indices), rules["rule"].take(rule_indices))
            )
            is_match[probe_indices[is_exact]] = True
            is_blocked[probe_indices[is_exact]] = np.asarray(
                rules["blocks"].take(rule_indices[is_exact])
            )
    return masks


def _segment_file_name(name: str, segment: int) -> str:
    return f"rules-{name}-{segment:05d}.arrow"


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _count_host_labels(host: Column) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1
