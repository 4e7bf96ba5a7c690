"""Task-local scoring: find the top targets for each query in a tile by overlap size."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.functions.arrays import split_by_workload, concat_ranges

# Score queries in batches of about this many operations so temporaries fit in the CPU cache.
STRIP_WORK = 1 << 18


@dataclass(frozen=True)
class RankingSpec:
    """Sort order and cutoff rules for a query's results.

    Ties go to the larger set if `larger_first`, then to the lower id. Each match counts 1 towards
    the quota or, if `by_additions`, the number of its items that the query lacks. Results are also
    limited to `depth` sets. If `depth` is None, sets that add no items are omitted. `tasks` is the
    minimum number of tasks to use.
    """

    larger_first: bool
    by_additions: bool
    depth: int | None
    tasks: int = 1


def best_overlaps(goal: RankingSpec, rows: pa.Table) -> Iterator[pa.Table]:
    """Yield `(id, quota, other, other_size, similarity)`: each query's top matches down to `floor`.

    Rows with a `quota` are queries, and `offered` rows are targets. A target's `reach` is its
    maximum overlap with a query for which this tile is responsible. Items that are `hidden`, or
    `dropped` from either set, may also be shared, so enough matches are kept to fill the quota
    even in that case.
    """
    rows = rows.append_column("name", pc.rank(rows["id"], tiebreaker="dense"))
    queries = rows.filter(rows["quota"].is_valid()).sort_by("floor")
    targets = rows.filter(rows["offered"]).sort_by([("reach", "descending")])
    if not len(queries) or not len(targets):
        return
    query_cols, target_cols = (
        _extract_numeric_columns(side) for side in (queries, targets)
    )
    thresholds = query_cols["floor"]
    quotas = queries["quota"].to_numpy()
    num_targets = len(targets)
    tie_order = np.lexsort(
        (target_cols["name"], -target_cols["size"] * goal.larger_first)
    )[::-1]
    tie_ranks = tie_order.argsort().astype(np.int32)

    batch_matches = []
    for batch, overlaps in _shared_items(queries, targets):
        width = overlaps.shape[1]
        # Pack the overlap and tie-break rank into one sort key, which also identifies the target.
        keys = overlaps.astype(np.int32) * num_targets + tie_ranks[:width]
        keys[query_cols["tile"][batch, None] != target_cols["tile"][:width]] = -1
        if goal.depth is not None and width > goal.depth + 1:
            keys = np.partition(keys, -goal.depth - 1, axis=1)[:, -goal.depth - 1 :]
        keys = np.sort(keys, axis=1)[:, ::-1]
        row, col = np.nonzero(keys >= thresholds[batch, None] * num_targets)
        similarity, tie_rank = np.divmod(keys[row, col].astype(np.int64), num_targets)
        query_idx = row + batch.start
        target_idx = tie_order[tie_rank]

        eligible = gains = (
            query_cols["name"][query_idx] != target_cols["name"][target_idx]
        )
        if goal.by_additions:
            max_overlap = (
                similarity
                + query_cols["hidden"][query_idx]
                + target_cols["hidden"][target_idx]
            )
            rarer_count = np.minimum(
                query_cols["rarer"][query_idx], target_cols["rarer"][target_idx]
            )
            max_overlap += np.minimum(
                rarer_count,
                query_cols["dropped"][query_idx] + target_cols["dropped"][target_idx],
            )
            max_overlap = np.minimum(max_overlap, query_cols["size"][query_idx])
            gains = (target_cols["size"][target_idx] - max_overlap).clip(0) * eligible
            if goal.depth is None:
                eligible = eligible & (similarity < target_cols["size"][target_idx])
        prior_gains = gains.cumsum() - gains
        keep_mask = eligible & (
            prior_gains - prior_gains[np.arange(len(row)) - col] < quotas[query_idx]
        )
        batch_matches.append(
            (query_idx[keep_mask], target_idx[keep_mask], similarity[keep_mask])
        )

    query_idx, target_idx, similarity = map(np.concatenate, zip(*batch_matches))
    matches = queries.select(["id", "quota"]).take(query_idx)
    matches = matches.append_column("other", targets["id"].take(target_idx))
    matches = matches.append_column("other_size", targets["size"].take(target_idx))
    yield matches.append_column("similarity", pa.array(similarity))


def _extract_numeric_columns(table: pa.Table) -> dict[str, np.ndarray]:
    """Return the scoring columns as NumPy arrays.

    Adds `rarer`, the number of items preceding those counted in `reach`, including dropped ones.
    """
    names = ("tile", "name", "size", "hidden", "dropped", "floor", "reach")
    arrays = {name: table[name].to_numpy() for name in names}
    prefix_lengths = pc.list_value_length(table["items"]).to_numpy() - arrays["reach"]
    return arrays | {"rarer": arrays["dropped"] + prefix_lengths}


def _shared_items(
    queries: pa.Table, targets: pa.Table
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield, in batches, each query's overlap with the targets that can reach its `floor`.

    Those targets sort first, both in `targets` and in each posting list of the inverted index, so
    the rest are never scanned.
    """
    query_items = pc.dictionary_encode(
        pc.list_flatten(queries["items"]).combine_chunks()
    )
    target_codes = (
        pc.index_in(pc.list_flatten(targets["items"]), query_items.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    postings = (
        target_codes * np.int64(len(targets))
        + pc.list_parent_indices(targets["items"]).to_numpy()
    )
    postings = np.sort(postings[target_codes >= 0])
    target_idx = postings % len(targets)

    widths = (-targets["reach"].to_numpy()).searchsorted(
        -queries["floor"].to_numpy(), "right"
    )
    query_idx = pc.list_parent_indices(queries["items"]).to_numpy()
    query_codes = query_items.indices.to_numpy()
    starts = postings.searchsorted(
        np.arange(len(query_items.dictionary)) * len(targets)
    )[query_codes]
    counts = (
        postings.searchsorted(query_codes * np.int64(len(targets)) + widths[query_idx])
        - starts
    )
    for batch in split_by_workload(
        np.bincount(query_idx, counts, len(queries)) + widths[0], STRIP_WORK
    ):
        item_slice = slice(*query_idx.searchsorted([batch.start, batch.stop]))
        height = batch.stop - batch.start
        width = widths[batch.start]
        flat_idx = ((query_idx[item_slice] - batch.start) * width).repeat(
            counts[item_slice]
        )
        flat_idx += target_idx[concat_ranges(starts[item_slice], counts[item_slice])]
        yield batch, np.bincount(flat_idx, minlength=height * width).reshape(
            height, width
        )
