"""Dense queries meeting dense targets in tiles that emit nothing but each query's best few.

Vectors travel by the *sheet*, a block of many tiles. The targets of small cells share a *shelf*, to
which a query is sent once, however many of those cells it visits. More targets make the sheets
larger before they make them more, since every row and column of sheets needs its own copies.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.functions.arrays import flat, to_matrix
from shelfwise.functions.ordering import SCORE_SCALE, TIE_MARGIN, order_by_score_desc
from shelfwise.plans.joins import Tiles, split_by_bloom_filter
from shelfwise.plans.lineage import materialize
from shelfwise.plans.ranking import top_n_per_group

# A task takes one tile of queries by targets at a time, in strips that fit the cache.
TILE_HEIGHT = 4096
TILE_WIDTH = 8192
ROWS_PER_PRODUCT = 64
# The tiles of a sheet, down and across.
SHEET_ROWS = 16
SHEET_COLUMNS = 8
# Where the targets would fill more sheets side by side, these grow up to so many times as long.
SHEETS_ACROSS = 6
MAX_SHEET_GROWTH = 3
# A search that ships more vectors takes its queries in waves, and the disk holds one at a time.
VECTORS_PER_WAVE = 8_000_000

# Rows, columns and scores of some cells of a tile.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass
class TopKBounds:
    """Inside a task: how long each query's list is, and the score below which nothing makes it."""

    depths: np.ndarray
    floors: np.ndarray

    def best_scored(
        self, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray
    ) -> Matches:
        """The best of a matrix of scores for some queries and targets."""
        floors = self.floors[rows]
        deepest = int(self.depths[rows].max(initial=1))
        in_reach = scores > floors[:, None] - TIE_MARGIN
        if np.count_nonzero(in_reach) > 2 * deepest * len(rows):
            last = np.partition(scores, -deepest, axis=1)[:, -deepest, None]
            in_reach &= scores > last - TIE_MARGIN
        row, column = np.nonzero(in_reach)
        return self.best_of([(rows[row], columns[column], scores[row, column])])

    def best_of(self, matches: Iterable[Matches]) -> Matches:
        """Each query's `depth` best of some matches, by query and rank. Lower columns win ties."""
        rows, columns, scores = map(np.concatenate, zip(*matches))
        order = np.lexsort((columns, -np.rint(scores * SCORE_SCALE), rows))
        ranked = rows[order]
        kept = order[
            np.arange(len(rows)) - ranked.searchsorted(ranked) < self.depths[ranked]
        ]
        return rows[kept], columns[kept], scores[kept]

    def raise_floors(self, best: Matches) -> None:
        """Lift the floor of every list that the result of `best_of` fills to its last score."""
        rows, _, scores = best
        last = np.arange(len(rows)) - rows.searchsorted(rows) + 1 == self.depths[rows]
        self.floors = self.floors.copy()
        self.floors[rows[last]] = np.maximum(self.floors[rows[last]], scores[last])


@dataclass
class Tile(TopKBounds):
    """Inside a task: query and target vectors, the targets in order of their ids."""

    queries: np.ndarray
    targets: np.ndarray
    barred: np.ndarray | None

    def best_among(self, rows: np.ndarray, columns: np.ndarray) -> Matches:
        """Multiply some queries by some targets, and keep the best."""
        scores = self.queries[rows] @ self.targets[columns].T
        if self.barred is not None:
            scores[self.barred[rows][:, columns]] = -np.inf
        return self.best_scored(rows, columns, scores)


def empty_matches() -> Matches:
    """What a search starts from."""
    return np.zeros(0, int), np.zeros(0, int), np.zeros(0)


def multiply_all(tile: Tile) -> Matches:
    """The best matches of a tile, from all of its products."""
    rows = np.arange(len(tile.queries))
    columns = np.arange(len(tile.targets))
    return tile.best_of(tile.best_among(strip, columns) for strip in strips(rows))


def matches_to_table(
    queries: pa.Table, targets: pa.Table, matches: Matches
) -> pa.Table:
    """`(id, depth, other, score)` for matches between the rows of two tables."""
    rows, columns, scores = matches
    named = queries.select(["id", "depth"]).take(rows)
    named = named.append_column("other", targets["other"].take(columns))
    return named.append_column("score", pa.array(scores))


def strips(rows: np.ndarray) -> list[np.ndarray]:
    """Rows in portions for one product each."""
    return np.array_split(rows, len(rows) // ROWS_PER_PRODUCT + 1)


def top_k_in_cells(
    queries: DataFrame,
    targets: DataFrame,
    n: int,
    reach: Column | None = None,
    excluded: DataFrame | None = None,
    search: Callable[[Tile], Matches] = multiply_all,
    reach_reads_vector: bool = True,
    order: Sequence[int] | None = None,
) -> DataFrame:
    """`(id, other, score, rank)`: the `depth` best targets of each query; no depth exceeds `n`.

    Queries `(id, depth, vector, cells)` meet the targets `(other, vector, cell)` of their cells,
    except in the pairs `(id, other)` that are `excluded`. Then they visit the further cells that
    `reach` names, given the worst score on their list as `floor`. Unless `reach_reads_vector`, only
    the vectors of the queries that go on are moved a second time. Cells that follow each other in
    `order` share a shelf.
    """

    def visit(asking: DataFrame, excluded: DataFrame | None) -> DataFrame:
        offered, visited = targets, sizes
        if reach is not None:
            cells = asking.select(F.explode("cells")).distinct().collect()
            visited = {cell: sizes[cell] for (cell,) in cells if cell in sizes}
        if len(visited) < len(sizes):
            offered = targets.filter(F.col("cell").isin(list(visited)))
            excluded = (
                excluded and split_by_bloom_filter(excluded, offered, ["other"])[0]
            )
        across = sum(visited.values()) / (TILE_WIDTH * SHEET_COLUMNS)
        growth = min(max(across / SHEETS_ACROSS, 1), MAX_SHEET_GROWTH)
        shelves = _pack_cells_into_bins(visited, order, growth)
        shelf = F.get(F.lit(shelves), "cell")
        shelved = offered.withColumns({"home": F.col("cell"), "cell": shelf})
        visits = asking.select(
            "id", "depth", "vector", "floor", F.inline(_group_cells_by_bin(shelves))
        )
        sheets = _build_tile_grid(visits, shelved, growth)
        waves = sheets.shipped // VECTORS_PER_WAVE + 1
        if waves == 1:
            return _search_tiles(sheets, visits, shelved, excluded, search)
        lists = []
        for wave in range(waves):
            in_wave = F.pmod(F.xxhash64("id", F.lit("wave")), F.lit(waves)) == wave
            some, barred = visits.filter(in_wave), excluded and excluded.filter(in_wave)
            matches = _search_tiles(
                _build_tile_grid(some, shelved, growth), some, shelved, barred, search
            )
            lists.append(materialize(best(matches).drop("rank")))
        return reduce(lambda some, more: some.union(more), lists)

    def best(matches: DataFrame) -> DataFrame:
        ranked = top_n_per_group(
            matches, ["id"], order_by_score_desc("score", "other"), n
        )
        return ranked.filter("rank <= depth")

    sizes = dict(targets.groupBy("cell").count().collect())
    no_floor = F.lit(-np.inf)
    found = best(visit(queries.withColumn("floor", no_floor), excluded))
    if reach is None:
        return found.drop("depth")

    found = materialize(found)
    onward = F.array_except(reach, "cells")
    floored = queries.join(
        found.filter("rank = depth").select("id", "score"), "id", "left"
    )
    floored = floored.withColumn("floor", F.coalesce("score", no_floor))
    if not reach_reads_vector:
        going = materialize(floored.filter(F.size(onward) > 0).select("id", "floor"))
        floored = split_by_bloom_filter(queries, going, ["id"])[0].join(going, "id")
    further = materialize(
        floored.select("id", "depth", "vector", "floor", onward.alias("cells"))
    )
    unsettled, settled = split_by_bloom_filter(found, further, ["id"])
    more = visit(
        further, excluded and split_by_bloom_filter(excluded, further, ["id"])[0]
    )
    return (
        best(unsettled.drop("rank").unionByName(more))
        .unionByName(settled)
        .drop("depth")
    )


def _pack_cells_into_bins(
    sizes: dict[int, int], order: Sequence[int] | None, growth: float
) -> np.ndarray:
    """The shelf of every cell. A shelf is no wider than a sheet, unless it holds a single cell."""
    order = order or range(max(sizes, default=0) + 1)
    shelves = np.zeros(len(order), np.int32)
    shelf = 0
    filled = 0
    for cell in order:
        size = sizes.get(cell, 0)
        if (
            filled
            and size
            and filled + size >= int(TILE_WIDTH * SHEET_COLUMNS * growth)
        ):
            shelf, filled = shelf + 1, 0
        shelves[cell], filled = shelf, filled + size
    return shelves


def _group_cells_by_bin(shelves: np.ndarray) -> Column:
    """A query's `cells` as one `(cell, cells)` per shelf, whose number takes a cell's place."""
    if not shelves.any():
        return F.expr("if(size(cells) > 0, array(struct(0 AS cell, cells)), NULL)")

    @F.arrow_udf("array<struct<cell int, cells array<int>>>")
    def grouped(lists: pa.Array) -> pa.Array:
        cells, count = flat(lists), int(shelves.max()) + 1
        keys = _list_parent_indices(lists) * count + shelves.take(cells, mode="clip")
        order = keys.argsort(kind="stable")
        starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        owners, visited = np.divmod(keys[order[starts]], count)
        parts = pa.ListArray.from_arrays(
            np.int32(np.append(starts, len(keys))), cells[order]
        )
        visits = pa.StructArray.from_arrays(
            [np.int32(visited), parts], ["cell", "cells"]
        )
        ends = owners.searchsorted(np.arange(len(lists) + 1))
        return pa.ListArray.from_arrays(np.int32(ends), visits)

    return grouped("cells")


def _build_tile_grid(visits: DataFrame, targets: DataFrame, growth: float) -> Tiles:
    height = int(TILE_HEIGHT * SHEET_ROWS * growth)
    width = int(TILE_WIDTH * SHEET_COLUMNS * growth)
    return Tiles(visits, targets, height, width, min_height=TILE_HEIGHT // 8)


def _search_tiles(
    sheets: Tiles,
    visits: DataFrame,
    targets: DataFrame,
    excluded: DataFrame | None,
    search: Callable,
) -> DataFrame:
    """`(id, depth, other, score)`: per sheet, each visit's best targets that reach its `floor`."""
    offered = sheets.place(targets, column_by="other")
    if excluded is not None:
        barred = sheets.place(
            excluded.join(targets.drop("vector"), "other"), "id", "other"
        )
        offered = offered.unionByName(barred, allowMissingColumns=True)
    keys = [visits.schema["id"], visits.schema["depth"], targets.schema["other"]]
    paired = sheets.group(sheets.place(visits, row_by="id")).cogroup(
        sheets.group(offered)
    )
    schema = StructType(keys).add("score", "double")
    return paired.applyInArrow(lambda left, right: _run(search, left, right), schema)


def _run(search: Callable, queries: pa.Table, offered: pa.Table) -> pa.Table:
    """Search one sheet, a row of tiles at a time. Offered rows without a vector bar a pair."""
    targets = offered.filter(offered["vector"].is_valid()).sort_by("other")
    found = [empty_matches()]
    if len(queries) and len(targets):
        vectors = to_matrix(targets["vector"])
        barred = _excluded_pair_indices(queries, targets, offered)
        members = _group_by_cell(targets["home"].to_numpy(), np.arange(len(targets)))
        for some in _split_into_chunks(np.arange(len(queries)), TILE_HEIGHT):
            own = barred[(barred[:, 0] >= some[0]) & (barred[:, 0] <= some[-1])] - [
                some[0],
                0,
            ]
            rows, columns, scores = _search_row(
                search, queries.take(some), vectors, members, own
            )
            found.append((some[rows], columns, scores))
    return matches_to_table(queries, targets, tuple(map(np.concatenate, zip(*found))))


def _search_row(
    search: Callable,
    queries: pa.Table,
    targets: np.ndarray,
    members: dict[int, np.ndarray],
    barred: np.ndarray,
) -> Matches:
    """The best `members` of the cells that each query visits. Floors rise from tile to tile."""
    lists = TopKBounds(*(queries[name].to_numpy() for name in ("depth", "floor")))
    vectors = to_matrix(queries["vector"])
    found = [empty_matches()]
    pending = 0
    for cell, rows in _group_by_cell(
        flat(queries["cells"]), _list_parent_indices(queries["cells"])
    ).items():
        for columns in (
            _split_into_chunks(members[cell], TILE_WIDTH) if cell in members else []
        ):
            sides = (
                vectors[rows],
                targets[columns],
                _exclusion_mask(barred, rows, columns),
            )
            row, column, scores = search(
                Tile(lists.depths[rows], lists.floors[rows], *sides)
            )
            found.append((rows[row], columns[column], scores))
            if (pending := pending + len(row)) >= lists.depths.sum():
                found, pending = [lists.best_of(found)], 0
                lists.raise_floors(*found)
    return lists.best_of(found)


def _list_parent_indices(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The row of every element of a list column."""
    return np.arange(len(lists)).repeat(pc.list_value_length(lists).to_numpy())


def _group_by_cell(cells: np.ndarray, places: np.ndarray) -> dict[int, np.ndarray]:
    order = cells.argsort(kind="stable")
    names, starts = np.unique(cells[order], return_index=True)
    return dict(zip(names.tolist(), np.split(places[order], starts[1:])))


def _split_into_chunks(places: np.ndarray, most: int) -> list[np.ndarray]:
    return np.array_split(places, -(-len(places) // most))


def _excluded_pair_indices(
    queries: pa.Table, targets: pa.Table, offered: pa.Table
) -> np.ndarray:
    """The row and the column of every barred pair of a sheet."""
    if len(targets) == len(offered):
        return np.zeros((0, 2), int)
    pairs = offered.filter(offered["vector"].is_null())
    places = pa.table(
        {
            "row": pc.index_in(pairs["id"], queries["id"]),
            "column": pc.index_in(pairs["other"], targets["other"]),
        }
    ).drop_null()
    return np.column_stack([axis.to_numpy() for axis in places.columns])


def _exclusion_mask(
    barred: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray | None:
    """Which pairs of some sorted rows and columns are barred, if any."""
    if not len(barred):
        return None
    row, column = barred[np.isin(barred[:, 0], rows) & np.isin(barred[:, 1], columns)].T
    mask = np.zeros((len(rows), len(columns)), bool)
    mask[rows.searchsorted(row), columns.searchsorted(column)] = True
    return mask
