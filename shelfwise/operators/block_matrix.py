"""Multiply the binary user-article matrix X by tall dense matrices using 2D block partitioning.

Each pair is assigned to a grid row by user and to a grid column by article. Every user and article
also has an owner (home) block that stores or aggregates its dense row. Blocks exchange one dense
row per *link*: a combination of a user or article and a block containing some of its pairs. An
article's row is therefore sent only within one grid column and a user's only within one grid row,
so the peers per block grow with the square root of the block count (Hendrickson, Leland and
Plimpton, 1995).

Dense rows are much larger than pairs, and larger blocks need fewer links. Each block is therefore
replicated across several tasks, each of which multiplies it by one *strip* of the dense columns.
There is one owner block per such task, and owner blocks store full-width rows.

Skewed users and articles, too large for one grid row or column, are salted across all blocks.

Rows can be shuffled in half precision (`halved`): float16 values with an extra per-row exponent,
so relative precision does not depend on a row's magnitude. Sums still use single precision.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from threading import RLock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.functions.arrays import (
    GOLDEN_GAMMA,
    SparseRows,
    flat,
    mix64,
    to_list_array,
)
from shelfwise.operators.matrix import pair_counts
from shelfwise.plans.joins import explode_salts, hash_salt, shuffle_partitions
from shelfwise.plans.lineage import materialize, materialize_all, release

# Target range for the number of pairs in a block, per strip.
MIN_BLOCK_PAIRS = 10_000
MAX_BLOCK_PAIRS = 500_000
# Each strip needs a replica of the block. Beyond this, replication costs more than the links saved.
MAX_STRIPS = 8
# Add strips instead of blocks once the grid would exceed this many blocks.
MIN_GRID = 4
# Maximum ratio of either grid dimension to the side length of a square grid.
MAX_STRETCH = 4
# Maximum fraction of a block that one user or article may occupy before it is salted.
MAX_BLOCK_SHARE = 0.25

# Schema of the messages that carry rows between blocks. An article block also sends its own rows
# to itself, with sender _SELF, so they are available when the product arrives.
_PARCELS = "block int, sender int, payload binary"
_SELF = -1
_ENDS = ("near", "far")
# Index arrays for each block axis: the slot of each entry, the peers, and the slot count per peer.
_END_LISTS = ("slots", "peers", "links")
_BASIS = "basis binary, image binary, products array<double>"
# The largest entry of a half-precision row is scaled to just below this power of two.
_HALF_EXPONENT = 15

_CACHE_LOCK = RLock()


@dataclass(frozen=True)
class Basis:
    """A matrix V with one row per article, its image Z = X^T X V, and V^T V, V^T Z and Z^T Z."""

    table: DataFrame
    products: np.ndarray

    @property
    def blocks(self) -> DataFrame:
        """The serialized V and Z of each block."""
        return self.table.select("block", "basis", "image")


class BlockMatrix:
    """The block-partitioned matrix X, built from distinct user-article pairs.

    If `blocks` is omitted, both `blocks` and `strips` are derived from the number of pairs.
    """

    def __init__(self, pairs: DataFrame, blocks: int | None = None, strips: int = 1):
        num_pairs = pairs.count()
        cores = pairs.sparkSession.sparkContext.defaultParallelism
        if not blocks:
            target_tasks = max(
                num_pairs // MAX_BLOCK_PAIRS + 1,
                min(num_pairs // MIN_BLOCK_PAIRS, cores),
            )
            strips = min(math.ceil(target_tasks / MIN_GRID), MAX_STRIPS)
            blocks = math.ceil(target_tasks / strips)
        self.is_small = num_pairs <= MAX_BLOCK_PAIRS
        rows, columns = self.shape = _choose_grid_shape(pairs, blocks)
        self._tasks = rows * columns * strips
        if self.is_small:
            self._tasks = min(self._tasks, max(cores, shuffle_partitions(pairs)))
        assigned_pairs, self._users_are_whole = _assign_grid_blocks(
            pairs, num_pairs, rows, columns, strips
        )

        indexes = [
            self._wire(
                assigned_pairs,
                "article_home",
                ("0", "article_id"),
                ("block", "article_id"),
            ),
            self._wire(
                assigned_pairs,
                "block",
                ("user_home", "user_id"),
                ("article_home", "article_id"),
            ),
        ]
        if not self._users_are_whole:
            indexes.append(
                self._wire(
                    assigned_pairs, "user_home", ("0", "user_id"), ("block", "user_id")
                )
            )
        articles, grid, *users = materialize_all(*indexes)
        indexes = [
            _as_owner_blocks(articles, strips),
            _replicate_per_strip(grid, strips),
        ]
        indexes += [_as_owner_blocks(owners, strips) for owners in users]
        self._named_articles, self._named_pairs = map(self._dealt, indexes[:2])
        self._pairs = self._named_pairs.drop("members")
        self._articles, *self._users = (
            self._dealt(owners.drop("members")) for owners in (indexes[0], *indexes[2:])
        )

    @contextmanager
    def resident(self) -> Iterator[None]:
        """Cache the partitioned blocks of a large X so that multiplications do not reshuffle them.

        Only one large matrix is cached at a time: each uses all cores, and two would double the
        disk usage.
        """
        if self.is_small:
            yield
            return
        indexes = [self._articles, self._named_pairs, *self._users]
        with _CACHE_LOCK:
            try:
                for index_df in indexes:
                    # The planner relies on a cache's partitioning only once it is materialized.
                    index_df.persist(StorageLevel.DISK_ONLY).count()
                yield
            finally:
                for index_df in indexes:
                    index_df.unpersist()

    def random_basis(self, width: int, seed: int, halved: bool = False) -> Basis:
        """Return X^T times a random matrix, giving a basis within the row space of X.

        Each user's random row is hashed from their id, so it is independent of the partitioning.
        """
        hashes = F.transform("members", lambda user: F.xxhash64(user, F.lit(seed)))
        users = self._named_pairs.withColumn("members", hashes)
        empty_inbox = self._pairs.select("block").toDF("block")
        messages = self._at(
            _with_precision_flag(users, halved),
            empty_inbox,
            partial(_send_random, width),
        )
        return self._multiply(messages, width, [None], halved)

    def filtered(
        self, basis: Basis, mix: np.ndarray, roots: Sequence[float], precision: type
    ) -> Basis:
        """Apply a polynomial filter: multiply V @ `mix` by (X^T X / root - I) for each root."""
        send_fn = partial(_send_mixed, mix, roots[0], precision)
        width = mix.shape[1]
        messages = self._through_users(
            self._at(self._articles, basis.blocks, send_fn), width
        )
        return self._multiply(messages, width, roots[1:])

    def halved_step(self, basis: Basis, mix: np.ndarray, root: float) -> Basis:
        """Apply one `filtered` step in half precision. `mix` must make the result orthonormal.

        A basis is stored with its block index, so the first messages are built without a shuffle.
        The articles' own rows skip the intermediate stages and go directly to the final one.
        """
        width = mix.shape[1]
        basis_df = _with_precision_flag(basis.table.drop("products"), True)
        peer_messages, self_messages = (
            basis_df.mapInArrow(
                partial(_map_basis_blocks, send_fn, mix, root), _PARCELS
            )
            for send_fn in (_Block.send, _Block.keep)
        )
        return self._land(
            self._through_users(peer_messages, width, True).union(self_messages),
            width,
            True,
        )

    def eigenvectors(
        self, basis: Basis, mix: np.ndarray, values: np.ndarray
    ) -> DataFrame:
        """Return `(article_id, factors, fades)` for each row of the eigenvector matrix V @ `mix`.

        Applying X^T X and dividing by the eigenvalues leaves an exact row unchanged. `fades` flags
        rows that lose more than half of their norm instead.
        """
        to_factors = partial(_to_article_factors, mix, values)
        schema = "article_id string, factors array<double>, fades boolean"
        return self._at(self._named_articles, basis.blocks, to_factors, schema)

    def _multiply(
        self,
        messages: DataFrame,
        width: int,
        roots: Sequence[float | None],
        halved: bool = False,
    ) -> Basis:
        """Run one multiplication per root, starting from messages addressed to article blocks.

        Shuffle files live as long as their query. Unless X is small, each product is therefore
        materialized with one row per article, so only one product's messages are on disk at a time.
        """
        checkpoints: list[DataFrame] = []
        articles = _with_precision_flag(self._articles, halved)
        for root in roots:
            send_fn = partial(_send_shifted, width, root)
            if not self.is_small:
                rows = self._at(
                    articles, messages, partial(_store_shifted, width, root)
                )
                messages = materialize(rows)
                send_fn = partial(_send_stored, width)
                if checkpoints:
                    release(checkpoints.pop())
                checkpoints.append(messages)
            messages = self._through_users(
                self._at(articles, messages, send_fn), width, halved
            )
        basis = self._land(messages, width, halved)
        if checkpoints:
            release(checkpoints.pop())
        return basis

    def _through_users(
        self, messages: DataFrame, width: int, halved: bool = False
    ) -> DataFrame:
        """Multiply the rows sent by the article blocks by X^T X and route the results back."""
        if self._users_are_whole:
            stages = [(self._pairs, _reduce_and_send_back)]
        else:
            stages = [
                (self._pairs, _scatter_to_users),
                (*self._users, _reduce_and_send_back),
                (self._pairs, _gather_to_articles),
            ]
        for index_df, stage_fn in stages:
            messages = self._at(
                _with_precision_flag(index_df, halved),
                messages,
                partial(_relay, stage_fn, width),
            )
        return messages

    def _land(self, messages: DataFrame, width: int, halved: bool) -> Basis:
        articles = _with_precision_flag(self._articles, halved)
        schema = StructType([*articles.schema, *StructType.fromDDL(_BASIS)])
        blocks = materialize(
            self._at(articles, messages, partial(_store_basis, width), schema)
        )
        totals = (
            blocks.select(F.posexplode("products")).groupBy("pos").sum("col").toArrow()
        )
        products = totals.sort_by("pos")["sum(col)"].to_numpy().reshape(3, width, width)
        return Basis(blocks, products)

    def _at(
        self,
        index_df: DataFrame,
        inbox: DataFrame,
        work: Callable,
        schema: StructType | str = _PARCELS,
    ) -> DataFrame:
        """Cogroup `index_df` and `inbox` by block and call `work(block, messages)` on each group.

        `index_df` should already be partitioned by `_dealt`.
        """

        def process_block(index: pa.Table, messages: pa.Table) -> pa.Table:
            return work(_Block(index), messages)

        return (
            index_df.groupBy("block")
            .cogroup(self._by_block(inbox))
            .applyInArrow(process_block, schema)
        )

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._tasks, "block")

    def _by_block(self, rows: DataFrame) -> GroupedData:
        return self._dealt(rows).groupBy("block")

    def _wire(
        self, assigned_pairs: DataFrame, block: str, *axes: tuple[str, str]
    ) -> DataFrame:
        """Build one index row per `block`: a binary matrix over near and far `(peer, id)` axes."""
        select_exprs = [f"{block} AS block"]
        for axis, (peer_expr, id_col) in zip(_ENDS, axes):
            select_exprs += [f"{peer_expr} AS {axis}_peer", f"{id_col} AS {axis}_id"]
        entries = assigned_pairs.selectExpr(*select_exprs)
        if block != "block":
            entries = entries.distinct()
        axis_fields = [
            f"{axis}_{field} array<int>" for axis in _ENDS for field in _END_LISTS
        ]
        members_field = (
            f"members array<{entries.schema['near_id'].dataType.simpleString()}>"
        )
        schema = ", ".join(["block int", *axis_fields, members_field])
        index_fn = _index_links if self.is_small else _index_sorted_links
        return self._by_block(entries).applyInArrow(index_fn, schema)


def _with_precision_flag(index_df: DataFrame, halved: bool) -> DataFrame:
    return index_df.withColumn("halved", F.lit(True)) if halved else index_df


def _as_owner_blocks(index_df: DataFrame, strips: int) -> DataFrame:
    return index_df.selectExpr("*", "1 AS strips", f"{strips} AS peer_strips")


def _replicate_per_strip(index_df: DataFrame, strips: int) -> DataFrame:
    """Replicate each block once per strip, giving the replicas consecutive block ids."""
    replicas = index_df.withColumn("strip", explode_salts(F.lit(strips)))
    replicas = replicas.withColumn(
        "block", F.col("block") * strips + F.col("strip")
    ).drop("strip")
    return replicas.selectExpr("*", f"{strips} AS strips", "1 AS peer_strips")


def _choose_grid_shape(pairs: DataFrame, blocks: int) -> tuple[int, int]:
    """Return the grid shape `(rows, columns)` with the fewest links.

    A single column is preferred whenever `MAX_STRETCH` allows it, since it halves the shuffles.
    """
    max_dim = MAX_STRETCH * math.sqrt(blocks)
    widths = [
        2**k for k in range(blocks.bit_length()) if max(2**k, blocks / 2**k) <= max_dim
    ]
    if 1 in widths:
        return blocks, 1
    heights = [math.ceil(blocks / width) for width in widths]
    link_counts = (
        pairs.groupBy(key)
        .count()
        .selectExpr(*(f"sum(least(count, {n}))" for n in dims))
        .first()
        for key, dims in (("article_id", heights), ("user_id", widths))
    )
    return min(zip(map(sum, zip(*link_counts)), heights, widths))[1:]


def _assign_grid_blocks(
    pairs: DataFrame, size: int, rows: int, columns: int, strips: int
) -> tuple[DataFrame, bool]:
    """Add the grid `block` and both owner blocks to each pair, salting skewed keys.

    Also return whether each user's pairs are guaranteed to be co-located in one block.
    """
    num_owners = F.lit(rows * columns * strips)
    coords = []
    users_colocated = columns == 1
    owner_cols = {
        f"{entity}_home": hash_salt(num_owners, f"{entity}_id")
        for entity in ("user", "article")
    }
    assigned_pairs = pairs.withColumns(owner_cols)
    for key, num_buckets, coord in (
        ("user_id", rows, F.expr(f"user_home DIV {columns * strips}")),
        ("article_id", columns, F.col("article_home") % columns),
    ):
        skewed_keys = pair_counts(pairs, key, f"{key}_pairs")
        skewed_keys = skewed_keys.filter(
            skewed_keys[1] > MAX_BLOCK_SHARE * size / num_buckets
        )
        if num_buckets > 1 and not (skewed_keys := materialize(skewed_keys)).isEmpty():
            salted_coord = F.pmod(
                F.xxhash64("user_id", "article_id", F.lit(key)), F.lit(num_buckets)
            )
            coord = F.when(F.col(f"{key}_pairs").isNull(), coord).otherwise(
                salted_coord
            )
            assigned_pairs = assigned_pairs.join(skewed_keys, key, "left")
            users_colocated = False
        coords.append(coord)
    return (
        assigned_pairs.withColumn(
            "block", (coords[0] * columns + coords[1]).cast("int")
        ),
        users_colocated,
    )


class _BlockAxis:
    """Executor-side view of one axis of a block's matrix, with slots ordered by peer."""

    def __init__(self, index: pa.Table, axis: str):
        self.slots, self._peers, self._links = (
            flat(index[f"{axis}_{field}"]) for field in _END_LISTS
        )
        self.size = self._links.sum()
        self._strips = pc.max(index["peer_strips"]).as_py()
        self.pack = (
            _pack_half_precision
            if "halved" in index.column_names
            else np.ndarray.tobytes
        )

    def gather(self, inbox: pa.Table, width: int) -> np.ndarray:
        """Deserialize the peers' messages into a matrix with one row per slot."""
        messages = inbox.filter(pc.not_equal(inbox["sender"], _SELF)).sort_by("sender")
        strips = [
            _unpack(messages["payload"][strip :: self._strips], self.size, len(columns))
            for strip, columns in enumerate(np.array_split(range(width), self._strips))
        ]
        return np.hstack(strips) if self._strips > 1 else strips[0]

    def scatter(self, rows: np.ndarray, sender: int) -> pa.Table:
        """Split a matrix with one row per slot into one message per peer and strip."""
        chunks = np.split(rows, self._links.cumsum()[:-1])
        chunks = [
            strip
            for chunk in chunks
            for strip in np.array_split(chunk, self._strips, axis=1)
        ]
        peers = self._peers[:, None] * self._strips + np.arange(self._strips)
        return _build_messages(peers.ravel(), sender, list(map(self.pack, chunks)))


class _Block:
    """Executor-side binary matrix between a block's members (near axis) and links (far axis)."""

    def __init__(self, index: pa.Table):
        self.wiring = index
        self.number = pc.max(index["block"]).as_py()
        self.near, self.far = (_BlockAxis(index, axis) for axis in _ENDS)

    def columns(self, width: int) -> np.ndarray:
        """Return the indices of the dense columns in this task's strip."""
        strips = self.wiring["strips"][0].as_py()
        return np.array_split(np.arange(width, dtype=np.uint64), strips)[
            self.number % strips
        ]

    def own_rows(self, payloads: pa.ChunkedArray, width: int) -> np.ndarray:
        """Deserialize a matrix with one row per member."""
        return _unpack(payloads, self.near.size, width)

    def receive(self, inbox: pa.Table, width: int) -> np.ndarray:
        """Sum the rows received over each member's links."""
        return _incidence_matrix(self.near.slots, self.far.slots) @ self.far.gather(
            inbox, width
        )

    def send(self, rows: np.ndarray, keep: bool = False) -> pa.Table:
        """Sum the members' rows per link and batch the results into messages by peer."""
        messages = self.far.scatter(
            _incidence_matrix(self.far.slots, self.near.slots) @ rows, self.number
        )
        return pa.concat_tables([messages, self.keep(rows)]) if keep else messages

    def keep(self, rows: np.ndarray) -> pa.Table:
        """Serialize the members' rows into a message addressed to this block."""
        return _build_messages([self.number], _SELF, [self.near.pack(rows)])


def _build_messages(
    blocks: Sequence[int], sender: int, payloads: Sequence[bytes]
) -> pa.Table:
    senders = np.full(len(payloads), sender, np.int32)
    return pa.table({"block": np.int32(blocks), "sender": senders, "payload": payloads})


def _index_links(entries: pa.Table) -> pa.Table:
    """Build a block's index. Sender and receiver sort links alike, so messages need no ids."""
    index, ids = {"block": entries["block"][:1]}, {}
    for axis in _ENDS:
        peers = entries[f"{axis}_peer"].to_numpy()
        ranks = (
            pc.rank(entries[f"{axis}_id"], tiebreaker="dense")
            .to_numpy()
            .astype(np.int64)
        )
        _, first_indices, slots = np.unique(
            peers * np.int64(len(entries)) + ranks, True, True
        )
        ids[axis] = entries[f"{axis}_id"].take(first_indices).combine_chunks()
        axis_arrays = zip(
            _END_LISTS, (slots, *np.unique(peers[first_indices], return_counts=True))
        )
        index |= {
            f"{axis}_{field}": to_list_array(np.int32([values]))
            for field, values in axis_arrays
        }
    members = pa.ListArray.from_arrays([0, len(ids["near"])], ids["near"])
    return pa.table(index | {"members": members})


def _index_sorted_links(entries: pa.Table) -> pa.Table:
    """Sort entries by member before indexing, so the near slots form runs that compress well."""
    return _index_links(entries.sort_by("near_id"))


def _send_random(width: int, block: _Block, _: pa.Table) -> pa.Table:
    user_hashes = flat(block.wiring["members"]).view(np.uint64)
    random_bits = mix64(user_hashes[:, None] + GOLDEN_GAMMA * block.columns(width))
    return block.send(random_bits.view(np.int64) / 2**63)


def _compute_mixed_rows(
    mix: np.ndarray, root: float, block: _Block, held: pa.Table
) -> np.ndarray:
    basis, image = (
        block.own_rows(held[name], len(mix)) @ mix for name in ("basis", "image")
    )
    return image / root - basis


def _send_mixed(
    mix: np.ndarray, root: float, precision: type, block: _Block, held: pa.Table
) -> pa.Table:
    return block.send(
        _compute_mixed_rows(mix, root, block, held).astype(precision), keep=True
    )


def _map_basis_blocks(
    post: Callable, mix: np.ndarray, root: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx in range(len(batch)):
            block = _Block(
                basis_row := pa.Table.from_batches([batch.slice(row_idx, 1)])
            )
            yield from post(
                block,
                _compute_mixed_rows(mix, root, block, basis_row).astype(np.float32),
            ).to_batches()


def _compute_shifted_rows(
    width: int, root: float | None, block: _Block, inbox: pa.Table
) -> np.ndarray:
    rows = block.receive(inbox, width)
    if root is not None:
        rows = rows / root - block.own_rows(
            _filter_self_messages(inbox)["payload"], width
        )
    return rows


def _send_shifted(
    width: int, root: float | None, block: _Block, inbox: pa.Table
) -> pa.Table:
    return block.send(_compute_shifted_rows(width, root, block, inbox), keep=True)


def _store_shifted(
    width: int, root: float | None, block: _Block, inbox: pa.Table
) -> pa.Table:
    return block.keep(_compute_shifted_rows(width, root, block, inbox))


def _send_stored(width: int, block: _Block, held: pa.Table) -> pa.Table:
    return block.send(block.own_rows(held["payload"], width), keep=True)


def _relay(work: Callable, width: int, block: _Block, inbox: pa.Table) -> pa.Table:
    """Return the messages from `work`, forwarding the article block's self-addressed messages."""
    if not block.near.size:
        return inbox
    outbox = work(block, inbox, len(block.columns(width)))
    return pa.concat_tables([outbox, _filter_self_messages(inbox).cast(outbox.schema)])


def _scatter_to_users(block: _Block, inbox: pa.Table, width: int) -> pa.Table:
    return block.near.scatter(block.receive(inbox, width), block.number)


def _reduce_and_send_back(block: _Block, inbox: pa.Table, width: int) -> pa.Table:
    return block.send(block.receive(inbox, width))


def _gather_to_articles(block: _Block, inbox: pa.Table, width: int) -> pa.Table:
    return block.send(block.near.gather(inbox, width))


def _store_basis(width: int, block: _Block, inbox: pa.Table) -> pa.Table:
    """Return the block index and `_BASIS` columns, with products computed from the stored rows."""
    basis = _filter_self_messages(inbox)["payload"]
    image = pa.array([block.near.pack(block.receive(inbox, width))])
    v, z = (block.own_rows(packed, width).astype(float) for packed in (basis, image))
    products = to_list_array(np.reshape([v.T @ v, v.T @ z, z.T @ z], (1, -1)))
    names = [*block.wiring.column_names, "basis", "image", "products"]
    return pa.table([*block.wiring.columns, basis, image, products], names)


def _to_article_factors(
    mix: np.ndarray, values: np.ndarray, block: _Block, held: pa.Table
) -> pa.Table:
    factors, image = (
        block.own_rows(held[name], len(mix)) @ mix for name in ("basis", "image")
    )
    is_decaying = (
        np.linalg.norm(image / values, axis=1) < np.linalg.norm(factors, axis=1) / 2
    )
    ids = pc.list_flatten(block.wiring["members"])
    return pa.table(
        {"article_id": ids, "factors": to_list_array(factors), "fades": is_decaying}
    )


def _incidence_matrix(rows: np.ndarray, columns: np.ndarray) -> SparseRows:
    # Sorting row and position packed into one int64 is several times faster than a stable argsort.
    order = np.sort(rows.astype(np.int64) << 32 | np.arange(len(rows))) & 0xFFFFFFFF
    return SparseRows(np.bincount(rows), columns[order], np.ones(len(rows), np.float32))


def _filter_self_messages(inbox: pa.Table) -> pa.Table:
    return inbox.filter(pc.equal(inbox["sender"], _SELF))


def _half_precision_dtype(width: int) -> np.dtype:
    return np.dtype([("entries", "f2", (width,)), ("exponent", "i1")])


def _pack_half_precision(rows: np.ndarray) -> bytes:
    exponents = np.frexp(abs(rows).max(axis=1, initial=0))[1] - _HALF_EXPONENT
    packed = np.empty(len(rows), _half_precision_dtype(rows.shape[1]))
    packed["exponent"] = exponents = exponents.clip(min=np.iinfo(np.int8).min)
    packed["entries"] = np.ldexp(rows, -exponents[:, None])
    return packed.tobytes()


def _unpack(payloads: pa.ChunkedArray, height: int, width: int) -> np.ndarray:
    """Deserialize payloads into one matrix.

    The dtype is inferred from the bytes per row; an odd count indicates half precision.
    """
    if not width:
        return np.empty((height, 0), np.float32)
    packed = b"".join(payload.as_buffer() for payload in payloads)
    row_bytes = len(packed) // int(height)
    if row_bytes % 2:
        rows = np.frombuffer(packed, _half_precision_dtype(width))
        return np.ldexp(rows["entries"].astype(np.float32), rows["exponent"][:, None])
    return np.frombuffer(packed, f"f{row_bytes // width}").reshape(height, width)
