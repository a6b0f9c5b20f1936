"""The trie of conversations that begin alike: what shared prefixes hold and save.

Conversations become paths, one digest per turn. Distinct paths are dealt to tasks by ranges, so all
that begin alike are neighbours. A task numbers its turns, sorts the matrix of turn numbers, and marks
where each column, or one before it, differs from the row above: there a node starts, and it ends where
the next one starts. Only nodes at the edges of a range can continue in the next one; these few are
put together at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.operators.ordering import checkpoint_frame

#: Columns of the matrix that are held at once, however long the longest conversation is.
WIDTH = 32
#: Edge nodes that may be sent to every task; more are joined.
MOST_SENT = 1_000_000
DIGEST = 16
EMPTY_SHA256 = hashlib.sha256().hexdigest()
_SUMS = ("n_convs", "n_children", "n_leaves", "member_chars", "node_chars")
_SHARD_SCHEMA = ("key string, parent_key string, conv_id long, parent_conv_id long, depth long, n_convs long, n_children long, "
                 "n_leaves long, member_chars long, node_chars long, chars long, open_leaf long, edge boolean")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The path of every conversation of ``turns`` (integer ``conv_id``, ``turn``, ``role``, ``text``).

    Turns count in the order of ``turn``, nulls first; equal numbers in the order of their digests, and
    repeated rows each time. Null roles and texts are empty; rows without a ``conv_id`` belong to no
    conversation. ``conversations`` (``conv_id``) may name further ones, without turns. Returns
    ``conv_id``, ``path`` (16 bytes per turn), its digest ``key``, and ``chars``, each turn's code points.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.md5(F.concat(F.length(role), F.lit(" "), role, text)).alias("digest"), F.length(text).cast("long").alias("chars"))
    paths = (turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
             .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
             .select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.chars").alias("chars")))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        paths = paths.join(named, "conv_id", "full").select(
            "conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("chars", F.expr("cast(array() as array<long>)")).alias("chars"))
    return paths.select("conv_id", "path", F.md5("path").alias("key"), "chars")


class _Rows:
    """The distinct paths of one range in order, read as blocks of a padded matrix of turn numbers."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        table = pa.Table.from_batches(batches).combine_chunks()
        self.keys = table["key"].to_pylist()
        self.paths = table["path"]
        self.n, self.owner = table["n"].to_numpy(), table["conv_id"].to_numpy()
        lists = table["chars"]
        self.lengths = np.array(lists.combine_chunks().value_lengths().to_numpy(zero_copy_only=False), np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.chars = lists.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        digests = np.frombuffer(b"".join(self.paths.to_pylist()), f"S{DIGEST}")
        self.ids = np.unique(digests, return_inverse=True)[1]
        self.rest = np.cumsum(self.chars[::-1])[::-1]  # characters from each turn on, later rows' included
        self.after = np.append(self.rest, 0)[self.starts + self.lengths]
        self._sort()
        self._mark()

    def block(self, rows: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Turn numbers of ``rows`` in columns from ``at``, -1 behind the last turn; which are turns, and their places."""
        places = np.arange(at, at + WIDTH)
        turns = places < self.lengths[rows][:, None]
        places = np.where(turns, self.starts[rows][:, None] + places, 0)
        return np.where(turns, self.ids[places] if len(self.ids) else -1, -1), turns, places

    def _sort(self) -> None:
        rank = np.zeros(len(self.lengths), np.int64)
        for at in range(int(self.lengths.max() - 1) // WIDTH * WIDTH, -1, -WIDTH):
            rows = np.flatnonzero(self.lengths > at)
            matrix, _, _ = self.block(rows, at)
            rank[rows[np.lexsort((rank[rows], *matrix.T[::-1]))]] = np.arange(1, len(rows) + 1)
        self.order = np.argsort(rank)

    def _mark(self) -> None:
        """``first``: the depth at which each row, in order, leaves the path of the row above."""
        self.first = np.zeros(len(self.order), np.int64)
        active, left = np.arange(len(self.order)), np.zeros(len(self.order), bool)
        for at in range(0, int(self.lengths.max()), WIDTH):
            still = np.flatnonzero(self.lengths[self.order[active]] > at)
            left = np.logical_or.reduceat(left[:still[-1] + 1], np.append(0, still[:-1] + 1))  # over rows that ended as well
            active = active[still]
            matrix, _, _ = self.block(self.order[active], at)
            change = np.ones(matrix.shape, bool)
            change[1:] = matrix[1:] != matrix[:-1]
            change[:, 0] |= left
            np.logical_or.accumulate(change, axis=1, out=change)
            new = change[:, -1] & (self.first[active] == 0)
            self.first[active[new]] = at + 1 + change[new].argmax(axis=1)
            left = change[:, -1]


def _prefix_keys(path: bytes) -> np.ndarray:
    """Digests of a path's prefixes, the empty one first."""
    digest, keys = hashlib.md5(usedforsecurity=False), []
    for at in range(0, len(path) + 1, DIGEST):
        keys.append(digest.hexdigest())
        digest.update(path[at:at + DIGEST])
    return np.array(keys, object)


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one range, with sums over their members in this range."""
    held = [batch for batch in batches if len(batch)]
    if not held:
        return
    rows = _Rows(iter(held))
    order, first, last = rows.order, rows.first, len(rows.order) - 1
    n, owner, lengths = rows.n[order], rows.owner[order], rows.lengths[order]
    leaf = np.append(first[1:] <= lengths[:-1], True)
    # Characters of the nodes that begin in a row.
    own_at = rows.starts[order] + np.maximum(first, 1) - 1
    rest = np.append(rows.rest, 0)
    own = np.where(lengths > 0, rest[np.minimum(own_at, len(rest) - 1)] - rows.after[order], 0)
    edges = [_prefix_keys(rows.paths[int(order[row])].as_py()) for row in (0, last)]

    def batch(columns: dict) -> pa.RecordBatch:
        names = [part.split()[0] for part in _SHARD_SCHEMA.split(", ")]
        types = {"key": pa.string(), "parent_key": pa.string(), "edge": pa.bool_()}
        return pa.RecordBatch.from_arrays([pa.array(columns[c], types.get(c, pa.int64())) for c in names], names=names)

    total = rest[rows.starts[order]] - rows.after[order]
    yield batch({"key": [edges[0][0]], "parent_key": [None], "conv_id": [owner.min()], "parent_conv_id": [None], "depth": [0],
                 "n_convs": [n.sum()], "n_children": [((first == 1) & (lengths > 0)).sum()], "n_leaves": [leaf.sum()],
                 "member_chars": [(n * total).sum()], "node_chars": [own.sum()], "chars": [0],
                 "open_leaf": [int(lengths[last] == 0)], "edge": [True]})
    # Per row: its node's smallest member one depth up, and which edge that node lies on (0: none).
    above, above_edge = np.full(len(order), owner.min()), np.ones(len(order), np.int8)
    for at in range(0, int(lengths.max()), WIDTH):
        active = np.flatnonzero(lengths > at)
        _, turns, places = rows.block(order[active], at)
        column, cell = np.nonzero(turns.T)  # depth by depth, rows in order
        row, depth, place = active[cell], at + 1 + column, places.T[column, cell]
        starts = np.flatnonzero(first[row] <= depth)
        ends = np.append(starts[1:], len(row)) - 1
        top, level = row[starts], depth[starts]
        chars = rest[place] - rows.after[order[row]]
        least = np.minimum.reduceat(owner[row], starts)
        edge = np.where(top == 0, 1, np.where(row[ends] == last, 2, 0)).astype(np.int8)
        node = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(row))))

        # What lies above each cell: the same row's node one column before.
        grid, grid_edge = np.empty((len(active), WIDTH + 1), np.int64), np.zeros((len(active), WIDTH + 1), np.int8)
        grid[:, 0], grid_edge[:, 0] = above[active], above_edge[active]
        grid[cell, column + 1], grid_edge[cell, column + 1] = least[node], edge[node]
        parent, parent_edge = grid[cell[starts], column[starts]], grid_edge[cell[starts], column[starts]]
        above[active], above_edge[active] = grid[:, -1], grid_edge[:, -1]

        keys = np.full(len(starts), None, object)
        ended = np.flatnonzero(lengths[top] == level)
        keys[ended] = [rows.keys[i] for i in order[top[ended]]]
        parent_keys = np.full(len(starts), None, object)
        for side in (1, 2):
            keys[edge == side] = edges[side - 1][level[edge == side]]
            parent_keys[parent_edge == side] = edges[side - 1][level[parent_edge == side] - 1]
        columns = {
            "key": keys, "parent_key": parent_keys, "conv_id": least, "parent_conv_id": parent, "depth": level,
            "n_convs": np.add.reduceat(n[row], starts),
            "n_children": np.add.reduceat(((lengths[row] > depth) & (first[row] <= depth + 1)).astype(np.int64), starts),
            "n_leaves": np.add.reduceat(leaf[row].astype(np.int64), starts),
            "member_chars": np.add.reduceat(n[row] * chars, starts),
            "node_chars": np.add.reduceat(np.minimum(own[row], chars), starts), "chars": rows.chars[place[starts]],
            "open_leaf": ((row[ends] == last) & (lengths[last] == level)).astype(np.int64), "edge": edge > 0}
        for part in range(0, len(starts), 50_000):
            yield batch({name: values[part:part + 50_000] for name, values in columns.items()})


def _joined_edges(parts: pd.DataFrame) -> pd.DataFrame:
    """Put together nodes that several ranges hold, and take off what more than one of them counted."""
    nodes = parts.groupby("key").agg(
        depth=("depth", "first"), parent_key=("parent_key", "first"), chars=("chars", "first"), conv_id=("conv_id", "min"),
        open_leaf=("open_leaf", "sum"), parts=("key", "size"), **{c: (c, "sum") for c in _SUMS}).sort_values("depth", ascending=False)
    place = {key: i for i, key in enumerate(nodes.index)}
    above = [place.get(key, -1) for key in nodes["parent_key"]]
    more = nodes["parts"].to_numpy() - 1
    chars, leaves = more * nodes["chars"].to_numpy(), np.where(more > 0, nodes["open_leaf"], 0)
    children = np.zeros(len(nodes), np.int64)
    for i, parent in enumerate(above):  # deepest first, so a node's own sum is ready
        if parent >= 0:
            chars[parent] += chars[i]
            leaves[parent] += leaves[i]
            children[parent] += more[i]
    nodes["node_chars"] -= chars
    nodes["n_leaves"] -= leaves
    nodes["n_children"] -= children
    owners = nodes["conv_id"].to_numpy()
    nodes["parent_conv_id"] = pd.array([owners[i] if i >= 0 else None for i in above], "Int64")
    return nodes.reset_index()[["key", "conv_id", "parent_conv_id", "depth", *_SUMS]]


def prefix_nodes(paths: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """The nodes of the trie of :func:`conversation_paths`, from the empty prefix (depth 0) down.

    A node is a distinct beginning of ``depth`` turns; its members are the conversations that begin so.
    Returns per node ``conv_id`` (smallest member; with ``depth`` it names the node), ``depth``,
    ``parent_conv_id`` (null at the top), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children at
    or below it), ``saved_chars`` (code points that members repeat at or below it and a shared prefix holds
    once) and ``key``, the key of the paths that end here, null if none can. Without conversations there are no
    nodes. A task holds about 100 bytes for each turn of its range, and a whole conversation at least.
    """
    spark = paths.sparkSession
    distinct = paths.groupBy("path", "key", "chars").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    ranges = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once: another run could draw other ranges.
    nodes = checkpoint_frame(distinct.repartitionByRange(ranges, "path").mapInArrow(_range_nodes, _SHARD_SCHEMA))
    edges = checkpoint_frame(nodes.where("edge").groupBy().applyInPandas(
        lambda parts: _joined_edges(parts),
        "key string, conv_id long, parent_conv_id long, depth long, " + ", ".join(f"{c} long" for c in _SUMS)))
    parents = edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    if edges.count() <= MOST_SENT:
        parents = F.broadcast(parents)
    inner = (nodes.where("not edge").join(parents, "parent_key", "left")
             .withColumn("parent_conv_id", F.coalesce("_parent", "parent_conv_id")))
    return inner.select(*edges.columns).unionByName(edges).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("member_chars") - F.col("node_chars")).alias("saved_chars"), "key")


def ending_digests(paths: DataFrame) -> DataFrame:
    """``ends_sha256`` per ``key``: a digest of the ids that end there, ascending and joined by commas.

    Ids pass through in order, so no step holds all ids of one path.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, running = None, None

        def done(rows: list[tuple[str, str]]) -> pa.RecordBatch:
            keys, digests = zip(*rows, strict=True) if rows else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(digests, pa.string())], names=["key", "ends_sha256"])

        for batch in batches:
            rows = []
            for key, conv_id in zip(batch["key"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
                if key == own:
                    running.update(f",{conv_id}".encode())
                    continue
                if own is not None:
                    rows.append((own, running.hexdigest()))
                own, running = key, hashlib.sha256(str(conv_id).encode())
            yield done(rows)
        if own is not None:
            yield done([(own, running.hexdigest())])

    return (paths.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
            .mapInArrow(digest, "key string, ends_sha256 string"))
