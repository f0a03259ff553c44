"""Merkle manifest of a dataset, kept as SHA-256 midstates.

The records of each group, in order, are the leaves of a tree: every three
consecutive nodes are hashed into their parent until one is left.  The groups'
own tops, in order, are the leaves of a last tree, whose top stands for the whole
dataset.

A parent keeps a copy of the hash's state from before each child.  Digests are
hashed as hexadecimal text, which fills one block of SHA-256, so such a state is
eight numbers that can be stored with the record.  To see what a changed record
does to the root, its path is folded: each level resumes the state from before
the record's place and adds the replacement and what stands to its right; what
stands to its left is never hashed again.

A tree is built in blocks of leaves that start at fixed places, so that no group
has to fit one task.  The tops of the blocks make a smaller tree of the same kind.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from pyspark.sql.window import Window

from strata.llm.shared import stored

# Nodes that are hashed into one parent.
BRANCHES = 3
# Levels of a tree that one task builds at a time.
BLOCK_LEVELS = 8
# 32-bit words of a path for each level: place, number of children, state, and the others' digests.
LEVEL_WORDS = 2 + 8 + 8 * (BRANCHES - 1)

_PRIMES = [n for n in range(2, 312) if all(n % d for d in range(2, isqrt(n) + 1))]
# SHA-256 starts from the fractional bits of the square roots of the first primes.
START = np.array([isqrt(p << 64) & 0xFFFFFFFF for p in _PRIMES[:8]], np.uint32)


def _cube_root_bits(p: int) -> int:
    """The first 32 fractional bits of a cube root, which are the constants of the hash's steps."""
    root = round((p << 96) ** (1 / 3))
    while root**3 > p << 96:
        root -= 1
    while (root + 1) ** 3 <= p << 96:
        root += 1
    return root & 0xFFFFFFFF


STEPS = np.array([_cube_root_bits(p) for p in _PRIMES], np.uint32)


def _turned(x: np.ndarray, *bits: int) -> np.ndarray:
    """The exclusive or of a word turned right by each number of bits."""
    out = np.zeros_like(x)
    for b in bits:
        out ^= (x >> np.uint32(b)) | (x << np.uint32(32 - b))
    return out


def compress(state: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Take one more block into each of many SHA-256 states: (8, n) and (16, n) 32-bit words."""
    w = list(block)
    a, b, c, d, e, f, g, h = state
    for i, step in enumerate(STEPS):
        if i >= 16:
            x, y = w[i - 15], w[i - 2]
            w.append(w[i - 16] + (_turned(x, 7, 18) ^ (x >> np.uint32(3))) + w[i - 7] + (_turned(y, 17, 19) ^ (y >> np.uint32(10))))
        one = h + _turned(e, 6, 11, 25) + (g ^ (e & (f ^ g))) + step + w[i]
        two = _turned(a, 2, 13, 22) + ((a & b) | (c & (a | b)))
        h, g, f, e, d, c, b, a = g, f, e, d + one, c, b, a, one + two
    return state + np.stack([a, b, c, d, e, f, g, h])


def _as_text(digests: np.ndarray) -> np.ndarray:
    """Digests (8, n) as blocks (16, n) that hold their hexadecimal text."""
    text = digests.T.astype(">u4").tobytes().hex().encode()
    return np.frombuffer(text, ">u4").reshape(-1, 16).T.astype(np.uint32)


def _last_block(children: np.ndarray) -> np.ndarray:
    """The block that ends a message of so many digests."""
    out = np.zeros((16, len(children)), np.uint32)
    out[0], out[15] = 0x80000000, children * 512
    return out


def _words(digests: pd.Series) -> np.ndarray:
    """32-byte digests as (8, n) words."""
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 8).T.astype(np.uint32)


def _bytes(digests: np.ndarray) -> list[bytes]:
    text = digests.T.astype(">u4").tobytes()
    return [text[at : at + 32] for at in range(0, len(text), 32)]


def _build(digests: np.ndarray, pos: np.ndarray, size: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the trees of whole blocks of leaves, up to the block's top.

    pos: place of each leaf in its tree; size: leaves of that tree.  Returns the
    tops, a path's words for each leaf and level, and how many levels each has.
    """
    index = pos % BRANCHES**levels
    block = np.cumsum(index == 0) - 1
    height, left = np.zeros(len(pos), np.int64), size.copy()
    while (left > 1).any():
        height += left > 1
        left = -(-left // BRANCHES)
    height = rows_height = np.minimum(height, levels)
    at, paths = np.arange(len(pos)), np.zeros((len(pos), int(height.max(initial=0)), LEVEL_WORDS), np.uint32)
    for level in range(paths.shape[1]):
        grows, parent_index, slot = height > level, index // BRANCHES, index % BRANCHES
        first = np.flatnonzero((np.diff(block, prepend=-1) != 0) | (np.diff(parent_index, prepend=-1) != 0))
        parent = np.zeros(len(block), np.int64)
        parent[first[1:]] = 1
        parent = np.cumsum(parent)
        count = np.diff(first, append=len(block))
        state, records = np.repeat(START[:, None], len(first), axis=1), np.zeros((len(block), LEVEL_WORDS), np.uint32)
        records[:, 0], records[:, 1] = slot, count[parent]
        for s in range(BRANCHES):
            has = np.flatnonzero(count > s)
            child = first[has] + s
            records[child, 2:10] = state[:, has].T
            state[:, has] = compress(state[:, has], _as_text(digests[:, child]))
            for other in range(BRANCHES):
                if other != s:
                    near = np.flatnonzero((slot == other) & (count[parent] > s))
                    place = 10 + 8 * (s - (s > other))
                    records[near, place : place + 8] = digests[:, first[parent[near]] + s].T
        hashed = compress(state, _last_block(count))
        digests = np.where(grows[first], hashed, digests[:, first])
        paths[:, level] = records[at]
        at, block, index, height = parent[at], block[first], parent_index[first], height[first]
    return digests, paths, rows_height


def _whole_blocks(frames: Iterator[pd.DataFrame], starts: Callable[[pd.DataFrame], np.ndarray]) -> Iterator[pd.DataFrame]:
    """The same rows, cut only where a block starts."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        begins = np.flatnonzero(starts(frame))
        last = int(begins[-1]) if len(begins) else 0
        rest = frame.iloc[last:]
        if last:
            yield frame.iloc[:last].reset_index(drop=True)
    if rest is not None and len(rest):
        yield rest.reset_index(drop=True)


def _numbered(nodes: DataFrame, order: list[str], job: str) -> DataFrame:
    """Add pos and size to nodes: the place in their tree, and how many it has.

    Nodes are sorted across the cluster, so a tree may span any number of tasks.
    """
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = nodes.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
    # The id holds the number of the task above the row's number in it.
    rows = stored(ranged.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)), job)
    in_tree = Window.partitionBy("tree")
    before = in_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(in_tree).alias("size")
    )
    same = F.col("r.tree").eqNullSafe(F.col("p.tree")) & (F.col("r.part") == F.col("p.part"))
    return rows.alias("r").join(parts.alias("p"), same).select("r.*", (F.col("row") + F.col("shift")).alias("pos"), "size").drop("row", "part")


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The top of every block, as nodes of a smaller tree."""
    kind = nodes.schema["tree"].dataType.simpleString()
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = BRANCHES**levels

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _whole_blocks(frames, lambda f: f["pos"].to_numpy() % width == 0):
            pos, size = frame["pos"].to_numpy(), frame["size"].to_numpy()
            tops, *_ = _build(_words(frame["digest"]), pos, size, levels)
            first = np.flatnonzero(pos % width == 0)
            yield pd.DataFrame({"tree": frame["tree"].iloc[first], "pos": pos[first] // width, "size": -(-size[first] // width), "digest": _bytes(tops)})

    dealt = nodes.select("tree", "pos", "size", "digest").repartition(parts, "tree", F.floor(F.col("pos") / width)).sortWithinPartitions("tree", "pos")
    return dealt.mapInPandas(build, f"tree {kind}, pos long, size long, digest binary")


def _with_paths(nodes: DataFrame, above: Callable[[DataFrame], DataFrame], levels: int, job: str) -> DataFrame:
    """Add path, subroot and root to the nodes of trees.

    above: takes the top of every tree (tree, pos 0, digest) and returns it with
    these three columns.
    """
    tops = stored(_tops(nodes, levels), job)
    several = tops.where("size > 1").limit(1).count()
    tops = _with_paths(tops, above, levels, job) if several else above(tops)
    # The top of each block goes to its task with the path that leads on from there.
    leaves = nodes.select(
        F.col("tree").alias("_tree"), F.floor(F.col("pos") / BRANCHES**levels).alias("_block"), F.col("pos").alias("_pos"),
        *nodes.columns, *(F.lit(None).cast(t).alias(c) for c, t in (("path", "binary"), ("subroot", "binary"), ("root", "binary"))),
    )
    heads = tops.select(
        F.col("tree").alias("_tree"), F.col("pos").alias("_block"), F.lit(-1).cast("long").alias("_pos"),
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in nodes.schema), "path", "subroot", "root",
    )
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = leaves.unionByName(heads).repartition(parts, "_tree", "_block").sortWithinPartitions("_tree", "_block", "_pos")
    out = leaves.drop("_tree", "_block", "_pos").schema
    names = out.names

    def follow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _whole_blocks(frames, lambda f: f["_pos"].to_numpy() < 0):
            is_head = frame["_pos"].to_numpy() < 0
            heads, rows = frame[is_head], frame[~is_head]
            _, paths, height = _build(_words(rows["digest"]), rows["pos"].to_numpy().astype(np.int64), rows["size"].to_numpy().astype(np.int64), levels)
            own = np.cumsum(is_head)[~is_head] - 1
            further = heads["path"].tolist()
            joined = [p[:n].tobytes() + further[b] for p, n, b in zip(paths, height, own)]
            more = {c: heads[c].to_numpy()[own] for c in ("subroot", "root")}
            yield rows.assign(path=joined, **more)[names]

    return dealt.mapInPandas(follow, out)


def build_manifest(records: DataFrame, order: list[str], block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add the path to the root to every record of a dataset.

    records: tree (the group it belongs to; null is one, and comes first), digest
    (32 bytes, see ``record_digest``), the columns that give the order within a
    group, and any others but pos, size, row, part, path, subroot and root.
    Returns them with pos (place in the group), size (records of the group),
    subroot (the group's top), root (the dataset's) and path (for ``folded``).
    A group of one record has that record as its top.  Records that are equal in
    ``order`` are put in order of their digests.  No rows give no rows.
    """
    job = "merkle_manifest"

    def datasets(tops: DataFrame) -> DataFrame:
        return tops.select("tree", "pos", F.lit(b"").alias("path"), F.lit(None).cast("binary").alias("subroot"), F.col("digest").alias("root"))

    def groups(tops: DataFrame) -> DataFrame:
        named = tops.select(F.lit(0).alias("tree"), F.col("tree").alias("group"), "digest")
        placed = _with_paths(_numbered(named, ["group"], job), datasets, block_levels, job)
        return placed.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("pos"), "path", F.col("digest").alias("subroot"), "root")

    return _with_paths(_numbered(records, [*order, "digest"], job), groups, block_levels, job).drop("tree")


def _levels(paths: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The levels of all paths under each other, and where each path starts."""
    words = np.frombuffer(b"".join(paths), "<u4").reshape(-1, LEVEL_WORDS)
    sizes = np.fromiter(map(len, paths), np.int64, len(paths)) // (4 * LEVEL_WORDS)
    return words, np.concatenate([[0], np.cumsum(sizes)])


def fold(digests: np.ndarray, levels: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The root that each digest (8, n) leads to in its record's place."""
    digests, sizes = digests.copy(), np.diff(starts)
    for level in range(int(sizes.max(initial=0))):
        rows = np.flatnonzero(sizes > level)
        own = levels[starts[rows] + level]
        slot, count = own[:, 0].astype(np.int64), own[:, 1].astype(np.int64)
        state = compress(own[:, 2:10].T, _as_text(digests[:, rows]))
        for right in range(BRANCHES - 1):
            more = np.flatnonzero((right >= slot) & (right < count - 1))
            other = own[more, 10 + 8 * right : 18 + 8 * right].T
            state[:, more] = compress(state[:, more], _as_text(other))
        digests[:, rows] = compress(state, _last_block(count))
    return digests


@F.pandas_udf(BinaryType())
def folded(digest: pd.Series, path: pd.Series) -> pd.Series:
    """The root that a record's digest leads to from the place that the path belongs to."""
    return pd.Series(_bytes(fold(_words(digest), *_levels(path))))


@F.pandas_udf(BinaryType())
def siblings_digest(path: pd.Series) -> pd.Series:
    """SHA-256 of the digests beside a path, as text, from the record up and from left to right."""
    levels, starts = _levels(path)
    others = levels[:, 10:].reshape(-1, 8)
    there = (np.arange(BRANCHES - 1) < levels[:, 1:2].astype(np.int64) - 1).ravel()
    text = others[there].astype(">u4").tobytes().hex().encode()
    ends = np.concatenate([[0], np.cumsum(there)])[starts * (BRANCHES - 1)] * 64
    return pd.Series([hashlib.sha256(text[a:b]).digest() for a, b in zip(ends, ends[1:])])


def record_digest(*columns: str) -> Column:
    """SHA-256 of a record: each value as its length in bytes, a colon and its text, or - if it is null."""
    text = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.unhex(F.sha2(F.concat(*parts), 256))
