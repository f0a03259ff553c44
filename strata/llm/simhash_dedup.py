"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A document's fingerprint has a bit for each bit position of its shingles'
64-bit hashes: 1 where more than half of the hashes have it.  Documents link
when their fingerprints differ in a few bits at most.

The fingerprint is cut into one segment more than the bits that may differ, laid
in a ring.  If two fingerprints are close enough, then from some segment on, the
chain of the first n segments differs in at most n - 1 bits, for every n.  So
the first segment of a chain is equal, and of the second, which may differ in
one bit, one half is equal: these bits are the key under which candidates meet.
Each longer chain then prunes them before the whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.components import connected_components, spanning_links
from strata.llm.shared import lowered, stored

BITS = 64
HASH_SEED = 42
# Fingerprints of one key that are compared in one block.
BLOCK_ROWS = 1000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles; 0 for a text without words."""
    words = lowered(text).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        hashes = np.array([xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment of the ring."""
    n = max_bits + 1
    edges = [BITS * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _keys(print_: Column, max_bits: int) -> Column:
    """The keys of a fingerprint: for each segment, the segment and either half of the next."""
    ring, out = segments(max_bits), []
    cut = lambda first, width: F.shiftrightunsigned(print_, first).bitwiseAND((1 << width) - 1) if width < BITS else print_
    for i, (first, width) in enumerate(ring):
        after, size = ring[(i + 1) % len(ring)]
        for half, (at, n) in enumerate([(after, size // 2), (after + size // 2, size - size // 2)] if max_bits else [(after, 0)]):
            out.append(F.struct(F.lit(i).alias("segment"), F.lit(half).alias("half"), cut(first, width).alias("start"), cut(at, n).alias("next")))
    return F.array(*out)


def _close_pairs(prints: np.ndarray, segment: np.ndarray, side: np.ndarray, ends: np.ndarray, max_bits: int):
    """Pairs of close fingerprints within runs of rows that share a key.

    ends: where each row's run ends.  Rows are compared with the first row
    after them, then with the second, and so on, over all runs at once.  side:
    which of the run's two blocks a row is from, or -1 if there is only one.
    """
    ring = segments(max_bits)
    chains = np.zeros((len(ring), len(ring) + 1), np.uint64)
    for i in range(len(ring)):
        for n in range(1, len(ring) + 1):
            first, width = ring[(i + n - 1) % len(ring)]
            chains[i, n] = chains[i, n - 1] | np.uint64(((1 << width) - 1) << first)
    left, step = np.arange(len(prints)), 0
    while len(left):
        step += 1
        left = left[left + step < ends[left]]
        i = left[(side[left] < 0) | (side[left] != side[left + step])]
        differ = prints[i] ^ prints[i + step]
        for n in range(2, len(ring) + 1):
            keep = np.bitwise_count(differ & chains[segment[i], n]) <= n - 1
            i, differ = i[keep], differ[keep]
        keep = np.bitwise_count(differ) <= max_bits
        yield prints[i[keep]], prints[i[keep] + step]


def near_links(prints: DataFrame, max_bits: int, job: str) -> DataFrame:
    """Links that join all fingerprints differing in ``max_bits`` bits at most.

    prints: distinct values in column print.  Of the links within a block of
    candidates, only as many are returned as hold its groups together.  Keys
    with many fingerprints are split into blocks, and each pair of blocks is
    compared by itself.
    """
    keyed = prints.select("print", F.explode(_keys(F.col("print"), max_bits)).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > BLOCK_ROWS)
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / BLOCK_ROWS).cast("int")
    pairs = (
        keyed.join(large, "key", "left")
        .select("print", "key", blocks.alias("blocks"))
        .withColumn("own", F.pmod(F.xxhash64("print"), "blocks").cast("int"))
        .select("print", "key", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"), "blocks")
        .select(
            "print", F.col("key.segment").alias("segment"),
            F.struct("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).alias("pair"),
            F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).alias("side"),
        )
    )
    # A block meets itself where i = j, and there alone are its own rows compared.
    pairs = pairs.withColumn("run", F.xxhash64("pair")).select("run", "print", "segment", "side")
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = pairs.repartition(parts, "run").sortWithinPartitions("run")

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def compare(rows: pd.DataFrame) -> pd.DataFrame:
            run = rows["run"].to_numpy()
            ends = np.searchsorted(run, run, side="right")
            a, b, held = [], [], 0
            for x, y in _close_pairs(rows["print"].to_numpy().view(np.uint64), rows["segment"].to_numpy(), rows["side"].to_numpy(), ends, max_bits):
                a.append(x.view(np.int64))
                b.append(y.view(np.int64))
                held += len(x)
                if held > 1_000_000:
                    x, y = spanning_links(np.concatenate(a), np.concatenate(b))
                    a, b, held = [x], [y], 0
            x, y = spanning_links(np.concatenate(a), np.concatenate(b)) if a else ([], [])
            return pd.DataFrame({"a": x, "b": y}, dtype="int64")

        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            last = int(np.searchsorted(frame["run"].to_numpy(), frame["run"].iloc[-1])) if len(frame) else 0
            rest = frame.iloc[last:]
            if last:
                yield compare(frame.iloc[:last])
        if rest is not None and len(rest):
            yield compare(rest)

    return ordered.mapInPandas(link, "a long, b long")


def simhash_groups(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4, job: str = "simhash") -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    documents: doc_id (long) and text; other columns are not read.  Returns
    doc_id, text_hash (which tells apart rows that share a doc_id), print (the
    fingerprint as a signed long), component (a fingerprint that names the group) and
    component_id, the smallest doc_id reachable over links.  Null, empty and blank texts have
    fingerprint 0, which links like any other; texts shorter than a shingle are
    one shingle.  Copies of a text meet in its fingerprint and are never paired.
    Repeated rows each give a row.  A null doc_id gives a row, and its group
    takes its name from the others, if there are any.  No rows give no rows.
    """
    marked = stored(documents.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprints(F.col("text"), shingle_words).alias("print")), job)
    prints = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")), job)
    groups = connected_components(near_links(prints.select("print"), max_bits, job), job)
    named = prints.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = named.join(names, "component").select("print", "component", "component_id")
    return marked.join(classes, "print").select("doc_id", "text_hash", "print", "component", "component_id")


def keep_one_of_each(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near copies: each group keeps its smallest doc_id.

    All columns stay as they are.  Rows that repeat a doc_id and its text are copies,
    of which one stays; other texts under that doc_id are documents of their own.
    Rows without a doc_id stay.
    """
    groups = simhash_groups(documents.where("doc_id IS NOT NULL"), shingle_words, max_bits)
    leaders = groups.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select(F.col("first").alias("_own"))
    own = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    known = documents.where("doc_id IS NOT NULL").withColumn("_own", own).join(leaders, "_own", "left_semi").dropDuplicates(["_own"])
    return known.select(documents.columns).unionByName(documents.where("doc_id IS NULL"))
