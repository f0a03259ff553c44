"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.sources.tables import table_path
from strata.sources.workspace import run_folder


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a DataFrame to the cluster's shared folder and read it back.

    This cuts the lineage, so that a lost executor costs no more than the tasks
    that were running on it, and lets several later steps read one result.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lowered(text: str | None) -> bytes:
    """UTF-8 bytes of a text with A-Z in lower case and all else unchanged."""
    return text.encode().lower() if text else b""


def word_hashes(words: list[bytes], seed: int = 0) -> np.ndarray:
    """64-bit hash of each word."""
    return np.fromiter(map(xxh64_intdigest, words, repeat(seed)), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` consecutive word hashes.

    The polynomial is built by doubling: a run of 2n words joins two runs of n.
    """
    base = 0x9E3779B97F4A7C15
    total = len(hashes) - width + 1
    if total <= 0:
        return np.zeros(0, np.uint64)
    out, done = np.zeros(total, np.uint64), 0
    runs, length = hashes, 1
    while done < width:
        shift = np.uint64(pow(base, length, 1 << 64))
        if width & length:
            out = out * shift + runs[done : done + total]
            done += length
        if done < width:
            runs = runs[: len(runs) - length] * shift + runs[length:]
            length *= 2
    return out


def spread(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit hashes, so that any of them can deal out buckets."""
    x = hashes ^ (hashes >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(33))


def matrix(vectors: Iterable, width: int = 0) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones, and those below the width, are padded with zeros."""
    vectors = list(vectors)
    sizes = {len(v) for v in vectors}
    width = max(width, *sizes) if sizes else width
    if sizes == {width}:
        return np.array(vectors, np.float64).reshape(len(vectors), width)
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def usable(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False))


def with_group_sum(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add the sum of a column over each group, of which null is one.

    rows: a written table, since it is read twice.  The sums are few; each goes to
    several tasks, over which the rows of its group are spread.
    """
    spread_over = 64
    sums = rows.groupBy(group).agg(F.sum(value).alias(name)).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(spread_over - 1))))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(*rows.columns), F.lit(spread_over)).cast("int"))
    same = F.col("r.salt").eqNullSafe(F.col("s.salt")) & F.col(f"r.{group}").eqNullSafe(F.col(f"s.{group}"))
    return salted.alias("r").join(sums.alias("s"), same).select(*(f"r.{c}" for c in rows.columns), name)


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each hash, from its upper 32 bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def in_batches(texts: Iterator, limit: int, size) -> Iterator[list]:
    """Group items until their summed size reaches the limit."""
    held, total = [], 0
    for item in texts:
        held.append(item)
        total += size(item)
        if total >= limit:
            yield held
            held, total = [], 0
    if held:
        yield held


def save_array(array: np.ndarray, uri: str) -> None:
    """Save an array under its final name only when it is complete."""
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(os.path.dirname(path), recursive=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        np.lib.format.write_array(out, np.ascontiguousarray(array))
    system.move(part, path)


@lru_cache(maxsize=4096)
def mapped_array(uri: str) -> np.ndarray:
    """A saved array, mapped into memory; from a remote store by way of an unnamed local copy."""
    system, path = fs.FileSystem.from_uri(uri)
    if isinstance(system, fs.LocalFileSystem):
        return np.load(path, mmap_mode="r")
    with tempfile.NamedTemporaryFile() as copy:
        with system.open_input_stream(path) as source:
            while block := source.read(1 << 24):
                copy.write(block)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")
