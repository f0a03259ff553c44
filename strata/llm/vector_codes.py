"""Compress vectors into short codes by product quantization.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in a codebook for its place.  The codebooks are learnt in rounds of
k-means over whole numbers, so that results do not depend on the order of sums.

Most parts keep their entry from round to round, and need not be compared with the
whole codebook again.  Each part keeps a lower bound of its distance to all other
entries, stamped with the round in which it was measured.  The codebooks of all
rounds are kept, so the bound is later lowered by how far an entry has come since
that round, which is at most the sum of its single steps and often much less.  Only
parts whose own entry is not clearly within the bound are compared anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType

from strata.llm.shared import matrix, stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Units into which each component is divided.
SCALE = 256
# Beyond this, doubles no longer hold every whole number; errors stop here.
MOST = 1 << 53


def _in_parts(vectors: list, parts: int, width: int) -> np.ndarray:
    """Whole-numbered vectors as (vector, part, position)."""
    return np.floor(SCALE * matrix(vectors, parts * width)).reshape(-1, parts, width)


class Bounds:
    """Nearest entry of every part, with bounds that spare comparisons in later rounds.

    own: the entry; low: how far every other entry was at least in the round stamp.
    """

    def __init__(self, own: np.ndarray, low: np.ndarray, stamp: np.ndarray):
        self.own, self.low, self.stamp = own, low, stamp

    @classmethod
    def unknown(cls, rows: int, parts: int) -> Bounds:
        return cls(np.zeros((rows, parts), np.uint8), np.full((rows, parts), -np.inf), np.zeros((rows, parts), np.uint8))

    def update(self, vectors: np.ndarray, history: list[np.ndarray]) -> tuple[np.ndarray, int]:
        """Assign parts to the last codebooks; returns their squared distances, and how many parts were compared anew."""
        now, compared = history[-1], 0
        distances = np.zeros(self.own.shape)
        for part in range(vectors.shape[1]):
            x, book, own = vectors[:, part], now[part], self.own[:, part]
            squares = ((x - book[own]) ** 2).sum(axis=1)
            # How far any entry but the own one has come since each round.
            come = np.array([np.sqrt(((book - old[part]) ** 2).sum(axis=1)) for old in history])
            others = np.where(np.eye(len(book), dtype=bool), -np.inf, come[:, None]).max(axis=2, initial=0)
            least = self.low[:, part] - others[self.stamp[:, part], own]
            anew = np.flatnonzero(~(np.sqrt(squares) * (1 + 1e-9) + 1e-6 < least))
            if len(anew):
                y = x[anew]
                every = np.maximum((y**2).sum(axis=1)[:, None] + (book**2).sum(axis=1) - 2 * (y @ book.T), 0)
                best, row = every.argmin(axis=1), np.arange(len(anew))
                squares[anew] = every[row, best]
                every[row, best] = np.inf
                self.own[anew, part], self.low[anew, part] = best, np.sqrt(every.min(axis=1))
                self.stamp[anew, part] = len(history) - 1
                compared += len(anew)
            distances[:, part] = squares
        return distances, compared


def _binary(array: np.ndarray) -> pa.Array:
    """Each row of an array as its bytes."""
    data = np.ascontiguousarray(array)
    size = data.itemsize * data.shape[1]
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), len(data), [None, pa.py_buffer(data.tobytes())]).cast(pa.binary())


def _state(batch: pa.RecordBatch, parts: int) -> Bounds:
    read = lambda name, kind: np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(-1, parts).copy()
    return Bounds(read("code", np.uint8), read("low", np.float64), read("stamp", np.uint8))


def _assigned(rows: DataFrame, history: list[np.ndarray], last: bool) -> DataFrame:
    """Rows with the state of their parts, and for each task a row that has only sums for the next codebooks."""
    parts, entries, width = history[0].shape
    kept = [c for c in rows.columns if c not in ("code", "low", "stamp", "error") and not (last and c == "vector")]
    out = rows.select(kept).schema.add("code", BinaryType())
    out = out.add("error", LongType()) if last else out.add("low", BinaryType()).add("stamp", BinaryType()).add("sums", ArrayType(DoubleType()))
    schema = to_arrow_schema(out)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1))
        for batch in batches:
            if not len(batch):
                continue
            vectors = _in_parts(batch.column("vector").to_pylist(), parts, width)
            bounds = _state(batch, parts) if "code" in batch.schema.names else Bounds.unknown(len(batch), parts)
            distances, _ = bounds.update(vectors, history)
            columns = [*map(batch.column, kept), _binary(bounds.own)]
            if last:
                columns.append(pa.array(np.minimum(distances.sum(axis=1), MOST).astype(np.int64)))
            else:
                for part in range(parts):
                    np.add.at(sums[part], bounds.own[:, part], np.pad(vectors[:, part], ((0, 0), (0, 1)), constant_values=1))
                columns += [_binary(bounds.low), _binary(bounds.stamp), pa.nulls(len(batch), schema.field("sums").type)]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)
        if not last:
            yield pa.RecordBatch.from_arrays([*(pa.nulls(1, f.type) for f in list(schema)[:-1]), pa.array([sums.ravel()], schema.field("sums").type)], schema=schema)

    return rows.mapInArrow(assign, out)


def encode_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks from all vectors, and encode all.

    vectors: id, vector (finite components, see ``usable``) and any other columns
    but code, low, stamp, sums and error.  Components count in steps of 1/256,
    rounded down.  The codebooks start as the parts of the vectors with the smallest
    ids.  In each round every part goes to the nearest entry, ties to the first, and
    an entry becomes the mean of its parts, rounded down; entries without parts stay.

    Returns the rows, without their vectors, with code (a byte for the entry of each
    part) and error (the squared distances of the parts, summed, up to 2^53), and the
    codebooks as (part, entry, position).  Vectors shorter than the longest, or than
    equal parts need, count as padded with zeros.  Repeated rows count each by
    itself.  No rows give no rows and no entries.
    """
    if entries > 256:
        raise ValueError("a code has a byte for each part")
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    first = vectors.orderBy("id", "vector").limit(entries).select("vector").collect()
    history = [np.ascontiguousarray(_in_parts([r[0] for r in first], parts, width).transpose(1, 0, 2))]
    rows = vectors
    if first:
        for _ in range(rounds):
            found = stored(_assigned(rows, history, last=False), "vector_codes")
            # As many rows as the codebooks have numbers.
            totals = found.where("sums IS NOT NULL").select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value")).collect()
            sums, book = np.zeros(history[0].size // width * (width + 1)), history[-1].copy()
            for r in totals:
                sums[r["at"]] = r["value"]
            for part, own in enumerate(sums.reshape(parts, -1, width + 1)):
                for entry, (*total, count) in enumerate(own):
                    if count:
                        book[part, entry] = [int(x) // int(count) for x in total]
            history.append(book)
            rows = found.where("sums IS NULL").drop("sums")
        return _assigned(rows, history, last=True), history[-1]
    return vectors.drop("vector").withColumns({"code": F.lit(None).cast("binary"), "error": F.lit(None).cast("long")}), history[-1]
