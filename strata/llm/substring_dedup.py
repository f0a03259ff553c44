"""Remove passages that documents repeat word for word.

Every run of a fixed number of words gets a Rabin-Karp hash, rolled over the
hashes of its words.  A first pass counts 48 bits of these hashes across the
cluster and writes those that come more than once as sorted arrays.  A second pass
maps these into memory and sends on only the windows they hold, with their full
hash and another one over differently hashed words: windows are equal if all 128
bits are.  All places but a window's first are marked, and the marked windows of a
document merge into the longest intervals to remove.

A task first settles repeats among its own documents, so a passage that is in a
third of them leaves a task once.  Hashes travel in packed arrays, since there
are as many of them as words.  The number of buckets that they are dealt out to
grows with the texts, so that a task's share does not.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import bucket_of, in_batches, mapped_array, save_array, spread, window_hashes, word_hashes
from strata.sources.workspace import run_folder

WINDOW_WORDS = 20
# Characters of text that a task hashes at once.
BATCH_CHARS = 10_000_000
# Characters of all texts for each bucket of hashes.
BUCKET_CHARS = 100_000_000
# Bits that the first pass leaves out of a hash.
UNCOUNTED = np.uint64(16)


def _pack_sorted(keys: np.ndarray) -> bytes:
    """Sorted numbers as their differences, first all low bytes, then the next ones."""
    return np.diff(keys, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view("<u8")[:, 0], dtype=np.uint64)


def _twice(keys: np.ndarray) -> np.ndarray:
    """The different ones among sorted keys that come more than once."""
    return np.unique(keys[1:][keys[1:] == keys[:-1]])


def _pack(hashes: np.ndarray, checks: np.ndarray, owner: np.ndarray, start: np.ndarray, ids: np.ndarray) -> dict:
    """Windows in order of owner (an index into ids) and start."""
    owners, counts = np.unique(owner, return_counts=True)
    return {
        "hashes": hashes.astype("<u8").tobytes(), "checks": checks.astype("<u8").tobytes(), "starts": start.astype("<u4").tobytes(),
        "ids": ids[owners].astype("<i8").tobytes(), "counts": counts.astype("<u4").tobytes(),
    }


def _joined(rows: list[dict], field: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(r[field] for r in rows), kind)


def _equal_windows(hashes: np.ndarray, checks: np.ndarray) -> np.ndarray:
    """A number for each window, the same where both hashes are."""
    order = np.lexsort((checks, hashes))
    new = (np.diff(hashes[order], prepend=np.uint64(0)) != 0) | (np.diff(checks[order], prepend=np.uint64(0)) != 0)
    out = np.zeros(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def _not_first(hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which windows also start earlier: at a smaller id, or earlier in the same document."""
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    shared = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])] if len(order) else order
    out = np.zeros(len(hashes), bool)
    if len(shared):
        shared = shared[np.lexsort((starts[shared], ids[shared], hashes[shared]))]
        new = np.concatenate([[True], np.diff(hashes[shared]) != 0])
        first = shared[np.flatnonzero(new)[np.cumsum(new) - 1]]
        out[shared] = (ids[shared] != ids[first]) | (starts[shared] != starts[first])
    return out


def repeated_windows(documents: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Starts of the windows of each document that also start earlier.

    Returns doc_id and starts, arrays of little-endian unsigned 32-bit word
    numbers.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    chars = texts.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), chars // BUCKET_CHARS)
    folder = run_folder(spark, "repeated_windows")
    fields = ("hashes", "checks", "starts", "ids", "counts")
    blob = ", ".join(["bucket int", *(f"{c} binary" for c in fields), "settled boolean"])
    arrow = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in fields), ("settled", pa.bool_())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Some documents in order of their ids, how many windows each has, and the hashes of these."""
        rows = ((i, t) for b in batches for i, t in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist()))
        for held in in_batches(rows, BATCH_CHARS, lambda r: len(r[1])):
            held.sort(key=lambda r: r[0])
            windows = [window_hashes(word_hashes(t.encode().split()), window_words) for _, t in held]
            yield held, np.array([len(w) for w in windows]), spread(np.concatenate(windows))

    def by_bucket(hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Where the hashes of each bucket are, in their order."""
        bucket = bucket_of(hashes, buckets)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1).astype(np.uint64))
        for b in np.flatnonzero(np.diff(edges)):
            yield int(b), order[edges[b] : edges[b + 1]]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, hashes in hashed(batches):
            for b, at in by_bucket(hashes):
                keys = np.sort(hashes[at] >> UNCOUNTED)
                # Once is enough to know a key, and twice to know that it repeats.
                keys = np.sort(np.concatenate([np.unique(keys), _twice(keys)]))
                yield pa.RecordBatch.from_pydict({"bucket": pa.array([b], pa.int32()), "keys": [_pack_sorted(keys)]})

    def save(rows: pd.DataFrame) -> pd.DataFrame:
        keys = _twice(np.sort(np.concatenate([_unpack_sorted(k) for k in rows["keys"]])))
        save_array(keys, f"{folder}/{rows['bucket'].iloc[0]}.npy")
        return pd.DataFrame({"repeated": [len(keys)]})

    def in_saved(hashes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(hashes), bool)
        for b, at in by_bucket(hashes):
            known, keys = mapped_array(f"{folder}/{b}.npy"), hashes[at] >> UNCOUNTED
            if len(known):
                out[at] = known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys
        return out

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, sizes, hashes in hashed(batches):
            ids = np.array([i for i, _ in held], np.int64)
            at = np.flatnonzero(in_saved(hashes))
            begins = np.cumsum(sizes) - sizes
            owner = np.repeat(np.arange(len(ids)), sizes)[at]
            start, hashes = at - begins[owner], hashes[at]
            checks = np.zeros(len(at), np.uint64)
            owners, first = np.unique(owner, return_index=True)
            for o, mine in zip(owners, np.split(np.arange(len(at)), first[1:])):
                checks[mine] = window_hashes(word_hashes(held[o][1].encode().split(), seed=1), window_words)[start[mine]]
            again = _not_first(_equal_windows(hashes, checks), ids[owner], start)
            for settled in (False, True):
                own = np.flatnonzero(again == settled)
                for b, place in by_bucket(hashes[own]):
                    w = own[place]
                    sent = w[:0] if settled else w
                    row = _pack(hashes[sent], checks[sent], owner[w], start[w], ids) | {"bucket": b, "settled": settled}
                    yield pa.RecordBatch.from_pylist([row], arrow)

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        ids, starts = [], []
        for settled in (False, True):
            part = rows[rows["settled"] == settled].to_dict("records")
            own = np.repeat(_joined(part, "ids", "<i8"), _joined(part, "counts", "<u4"))
            at = _joined(part, "starts", "<u4").astype(np.int64)
            again = np.ones(len(own), bool) if settled else _not_first(_equal_windows(_joined(part, "hashes", "<u8"), _joined(part, "checks", "<u8")), own, at)
            ids.append(own[again])
            starts.append(at[again])
        ids, starts = np.concatenate(ids), np.concatenate(starts).astype("<u4")
        # One packed row for each part of the documents, however many of them repeat something.
        part = bucket_of(spread(ids.view(np.uint64)), buckets)
        order = np.argsort(part, kind="stable")
        parts, first = np.unique(part[order], return_index=True)
        cut = lambda x: [v.tobytes() for v in np.split(x[order], first[1:])] if len(parts) else []
        return pd.DataFrame({"part": parts.astype(np.int32), "ids": cut(ids), "starts": cut(starts)})

    def by_document(rows: pd.DataFrame) -> pd.DataFrame:
        ids = np.frombuffer(b"".join(rows["ids"]), "<i8")
        starts = np.frombuffer(b"".join(rows["starts"]), "<u4")
        order = np.argsort(ids, kind="stable")
        owners, first = np.unique(ids[order], return_index=True)
        return pd.DataFrame({"doc_id": owners, "starts": [s.tobytes() for s in np.split(starts[order], first[1:])]})

    texts.mapInArrow(count, "bucket int, keys binary").groupBy("bucket").applyInPandas(save, "repeated long").agg(F.sum("repeated")).first()
    found = texts.mapInArrow(send, blob).groupBy("bucket").applyInPandas(find, "part int, ids binary, starts binary")
    return found.groupBy("part").applyInPandas(by_document, "doc_id long, starts binary")


def remove_repeats(documents: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Leave out every word that a window covers which also starts earlier.

    documents: doc_id and text; other columns are not read.  Earlier is at a
    smaller doc_id, or earlier in the same document; windows are judged on the
    texts as they come, so one occurrence of each passage stays.  Words are runs
    of anything but ASCII white space.  Returns doc_id, n_words, removed
    (intervals of words: start and end) and kept, the remaining words joined by
    single spaces.  Null and empty texts, and texts shorter than a window, lose
    nothing, and neither do rows without a doc_id.  Rows that repeat a doc_id are
    taken for copies and treated alike.  No rows give no rows.
    """
    @F.pandas_udf("struct<n_words:long,removed:array<struct<start:long,end:long>>,kept:string>")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        out = []
        for text, repeated in zip(texts, starts):
            words = text.encode().split() if text else []
            at = np.frombuffer(repeated or b"", "<u4").astype(np.int64)
            change = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + window_words, minlength=len(words) + 1)
            covered = np.cumsum(change[: len(words) + 1]) > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], covered])))
            spans = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
            kept, done = [], 0
            for a, b in spans:
                kept += words[done:a]
                done = b
            out.append((len(words), [{"start": a, "end": b} for a, b in spans], b" ".join(kept + words[done:]).decode()))
        return pd.DataFrame(out, columns=["n_words", "removed", "kept"])

    joined = documents.select("doc_id", "text").join(repeated_windows(documents, window_words), "doc_id", "left")
    return joined.select("doc_id", cut("text", "starts").alias("c")).select("doc_id", "c.*")
