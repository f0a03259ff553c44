"""Pack documents into training windows of several lengths, without padding.

Every document goes to the shortest tier of context lengths that holds it; what is
longer than the longest tier is cut into whole windows of it, and only its end is
routed.  The tiers are packed from the longest down.  The gap beside a document is
filled from the shorter tiers: by one or two documents of exactly its length if
there are any, else by the longest that fits, and when none fits, by the beginning
of the longest document left, whose rest stays in the game.  So every window is
full, and few documents are cut.

A task packs a bounded pool of documents at a time, and no text leaves the task
that reads it.  The windows are then dealt out to the steps of a training run, the
longest first, so that all steps have nearly the same number of tokens and the same
mix of lengths.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

from strata.llm.sequence_packing import word_encoder
from strata.llm.shared import in_batches

# Context lengths of the windows, each twice the one before.
TIERS = (512, 1024, 2048, 4096)
END_TOKEN = 2
# Tokens that a task holds and packs together.
POOL_TOKENS = 1 << 23
# Tokens of a training step.
STEP_TOKENS = 1 << 19

# A part of a document: its number, the first token and how many.
Part = tuple[int, int, int]


class Pool:
    """Parts of documents by length, the lengths also as the set bits of two numbers."""

    def __init__(self, longest: int):
        self.longest = longest
        self.parts: list[list[tuple[int, int]]] = [[] for _ in range(longest + 1)]
        # Bit n, and in the mirror bit longest - n, is set if there is a part of n tokens.
        self.lengths = self.mirror = 0

    def put(self, document: int, start: int, length: int) -> None:
        if not self.parts[length]:
            self.lengths |= 1 << length
            self.mirror |= 1 << (self.longest - length)
        self.parts[length].append((document, start))

    def take(self, length: int) -> Part:
        document, start = self.parts[length].pop()
        if not self.parts[length]:
            self.lengths ^= 1 << length
            self.mirror ^= 1 << (self.longest - length)
        return document, start, length

    def most(self) -> int:
        """The greatest length there is, or -1."""
        return self.lengths.bit_length() - 1

    def fill(self, gap: int) -> list[Part]:
        """Parts for a gap: exactly its length if that can be had from one or two, else one that leaves less of it."""
        if self.lengths >> gap & 1:
            return [self.take(gap)]
        pairs = self.lengths & (self.mirror >> (self.longest - gap))
        if gap % 2 == 0 and len(self.parts[gap // 2]) == 1:
            pairs &= ~(1 << gap // 2)
        if pairs:
            one = pairs.bit_length() - 1
            return [self.take(one), self.take(gap - one)]
        if fitting := self.lengths & ((1 << gap) - 1):
            return [self.take(fitting.bit_length() - 1)]
        document, start, length = self.take(self.most())
        self.put(document, start + gap, length - gap)
        return [(document, start, gap)]


def _halved(parts: list[Part], length: int) -> Iterator[list[Part]]:
    """Cut parts into windows of falling powers of two that sum to their length."""
    parts = parts[::-1]
    for bit in reversed(range(length.bit_length())):
        gap, window = length & 1 << bit, []
        while gap:
            document, start, n = parts.pop()
            if n > gap:
                parts.append((document, start + gap, n - gap))
                n = gap
            window.append((document, start, n))
            gap -= n
        if window:
            yield window


def plan_windows(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[list[Part]]:
    """Windows that hold every token of documents of these lengths once.

    Each window has the length of a tier; only the last tokens of all may be in
    shorter ones, whose lengths are powers of two.
    """
    longest = tiers[-1]
    pool, windows = Pool(longest), []
    for document, length in enumerate(lengths):
        end = length - length % longest
        windows += [[(document, at, longest)] for at in range(0, end, longest)]
        if length > end:
            pool.put(document, end, length - end)
    for shorter, tier in reversed([*zip((0, *tiers), tiers)]):
        while pool.most() > shorter:
            window, gap = [pool.take(pool.most())], tier
            gap -= window[0][2]
            while gap and pool.lengths:
                more = pool.fill(gap)
                window += more
                gap -= sum(n for *_, n in more)
            windows += _halved(window, tier - gap) if gap else [window]
    return windows


def pack_windows(documents: DataFrame, tokenizer_path: str, tiers: tuple[int, ...] = TIERS, pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """Tokenize whole documents and pack them into full windows.

    documents: doc_id and text; other columns are not read.  tiers: powers of two
    from short to long, each twice the one before.  Each text is followed by an end
    token; null and empty texts are that token alone, and texts of any length are
    packed whole.  Returns a row for each part of a document: doc_id, start (the
    document's tokens before it), length, ids (little-endian unsigned 32-bit
    numbers), doc_tokens, sequence_id, offset (place in the window), window (its
    length) and turn (which window of that length it is in its task).  Repeated
    rows are packed each by itself.  No rows give no rows.
    """
    schema = pa.schema([
        ("doc_id", to_arrow_type(documents.schema["doc_id"].dataType)), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("window", pa.int64()), ("turn", pa.int64()),
    ])
    end = np.array([END_TOKEN], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, turns = word_encoder(tokenizer_path), Counter()
        sequence = TaskContext.get().partitionId() << 33
        tokenized = ((i, encoder.encode(t) + end) for b in batches for i, t in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist()))
        for held in in_batches(tokenized, 4 * pool_tokens, lambda row: len(row[1])):
            rows = []
            for window in plan_windows([len(ids) // 4 for _, ids in held], tiers):
                size, offset = sum(n for *_, n in window), 0
                for document, start, n in window:
                    doc_id, ids = held[document]
                    rows.append((doc_id, start, n, ids[4 * start : 4 * (start + n)], len(ids) // 4, sequence, offset, size, turns[size]))
                    offset += n
                turns[size] += 1
                sequence += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, window long, turn long"
    )


def in_steps(parts: DataFrame, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Deal the windows of ``pack_windows`` out to training steps: adds step, from 0.

    parts: a written table, since it is read three times.  The windows are dealt in
    turn, the longest first, so no step has more than one window more than another,
    nor more tokens than another and one of the longest windows.
    """
    task = F.shiftright("sequence_id", 33)
    counts = parts.groupBy(task.alias("task"), "window").agg((F.max("turn") + 1).alias("n"))
    # One row for each length of window.
    totals = sorted(((r["window"], r["n"]) for r in counts.groupBy("window").agg(F.sum("n").alias("n")).collect()), reverse=True)
    steps = max(1, round(sum(size * n for size, n in totals) / step_tokens))
    before, longer = {}, 0
    for size, n in totals:
        before[size] = longer
        longer += n
    first = F.create_map(*[F.lit(x) for entry in (before or {0: 0}).items() for x in entry])[F.col("window")]
    earlier = Window.partitionBy("window").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    dealt = counts.select("task", "window", (first + F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("before"))
    return (
        parts.withColumn("task", task).join(dealt, ["task", "window"])
        .select(*parts.columns, ((F.col("before") + F.col("turn")) % steps).alias("step"))
    )
