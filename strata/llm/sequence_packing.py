"""Pack tokenized documents into sequences of fixed length.

Documents longer than a sequence are cut into pieces; no other is.  Which
lengths share a sequence depends only on how many pieces there are of each
length, a table as long as a sequence at most.  It is planned from there: for
the longest piece left, an index of the sums of one, two and three lengths tells
which pieces fill the gap exactly, as often as all of them are available.  Where
nothing fits exactly, the longest piece that fits goes in, and the search goes
on with the smaller gap.  The pieces are then numbered by length across the
cluster, and each looks up its place by its number.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer, pre_tokenizers

from strata.llm.shared import stored

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
# Parts in which pieces of one length are numbered, so that no length meets in one task.
PARTS = 256
# Parts of an order of documents that are packed by themselves.
STRETCHES = 16
# Words whose ids a Python worker remembers.
CACHED_WORDS = 1_200_000


class WordEncoder(dict):
    """Token ids of texts under a lower-casing word-level BPE tokenizer file.

    Such a tokenizer treats every run of non-blank characters by itself, so the
    ids of each run are looked up, and computed only when it is new.  Its splits
    are made here for Latin text; other scripts go through the whole tokenizer.
    """

    SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    LATIN = re.compile(r"[\x21-\x7e\xa1-ɏ]*")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        # Their strings stand for their ids wherever a text has them.
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.model = self.tokenizer.model
        self.words: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        if (ids := self.words.get(word)) is None:
            symbols = word if word.isascii() else self.as_bytes.pre_tokenize_str(word)[0][0]
            ids = self.words[word] = array("I", [t.id for t in self.model.tokenize(symbols)]).tobytes()
        return ids

    def __missing__(self, run: bytes) -> bytes:
        text = run.decode()
        if self.LATIN.fullmatch(text) and not any(s in text for s in self.special):
            text = unicodedata.normalize("NFC", text).lower()
            if text.isalpha():
                ids = self._word(text)
            elif text[:-1].isalpha():
                ids = self._word(text[:-1]) + self._word(text[-1])
            else:
                ids = b"".join(map(self._word, self.SPLIT.findall(text)))
        else:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self[run] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if len(self) + len(self.words) > CACHED_WORDS:
            self.clear()
            self.words.clear()
        return b"".join(map(self.__getitem__, text.encode().split())) if text else b""


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, of which a Python worker has one."""
    return WordEncoder(path)


def token_pieces(documents: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS, keep: list[str] = []) -> DataFrame:
    """One row for each piece of each document: doc_id, piece, start, length, ids_crc32 and the columns to keep."""
    width = 4 * sequence_tokens
    end = np.array([END_TOKEN], "<u4").tobytes()

    @F.pandas_udf("array<struct<length:int,crc:long>>")
    def pieces(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = word_encoder(tokenizer_path)
        for batch in texts:
            rows = []
            for text in batch:
                ids = encoder.encode(text) + end
                cuts = [ids[at : at + width] for at in range(0, len(ids), width)]
                rows.append([{"length": len(c) // 4, "crc": zlib.crc32(c)} for c in cuts])
            yield pd.Series(rows)

    return documents.select("doc_id", *keep, F.posexplode(pieces("text")).alias("piece", "p")).select(
        "doc_id", "piece", (F.col("piece").cast("long") * sequence_tokens).alias("start"),
        F.col("p.length").cast("long").alias("length"), F.col("p.crc").alias("ids_crc32"), *keep,
    )


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Which lengths share a sequence: (number of such sequences, lengths, longest first).

    counts: pieces of each length from 1 to size.  Every pattern uses up some
    length, or leaves fewer of it than one sequence takes.
    """
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: list[tuple[int, list[int]]] = []
    pair_sums, indexed = np.zeros(size + 1, bool), b""

    def pair(gap: int, free: np.ndarray) -> list[int] | None:
        """Two lengths that sum to the gap, the longest first."""
        low = np.flatnonzero(free[1 : gap // 2 + 1] & free[gap - 1 : gap - gap // 2 - 1 : -1])
        for b in low + 1:
            if 2 * b != gap or left[b] > 1:
                return [gap - int(b), int(b)]
        return None

    def exact(gap: int, free: np.ndarray) -> list[int] | None:
        nonlocal pair_sums, indexed
        if free[gap]:
            return [gap]
        if found := pair(gap, free):
            return found
        if (now := np.packbits(free).tobytes()) != indexed:
            spectrum = np.fft.rfft(free.astype(float), 2 * size + 2)
            pair_sums, indexed = np.fft.irfft(spectrum * spectrum)[: size + 1] > 0.5, now
        for a in (np.flatnonzero(free[1:gap] & pair_sums[gap - 1 : 0 : -1]) + 1)[::-1]:
            if (rest := pair(gap - int(a), free)) and all(left[x] >= n for x, n in Counter([int(a), *rest]).items()):
                return [int(a), *rest]
        return None

    longest = size
    while longest:
        if not left[longest]:
            longest -= 1
            continue
        pattern, gap = [longest], size - longest
        left[longest] -= 1
        while gap:
            free = left > 0
            if found := exact(gap, free):
                pattern += found
                for x in found:
                    left[x] -= 1
                break
            fits = np.flatnonzero(free[: gap + 1])
            if not len(fits):
                break
            pattern.append(int(fits[-1]))
            left[fits[-1]] -= 1
            gap -= int(fits[-1])
        uses = Counter(pattern)
        again = min(int(left[x]) // n for x, n in uses.items())
        for x, n in uses.items():
            left[x] -= again * n
        plan.append((again + 1, pattern))
    return plan


def pack_sequences(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, stretch: str | None = None) -> DataFrame:
    """Add sequence_id and offset to pieces of 1 to ``sequence_tokens`` tokens.

    pieces: doc_id, piece and length, with any other columns but these two.  The
    pieces of a sequence follow each other without gaps from offset 0.  stretch names
    a column of a few whole numbers from 0: pieces share a sequence only within a
    stretch, and the sequences are numbered by stretch.
    """
    spark = pieces.sparkSession
    rows = pieces.select(
        F.struct("*").alias("row"), F.col("length").cast("int").alias("length"), (F.col(stretch).cast("int") if stretch else F.lit(0)).alias("stretch"),
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)).cast("int").alias("part"),
    )
    counts = rows.groupBy("stretch", "length", "part").count()
    in_length = Window.partitionBy("stretch", "length").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    before = counts.withColumn("before", F.sum("count").over(in_length) - F.col("count")).drop("count")
    # At most one row for each stretch and each length up to that of a sequence.
    totals: dict[int, dict[int, int]] = {}
    for r in counts.groupBy("stretch", "length").agg(F.sum("count").alias("n")).collect():
        totals.setdefault(r["stretch"], {})[r["length"]] = r["n"]

    entries, sequence = [], 0
    for own, lengths_left in sorted(totals.items()):
        taken: dict[int, int] = {}
        for repeats, lengths in plan_sequences(lengths_left, sequence_tokens):
            offset = 0
            for length, each in Counter(lengths).items():
                first = taken.get(length, 0)
                entries.append((own * (sequence_tokens + 1) + length, first, each, sequence, offset))
                taken[length] = first + each * repeats
                offset += each * length
            sequence += repeats
    table = np.array(sorted(entries), np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(stretch: pd.Series, length: pd.Series, number: pd.Series) -> pd.DataFrame:
        table = shared.value
        n, size, at = number.to_numpy(), length.to_numpy().astype(np.int64), np.zeros(len(number), np.int64)
        kind = stretch.to_numpy().astype(np.int64) * (sequence_tokens + 1) + size
        for own in np.unique(kind):
            rows = kind == own
            first, end = np.searchsorted(table[:, 0], [own, own + 1])
            at[rows] = first + np.searchsorted(table[first:end, 1], n[rows], side="right") - 1
        _, first, each, sequence, offset = table[at].T
        return pd.DataFrame({"sequence_id": sequence + (n - first) // each, "offset": offset + (n - first) % each * size})

    number = F.row_number().over(Window.partitionBy("stretch", "length", "part").orderBy("row.doc_id", "row.piece")) - 1
    return (
        rows.withColumn("number", number.cast("long")).join(before, ["stretch", "length", "part"])
        .withColumn("place", place("stretch", "length", F.col("number") + F.col("before")))
        .select("row.*", "place.sequence_id", "place.offset")
    )


def packed_documents(documents: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize whole documents and pack them into sequences.

    documents: doc_id and text; other columns are not read.  Each text is
    followed by an end token; null texts count as empty and are that token
    alone.  Returns a row for each piece: doc_id, piece (from 0), start (tokens
    of the document before it), length, ids_crc32 (of its ids as little-endian
    unsigned 32-bit numbers), sequence_id and offset.  Repeated rows are packed
    each by itself.  No rows give no rows.
    """
    return pack_sequences(stored(token_pieces(documents, tokenizer_path, sequence_tokens), "packing"), sequence_tokens)


def packed_in_order(documents: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS, stretches: int = STRETCHES) -> DataFrame:
    """As ``packed_documents``, with the sequences in the order of the documents' files.

    documents: a table as read from its files, whose order is that of the files'
    names and of the rows in them.  It is cut into stretches of equal numbers of
    documents, and each is packed by itself, so an order that was written before, such
    as a mix of sources, goes on to the sequences.
    """
    place = {"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")}
    pieces = stored(token_pieces(documents.withColumns(place), tokenizer_path, sequence_tokens, list(place)), "packing")
    # One row for each file.
    files = pieces.where("piece = 0").groupBy("_file").agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"), F.sum("_rows").over(Window.partitionBy()).alias("_all"))
    stretch = F.floor((F.col("_before") + F.col("_row")) * stretches / F.col("_all"))
    dealt = pieces.join(files, "_file").withColumn("_stretch", F.least(stretch, F.lit(stretches - 1)).cast("int")).drop("_file", "_row", "_before", "_all")
    return pack_sequences(dealt, sequence_tokens, "_stretch").drop("_stretch")
