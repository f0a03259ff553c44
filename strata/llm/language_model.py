"""Score texts with an interpolated modified Kneser-Ney n-gram model.

Words get numbers first, the common ones the smallest.  Then runs of ``order`` words
are counted across the cluster, and the shorter runs that end them.  They end up in
sorted tables of packed numbers, one for each length and bucket, in the cluster's
shared folder.  Workers map these files into memory and read only the parts they look
up, so the model may be larger than their memory.

With h the words before w, h' the same without the first, and D the discount for a
count of 1, 2 or more (estimated for each length from its counts of counts):

    p(w | h) = max(c(h w) - D, 0) / c(h) + g(h) p(w | h')
    p(w)     = max(c(w) - D, 0) / sum of c + g / (V + 1)

where c(h) is the sum of c(h w) over w, g is what the discounts took away, and V is
the number of different words; a word that training did not have is one more.  The
longest runs, and those that begin a text, count as often as they occur; for all
others c is the number of different words before them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import in_batches, lowered, mapped_array, save_array, spread, word_hashes
from strata.sources.workspace import run_folder

# Characters of text that a task holds as arrays at once.
BATCH_CHARS = 8_000_000
# Words in the longest runs that the model knows.
ORDER = 3
# Counts that the simple unigram score adds to each word.
BASE_COUNT = 0.1
# Marks around a text.  No word is like them, for a word is free of spaces.
_MARKS = [b"before the text", b"begin of text", b"end of text"]
# Numbers of the first two marks, which are never scored.
_NOTHING, _BEGIN = 0, 1
# Runs for each entry of a table's index.
_INDEXED = 4


def _runs(texts: list[str | None], order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The last ``order`` words up to each word, a column for each place, and the words in each text.

    Each text is ended by a mark that counts as a word.  Words are given as places in
    the last array, which has the hash of each different word, the marks first.
    """
    marks = word_hashes(_MARKS)
    lead, end = np.repeat(marks[:2], [order - 2, 1]), marks[2:]
    own = [word_hashes(lowered(t).split()) for t in texts]
    places, hashes = pd.factorize(np.concatenate([marks, *(x for h in own for x in (lead, h, end))]))
    words, sizes = places[len(marks) :], np.array([len(h) + 1 for h in own])
    at = np.arange(sizes.sum()) + np.repeat(np.arange(1, len(sizes) + 1) * len(lead), sizes)
    return [words[at - back] for back in reversed(range(order))], sizes, spread(hashes)


def _joined(columns: list[np.ndarray]) -> np.ndarray:
    """One number for each row: the same for equal rows only, and in the order of the rows."""
    key = columns[0].astype(np.uint64)
    for column in columns[1:]:
        bits = int(column.max(initial=0)).bit_length()
        if int(key.max(initial=0)).bit_length() + bits > 64:
            key = np.unique(key, return_inverse=True)[1].astype(np.uint64)
        key = key << np.uint64(bits) | column.astype(np.uint64)
    return key


def _sum_by(key: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different key stands, in order of the keys, and the sum of its values."""
    order = np.argsort(key)
    new = _changes(key[order])
    return order[new], np.add.reduceat(values[order].astype(np.int64), new) if len(new) else np.zeros(0, np.int64)


def _changes(values: np.ndarray) -> np.ndarray:
    """Where sorted values begin to be others."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def _context(words: list[np.ndarray], bits: int) -> tuple[np.ndarray, int]:
    """A number for the words before the last, and its size in bits.

    The numbers are spread over all that this size allows.  Different words have
    different numbers if they fit into 64 bits together; if not, it is a 64-bit hash.
    """
    key, size = words[0].astype(np.uint64), bits
    for word in words[1:-1]:
        if size + bits <= 64:
            key, size = key << np.uint64(bits) | word.astype(np.uint64), size + bits
        else:
            key, size = spread(key * np.uint64(0x9E3779B97F4A7C15) + word.astype(np.uint64)), 64
    half, mask = np.uint64((size + 1) // 2), np.uint64((1 << size) - 1)
    for odd in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        key = (key ^ key >> half) * np.uint64(odd) & mask
    return key ^ key >> half, size


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    return [int((counts == n).sum()) for n in (1, 2, 3, 4)]


def _discounts(n: list[int]) -> np.ndarray:
    """Discount for counts of 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    if not all(n):
        return np.array([0, 0.5, 0.75, 1.0])  # too few counts to estimate from
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *(min(k, max(0.0, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3))])


_BLOB = "bucket int, size long, numbers binary, found binary"
_ARROW = pa.schema([("bucket", pa.int32()), ("size", pa.int64()), ("numbers", pa.binary()), ("found", pa.binary())])


def _deal(columns: list[np.ndarray], bucket: np.ndarray, found: bytes = b"") -> Iterator[dict]:
    """Pack columns of numbers, sorted by the first, into a row for each bucket.

    The first column is sent as steps, and equal bytes of all numbers side by side, as
    they compress well.  ``found`` rides along with the first bucket.
    """
    order = np.argsort(bucket.astype(np.min_scalar_type(int(bucket.max(initial=0)))), kind="stable")
    parts = {0: order[:0]} if found else {}
    parts |= {int(bucket[at[0]]): at for at in np.split(order, _changes(bucket[order])[1:]) if len(at)}
    for b, at in parts.items():
        own = np.stack([c[at].astype("<u8") for c in columns])
        own[0, 1:] -= own[0, :-1].copy()
        planes = own.view(np.uint8).reshape(len(columns), len(at), 8).transpose(0, 2, 1)
        yield {"bucket": b, "size": len(at), "numbers": pa.compress(planes.tobytes(), "zstd", asbytes=True), "found": b"" if b else found}


def _gather(rows: pd.DataFrame, columns: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Different rows of one bucket in order, and the sums of their last column."""
    parts = []
    for size, numbers in zip(rows["size"].tolist(), rows["numbers"]):
        planes = np.frombuffer(pa.decompress(numbers, size * columns * 8, "zstd"), np.uint8)
        own = np.ascontiguousarray(planes.reshape(columns, 8, size).transpose(0, 2, 1)).view("<u8")[..., 0]
        own[0] = np.cumsum(own[0], dtype=np.uint64)
        parts.append(own)
    *keys, counts = np.concatenate(parts, axis=1)
    first, counts = _sum_by(_joined(keys), counts)
    return [k[first] for k in keys], counts


def _save_runs(path: str, words: list[np.ndarray], counts: np.ndarray, bits: int, bucket_bits: int) -> None:
    """Write different runs of one bucket with their counts.

    A run is one number: what its bucket and its place in the index leave open of the
    words before the last, then the last word, then its count if it is small.  Beside
    these stand the index, the large counts, and the sums of those words that were
    followed by several others, not each of them once.
    """
    context, size = _context(words, bits)
    left = size - bucket_bits
    context = context & np.uint64((1 << left) - 1)
    first, counts = _sum_by(_joined([context, words[-1]]), counts)
    context, last = context[first], words[-1][first].astype(np.uint64)
    index_bits = min(left, max((len(last) // _INDEXED).bit_length(), left + bits + 2 - 64))
    rest = left - index_bits
    width = -(-(rest + bits + 2) // 8)
    room = 8 * width - rest - bits
    index = np.searchsorted(context >> np.uint64(rest), np.arange((1 << index_bits) + 1, dtype=np.uint64))
    most = (1 << room) - 1
    runs = ((context & np.uint64((1 << rest) - 1)) << np.uint64(bits) | last) << np.uint64(room) | np.minimum(counts, most).astype(np.uint64)
    large = np.flatnonzero(counts >= most)
    new = _changes(context)
    followers = np.diff(new, append=len(last))
    total, ones, twos = (np.add.reduceat(x.astype(np.int64), new) for x in (counts, counts == 1, counts == 2))
    several = (followers > 1) & (total > followers)
    sums = np.stack([new, total, ones, twos])[:, several]
    beside = np.concatenate([[index_bits, len(large), sums.shape[1]], index, large, counts[large], sums.ravel()])
    save_array(beside.astype(np.min_scalar_type(int(beside.max()))), f"{path}.beside.npy")
    # Runs are read as 8 bytes each, so some must follow the last one.
    packed = runs.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    save_array(np.concatenate([packed.ravel(), np.zeros(8, np.uint8)]), f"{path}.runs.npy")


def _number_words(texts: DataFrame, folder: str, bucket_bits: int) -> dict:
    """Count the words, and number those of each bucket by how common they are."""
    shift = np.uint64(64 - bucket_bits)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in in_batches((t or "" for b in batches for t in b.column("text").to_pylist()), BATCH_CHARS, len):
            words, _, hashes = _runs(held, 2)
            tokens = np.bincount(words[-1], minlength=len(hashes))
            order = np.argsort(hashes)
            order = order[tokens[order] > 0]
            for row in _deal([hashes[order], tokens[order]], hashes[order] >> shift):
                yield pa.RecordBatch.from_pylist([row], _ARROW)

    def write(rows: pd.DataFrame) -> pd.DataFrame:
        (hashes,), tokens = _gather(rows, 2)
        ranks = np.empty(len(tokens), np.int64)
        ranks[np.argsort(-tokens, kind="stable")] = np.arange(1, len(tokens) + 1)
        path = f"{folder}/words/{int(rows['bucket'].iloc[0])}"
        save_array(hashes, f"{path}.hashes.npy")
        save_array(np.stack([ranks, tokens]).astype(np.min_scalar_type(int(max(len(tokens), tokens.max())))), f"{path}.counts.npy")
        return pd.DataFrame({"words": [len(tokens)], "tokens": [int(tokens.sum())], "most": [len(tokens)]})

    words = texts.mapInArrow(count_words, _BLOB).groupBy("bucket").applyInPandas(write, "words long, tokens long, most long")
    total = words.agg(*(F.coalesce(f(n), F.lit(0)).alias(n) for f, n in ((F.sum, "words"), (F.sum, "tokens"), (F.max, "most")))).first().asDict()
    # The greatest number of this size stays free, for words that are not known.
    return total | {"folder": folder, "bucket_bits": bucket_bits, "bits": (total.pop("most") + 2 << bucket_bits).bit_length()}


def _known_words(hashes: np.ndarray, model: dict, types: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the words, how often training had them, and after how many different words.

    The first two are marks before a text.  ``types`` is False while the last are not known yet.
    """
    numbers = np.full(len(hashes), (1 << model["bits"]) - 1)
    tokens, before = np.zeros((2, len(hashes)), np.int64)
    order = np.argsort(hashes)
    bucket = (hashes[order] >> np.uint64(64 - model["bucket_bits"])).astype(np.int64)
    for at, b in zip(np.split(order, _changes(bucket)[1:]), bucket[_changes(bucket)].tolist()):
        try:
            known, counts = (mapped_array(f"{model['folder']}/words/{b}.{part}.npy") for part in ("hashes", "counts"))
        except FileNotFoundError:  # a bucket that got no words
            continue
        place = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
        hit = known[place] == hashes[at]
        at, (rank, n) = at[hit], counts[:, place[hit]].astype(np.int64)
        tokens[at] = n
        numbers[at] = rank << model["bucket_bits"] | b
        if types and len(at):
            before[at] = mapped_array(f"{model['folder']}/runs1/{b}.npy")[rank]
    numbers[:2] = _NOTHING, _BEGIN
    return numbers, tokens, before


def train(texts: DataFrame, folder: str, order: int = ORDER) -> dict:
    """Count the texts (column text) and write the model's files; returns its totals."""
    if order < 2:
        raise ValueError("order must be 2 or more")
    bucket_bits = max(1, (int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    texts = texts.select("text")
    model = _number_words(texts, folder, bucket_bits) | {"order": order}
    bits = model["bits"]

    def deal(words: list[np.ndarray], counts: np.ndarray, found: bytes = b"") -> Iterator[dict]:
        """Add up equal runs and send them to the buckets of the words before the last."""
        first, counts = _sum_by(_joined(words), counts)
        words = [w[first] for w in words]
        if len(words) > 1:
            context, size = _context(words, bits)
            bucket = context >> np.uint64(size - bucket_bits)
        else:
            bucket = words[0] & ((1 << bucket_bits) - 1)
        return _deal([*words, counts], bucket, found)

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in in_batches((t or "" for b in batches for t in b.column("text").to_pylist()), BATCH_CHARS, len):
            words, _, hashes = _runs(held, order)
            numbers, _, _ = _known_words(hashes, model, types=False)
            for row in deal([numbers[w] for w in words], np.ones(len(words[0]), np.int64)):
                yield pa.RecordBatch.from_pylist([row], _ARROW)

    def counted(rows: pd.DataFrame, length: int, counts: np.ndarray) -> np.ndarray:
        """Counts of counts for each length, with those that rode along."""
        found = sum((np.frombuffer(f, np.int64) for f in rows["found"] if f), np.zeros((order + 1) * 4, np.int64))
        found[4 * length : 4 * length + 4] += _counts_of_counts(counts)
        return found

    def write_runs(length: int):
        def write(rows: pd.DataFrame) -> pd.DataFrame:
            words, counts = _gather(rows, length + 1)
            # Runs that would begin before their text only bring their shorter ends.
            whole = words[0] != _NOTHING
            if whole.any():
                _save_runs(f"{folder}/runs{length}/{int(rows['bucket'].iloc[0])}", [w[whole] for w in words], counts[whole], bits, bucket_bits)
            found = counted(rows, length, counts[whole])
            return pd.DataFrame(deal(words[1:], np.where(whole, 1, counts), found.tobytes()))

        return write

    names = ["types", *(f"runs{k}_{i}" for k in range(1, order + 1) for i in range(4))]

    def write_words(rows: pd.DataFrame) -> pd.DataFrame:
        (word,), types = _gather(rows, 2)
        if len(word):
            by_rank = np.zeros(int(word.max() >> np.uint64(bucket_bits)) + 1, np.min_scalar_type(int(types.max())))
            by_rank[word >> np.uint64(bucket_bits)] = types
            save_array(by_rank, f"{folder}/runs1/{int(rows['bucket'].iloc[0])}.npy")
        return pd.DataFrame([[int(types.sum()), *counted(rows, 1, types)[4:].tolist()]], columns=names)

    runs = texts.mapInArrow(count_runs, _BLOB)
    for length in range(order, 1, -1):
        runs = runs.groupBy("bucket").applyInPandas(write_runs(length), _BLOB)
    total = runs.groupBy("bucket").applyInPandas(write_words, ", ".join(f"{n} long" for n in names))
    return model | total.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names]).first().asDict()


def _search(runs: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, mask: np.uint64) -> np.ndarray:
    """The first place from low on, and before high, where a run is no less than what is wanted; else high."""
    out = low.copy()
    at = np.flatnonzero(low < high)
    low, high, wanted = low[at], high[at], wanted[at]
    while len(at):
        middle = (low + high) >> 1
        less = runs[middle] & mask < wanted
        low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        out[at] = low
        left = np.flatnonzero(low < high)
        # Long searches end late: until then nothing has to be copied.
        if len(left) < len(at):
            at, low, high, wanted = (x[left] for x in (at, low, high, wanted))
    return out


def _look_up(words: list[np.ndarray], model: dict, discounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each run the discounted share of its last word after the others, and the share that the discounts took away."""
    bits, bucket_bits = model["bits"], model["bucket_bits"]
    context, size = _context(words, bits)
    left = size - bucket_bits
    share, taken = np.zeros(len(context)), np.ones(len(context))
    order = np.argsort(context)
    bucket = context[order] >> np.uint64(left)
    for at in np.split(order, _changes(bucket)[1:]):
        try:
            path = f"{model['folder']}/runs{len(words)}/{int(context[at[0]]) >> left}"
            beside, packed = (np.asarray(mapped_array(f"{path}.{part}.npy")) for part in ("beside", "runs"))
        except FileNotFoundError:  # a bucket that got no runs
            continue
        index_bits, n_large, n_sums = beside[:3].tolist()
        index, large, sums = np.split(beside[3:], [(1 << index_bits) + 1, (1 << index_bits) + 1 + 2 * n_large])
        large, sums = large.reshape(2, n_large), sums.reshape(4, n_sums)
        rest = left - index_bits
        width = -(-(rest + bits + 2) // 8)
        room, mask = 8 * width - rest - bits, np.uint64((1 << 8 * width) - 1)
        runs = np.ndarray(((len(packed) - 8) // width,), "<u8", packed, strides=(width,))

        def counts_at(place: np.ndarray) -> np.ndarray:
            counts = (runs[place] & np.uint64((1 << room) - 1)).astype(np.int64)
            more = np.flatnonzero(counts == (1 << room) - 1)
            counts[more] = large[1, np.searchsorted(large[0], place[more].astype(large.dtype))]
            return counts

        # All that followed the words before the last stands together.
        known = context[at]
        new = _changes(known)
        own = known[new] & np.uint64((1 << left) - 1)
        slot = (own >> np.uint64(rest)).astype(np.int64)
        start = (own & np.uint64((1 << rest) - 1)) << np.uint64(bits + room)
        low, high = index[slot].astype(np.int64), index[slot + 1].astype(np.int64)
        low = _search(runs, low, high, start, mask)
        high = _search(runs, low, high, start | np.uint64((1 << bits + room) - 1), mask)
        # Each follower came once, unless there is but one or the sums have others.
        total = high - low
        lost = discounts[1] * total
        one = np.flatnonzero(total == 1)
        total[one] = counts_at(low[one])
        lost[one] = discounts[np.minimum(total[one], 3)]
        if n_sums:
            place = np.minimum(np.searchsorted(sums[0], low.astype(sums.dtype)), n_sums - 1)
            other = np.flatnonzero((sums[0][place] == low) & (high > low))
            total[other], ones, twos = sums[1:, place[other]].astype(np.int64)
            lost[other] = discounts[1:] @ np.array([ones, twos, (high - low)[other] - ones - twos])
        which = np.repeat(np.arange(len(new)), np.diff(new, append=len(at)))
        taken[at] = np.where(total > 0, lost / np.maximum(total, 1), 1.0)[which]
        wanted = start[which] | words[-1][at].astype(np.uint64) << np.uint64(room)
        place = _search(runs, low[which], high[which], wanted, mask)
        hit = np.flatnonzero(place < high[which])
        hit = hit[(runs[place[hit]] & mask) >> np.uint64(room) == wanted[hit] >> np.uint64(room)]
        n = counts_at(place[hit])
        share[at[hit]] = np.maximum(n - discounts[np.minimum(n, 3)], 0) / total[which[hit]]
    return share, taken


def score_texts(texts: list[str | None], model: dict) -> pd.DataFrame:
    """n_tokens, n_known, base_score and score of each text; scores are log10 probabilities."""
    words, sizes, hashes = _runs(texts, model["order"])
    numbers, tokens, types = _known_words(hashes, model)
    discounts = lambda length: _discounts([model[f"runs{length}_{i}"] for i in range(4)])

    low = discounts(1)
    ones, twos = model["runs1_0"], model["runs1_1"]
    taken = low[1:] @ [ones, twos, model["words"] - ones - twos]
    all_types = max(1, model["types"])
    chance = np.maximum(types - low[np.minimum(types, 3)], 0) / all_types + (taken / all_types if model["types"] else 1.0) / (model["words"] + 1)
    base = np.log10((tokens + BASE_COUNT) / (model["tokens"] + BASE_COUNT * (model["words"] + 1)))
    last, chance = words[-1], chance[words[-1]]
    words = [numbers[w] for w in words]
    for length in range(2, model["order"] + 1):
        share, taken = _look_up(words[-length:], model, discounts(length))
        chance = share + taken * chance
    starts = np.cumsum(sizes) - sizes
    add = lambda x: np.add.reduceat(x, starts)
    return pd.DataFrame({"n_tokens": sizes, "n_known": add((tokens > 0).astype(np.int64)[last]), "base_score": add(base[last]), "score": add(np.log10(chance))})


def score_documents(documents: DataFrame, trains: Column, order: int = ORDER) -> DataFrame:
    """Learn from the documents that ``trains`` holds for, and score all of them.

    documents: doc_id and text; other columns are read only by ``trains``.  order:
    the words in the longest runs that count, 2 or more.
    Returns doc_id, trains, n_tokens (words and the end of the text), n_known
    (those that training had), train_tokens, base_score (under the words' own
    smoothed frequencies) and score (under the model), both log10 probabilities
    of the whole text.  Null and empty texts are their end alone.  Repeated rows
    count as often as they come.  Without training texts every word is unknown.
    No rows give no rows.
    """
    spark = documents.sparkSession
    trains = F.coalesce(trains, F.lit(False))
    model = train(documents.where(trains).select("text"), run_folder(spark, "language_model"), order)

    @F.pandas_udf("struct<n_tokens:long,n_known:long,base_score:double,score:double>")
    def scores(batch: pd.Series) -> pd.DataFrame:
        parts = [score_texts(held, model) for held in in_batches(iter(batch), BATCH_CHARS, lambda t: len(t or ""))]
        return pd.concat(parts, ignore_index=True)

    return (
        documents.select("doc_id", trains.alias("trains"), scores("text").alias("s"))
        .select("doc_id", "trains", "s.n_tokens", "s.n_known", F.lit(model["tokens"]).cast("long").alias("train_tokens"), "s.base_score", "s.score")
    )
