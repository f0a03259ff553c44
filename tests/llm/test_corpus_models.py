import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from strata.llm import language_model, queries, sequence_packing, source_mixing
from tests.llm.conftest import documents


def _kneser_ney(training, order):
    """Probability of a word after others, straight from the definition."""
    padded = [(None, *t, "\n") for t in training]
    raw = [Counter(t[i : i + k] for t in padded for i in range(len(t) - k + 1)) for k in range(order + 1)]
    counts = [None, *(Counter(r[1:] for r in raw[k + 1]) for k in range(1, order)), raw[order]]
    for k in range(2, order):
        counts[k].update({r: n for r, n in raw[k].items() if r[0] is None})

    def discounts(counts):
        n = [sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]
        if not all(n):
            return [0, 0.5, 0.75, 1.0]
        y = n[0] / (n[0] + 2 * n[1])
        return [0, *(min(k, max(0.0, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3))]

    lost, after = [None, *map(discounts, counts[1:])], defaultdict(list)
    for of in counts[1:]:
        for r, n in of.items():
            after[r[:-1]].append(n)

    def probability(w, before):
        before = before[max(0, len(before) - order + 1) :]
        found, low = after[before], lost[len(before) + 1]
        rest = probability(w, before[1:]) if before else 1 / (len(counts[1]) + 1)
        if not found:
            return rest
        n = counts[len(before) + 1][*before, w]
        return max(n - low[min(n, 3)], 0) / sum(found) + sum(low[min(n, 3)] for n in found) / sum(found) * rest

    for before in ((None,), (None, "ba"), training[0][:3]):
        assert abs(sum(probability(w, tuple(before)) for (w,) in [*counts[1], ("unknown",)]) - 1) < 1e-9
    return probability


def test_runs_are_found_within_their_range():
    rng = np.random.default_rng(5)
    runs = np.sort(rng.integers(0, 300, 1000).astype(np.uint64))
    low, high = np.sort(rng.integers(0, 1001, (2, 5000)), axis=0)
    high[:50] = low[:50]
    wanted = rng.integers(0, 310, 5000).astype(np.uint64)
    want = [a + np.searchsorted(runs[a:b], w) for a, b, w in zip(low, high, wanted)]
    # The bits outside the mask belong to the next run and do not count.
    found = language_model._search(runs | np.uint64(1 << 40), low, high, wanted, np.uint64((1 << 40) - 1))
    assert found.tolist() == want
    none = np.zeros(0, np.int64)
    assert len(language_model._search(runs, none, none, wanted[:0], np.uint64(1023))) == 0


def test_language_model_takes_few_bytes_for_each_word(spark, tmp_path):
    rng = random.Random(5)
    texts = [(" ".join(f"w{rng.randrange(3000)}" for _ in range(2000)),) for _ in range(100)]
    model = language_model.train(spark.createDataFrame(texts, "text string"), f"file://{tmp_path}")
    assert model["tokens"] == 200_100 and model["runs3_0"] > 100_000
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.npy")) < 20 * model["tokens"]


@pytest.mark.parametrize("sources", [
    {"a": (50, 0.7), "b": (9, 0.31), None: (20, 0.1), "d": (1, 0.5), "e": (33, 1.1)},
    {"hot": (2600, 2600**0.7), **{f"s{i}": (274, 274**0.7) for i in range(19)}},
    {"few": (20, 9.0), "many": (22, 1.0)},
])
def test_every_slot_is_within_a_block_of_the_target(spark, sources):
    slots = source_mixing.schedule(spark.createDataFrame([(s, *x) for s, x in sources.items()], "source string, blocks long, weight double")).collect()
    order = sorted(slots, key=lambda r: r.slot)
    assert [r.slot for r in order] == list(range(sum(n for n, _ in sources.values())))
    for s, (n, _) in sources.items():
        assert [r.block for r in order if r.source == s] == list(range(n))
    left, done, at = {s: n for s, (n, _) in sources.items()}, Counter(), 0
    share = lambda: {s: sources[s][1] / sum(sources[x][1] for x in left) for s in left}
    target = share()
    for r in order:
        done[r.source] += 1
        at += 1
        assert all(abs(done[s] - at * part) < 1 + 1e-6 for s, part in target.items())
        left[r.source] -= 1
        if not left[r.source]:  # the others share its slots from here on
            del left[r.source]
            target, done, at = share(), Counter(), 0


def test_sequences_follow_the_mix(spark, tmp_path):
    rng = random.Random(3)
    sources = ["large"] * 5 + ["small"]
    rows, schema = documents([" ".join(["ab"] * rng.randint(1, 300)) for _ in range(900)], sources)
    weights = spark.createDataFrame([("large", 1.0), ("small", 1.0)], "source string, weight double")
    table = spark.createDataFrame(rows, schema)
    places = {r.doc_id: (r.slot, r.start) for r in source_mixing.mix_order(table, weights, block_chars=5000).collect()}
    # Written in the order of the mix, over several files.
    order = spark.createDataFrame([(i, *p) for i, p in places.items()], "doc_id long, slot long, start long")
    table.join(order, "doc_id").repartitionByRange(7, "slot", "start").sortWithinPartitions("slot", "start").select(table.columns).write.parquet(f"{tmp_path}/mixed")
    packed = sequence_packing.packed_in_order(spark.read.parquet(f"{tmp_path}/mixed"), queries.tokenizer_file(), 512, stretches=6).collect()
    source, last = {r[0]: r[3] for r in rows}, max(r.sequence_id for r in packed)
    share = lambda part: sum(r.length for r in part if source[r.doc_id] == "small") / sum(r.length for r in part)
    # Both sources have half of the mix until the small one is used up, after a third of all text.
    assert 0.4 < share([r for r in packed if r.sequence_id < last * 0.3]) < 0.6
    assert share([r for r in packed if r.sequence_id > last * 0.55]) == 0
    rank = {i: n * 6 // len(places) for n, i in enumerate(sorted(places, key=places.get))}
    bounds = defaultdict(list)
    for r in packed:
        bounds[rank[r.doc_id]].append(r.sequence_id)
    assert all(max(bounds[k]) < min(bounds[k + 1]) for k in range(5))
