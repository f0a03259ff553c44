import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm import queries, tiered_packing
from tests.llm.conftest import DOCUMENTS, documents


@pytest.mark.parametrize("seed", range(30))
def test_every_token_is_in_one_full_window(seed):
    rng = random.Random(seed)
    most = rng.choice([3, 9, 40, 100])
    lengths = [rng.randint(1, most) for _ in range(rng.choice([0, 1, 5, 300]))]
    held = defaultdict(list)
    short = []
    for window in tiered_packing.plan_windows(lengths, (8, 16, 32)):
        size = sum(n for *_, n in window)
        assert size & (size - 1) == 0 and size <= 32
        short += [size] * (size < 8)
        for document, start, n in window:
            held[document] += range(start, start + n)
    assert {d: sorted(tokens) for d, tokens in held.items()} == {d: list(range(n)) for d, n in enumerate(lengths)}
    assert len(set(short)) == len(short)  # only the last tokens of all


def test_few_documents_are_cut():
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(6, 1)) % 4096 + 1 for _ in range(5000)]
    parts = Counter(document for window in tiered_packing.plan_windows(lengths) for document, *_ in window)
    # Filling windows in order would cut a document at nearly every end of a window.
    assert sum(n > 1 for n in parts.values()) < sum(lengths) / 4096 / 4


def test_steps_are_balanced(spark, tmp_path):
    rng = random.Random(2)
    rows, schema = documents([" ".join(["ab"] * rng.randint(1, 900)) for _ in range(400)])
    table = spark.createDataFrame(rows, schema).repartition(5)
    tiered_packing.pack_windows(table, queries.tokenizer_file(), pool_tokens=20_000).write.parquet(f"{tmp_path}/parts")
    dealt = tiered_packing.in_steps(spark.read.parquet(f"{tmp_path}/parts"), step_tokens=10_000).collect()
    steps, windows = Counter(), defaultdict(set)
    for r in dealt:
        steps[r.step] += r.length
        windows[r.step].add(r.sequence_id)
    assert sorted(steps) == list(range(round(sum(steps.values()) / 10_000)))
    assert max(steps.values()) - min(steps.values()) <= 4096
    assert max(map(len, windows.values())) - min(map(len, windows.values())) <= 1


def test_no_documents(spark, tables):
    assert queries.tiered_sequences(spark, tables(documents=([], DOCUMENTS))).count() == 0
