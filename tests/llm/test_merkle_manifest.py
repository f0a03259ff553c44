import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from strata.llm import merkle_manifest, queries
from tests.llm.conftest import DOCUMENTS


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    text = ["-" if v is None else str(v) for v in row]
    return _h(*("-" if v is None else f"{len(t.encode())}:{t}" for v, t in zip(row, text)))


def _fold(nodes, at, node):
    """The top over all nodes with one of them replaced, and the others on its way."""
    nodes, beside = [*nodes[:at], node, *nodes[at + 1 :]], []
    while len(nodes) > 1:
        run = nodes[at // 3 * 3 : at // 3 * 3 + 3]
        beside += [*run[: at % 3], *run[at % 3 + 1 :]]
        nodes = [_h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        at //= 3
    return nodes[0], beside


def _expected(rows):
    """What the manifest of document rows holds, straight from its definition."""
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    ordered = {s: sorted((r for r in rows if r[3] == s), key=lambda r: (r[0], _leaf((r[0], r[3], r[2], r[4], r[1])))) for s in sources}
    leaf = lambda r, text: _leaf((r[0], r[3], r[2], r[4], text))
    leaves = {s: [leaf(r, r[1]) for r in own] for s, own in ordered.items()}
    tops = [_fold(leaves[s], 0, leaves[s][0])[0] for s in sources]
    root, out = _fold(tops, 0, tops[0])[0], []
    for place, s in enumerate(sources):
        for at, r in enumerate(ordered[s]):
            found = r[1].replace("\n", "") if r[1] and zlib.crc32(str(r[0]).encode()) % 2 == 0 else r[1]
            top, beside = _fold(leaves[s], at, leaf(r, found))
            folded, above = _fold(tops, place, top)
            out.append((r[0], leaves[s][at], tops[place], root, _h(*beside, *above), folded, folded == root))
    return out


def _rows(counts):
    rng, rows = random.Random(1), []
    for source, n in counts.items():
        for _ in range(n):
            text = rng.choice([None, "", "a\nb", "ü\n\n", "plain", "long\n" * 300])
            rows.append((len(rows) * 7 % 1009, text, rng.choice(["en", None]), source, rng.choice([None, 5])))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("counts", [{"a": 100, "": 1, None: 4, "b": 28, "ü": 3, "c": 2}, {"only": 1}, {"one": 10, "two": 9, "three": 27}])
def test_manifest_matches_its_definition(spark, tables, counts):
    rows = _rows(counts)
    rows.append(rows[0])  # a repeated row is a leaf of its own
    found = queries.dataset_manifest(spark, tables(documents=(rows, DOCUMENTS))).collect()
    assert sorted(map(tuple, found)) == sorted(_expected(rows))


def test_trees_of_many_blocks(spark):
    rows = _rows({"a": 200, "b": 10, **{f"s{i}": 1 for i in range(30)}})
    table = spark.createDataFrame(rows, DOCUMENTS).select(
        "doc_id", F.col("source").alias("tree"), merkle_manifest.record_digest("doc_id", "source", "lang", "n_chars", "text").alias("digest")
    )
    manifest = merkle_manifest.build_manifest(table, ["doc_id"], block_levels=2)
    found = manifest.withColumn("again", merkle_manifest.folded("digest", "path")).withColumn("proof", merkle_manifest.siblings_digest("path")).collect()
    want = {r[0]: r for r in _expected(rows)}
    assert len(found) == len(rows)
    for r in found:
        assert (r.digest.hex(), r.subroot.hex(), r.root.hex(), r.proof.hex()) == want[r.doc_id][1:5]
        assert r.again == r.root


def test_no_records(spark, tables):
    assert queries.dataset_manifest(spark, tables(documents=([], DOCUMENTS))).count() == 0
