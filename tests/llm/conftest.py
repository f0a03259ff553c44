import pytest


@pytest.fixture
def tables(spark, tmp_path):
    """Write rows as a table and return the folder that queries read."""

    def write(**named) -> str:
        for name, (rows, schema) in named.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS = "vec_id long, embedding array<float>, label int"


def documents(texts, sources=("a", "b", "c")):
    """Document rows with ids from 0."""
    return [(i, t, "en", sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)], DOCUMENTS


def components(ids, links):
    """Smallest id reachable from each id."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}
