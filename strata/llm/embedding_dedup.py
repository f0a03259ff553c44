"""Near-duplicate embeddings by spherical k-means cells and blocked cosines.

Equal vectors are first merged into one.  Spherical k-means, fitted on a bounded
sample, then gives each vector a home cell.  A vector also visits every other
cell in which a near duplicate of it can be at home: if y is at home in cell d,
it is no nearer to the centre c of another cell, and x is within a distance r of
y, then x . (c - d) <= r |c - d|.  So no link is lost at a cell's border.  Either
of two neighbours could visit the other; for each pair of cells, the vectors of
one of them do.  Within a cell the vectors at home meet all vectors there, block
by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components, spanning_links
from strata.llm.shared import matrix, stored, usable

THRESHOLD = 0.95
# Vectors that the cells are fitted on, vectors a cell should have, and most cells.
SAMPLE_ROWS = 8_192
CELL_ROWS = 8_192
MOST_CELLS = 256
# Vectors of a cell that are compared in one task.
BLOCK_ROWS = 8_192


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares must not overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centres of cells of unit vectors."""
    centres = vectors[np.linspace(0, len(vectors) - 1, cells).astype(int)]
    for _ in range(rounds):
        own = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, vectors)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def near_vectors(classes: DataFrame, threshold: float) -> DataFrame:
    """Links between different vectors.

    classes: id, vector and copies.  Returns rows of two kinds: a and links, how
    many copies of a and of vectors near it a task found; and a and b, links
    that hold together what a task found linked.
    """
    count = classes.count()
    cells = min(MOST_CELLS, -(-count // CELL_ROWS) or 1)
    sample = classes.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").collect()
    centres = spherical_kmeans(_unit(matrix(r[0] for r in sample)), cells) if sample else np.zeros((1, 1))
    reach = np.sqrt(2 - 2 * threshold) + 1e-9
    apart = np.linalg.norm(centres[:, None] - centres, axis=2)

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = matrix(frame["vector"], centres.shape[1])
            near = _unit(x) @ np.pad(centres, ((0, 0), (0, x.shape[1] - centres.shape[1]))).T
            home = near.argmax(axis=1)
            # Of two cells, the higher one's vectors visit the lower if the numbers add up to an odd sum, else the reverse.
            own, to = home[:, None], np.arange(len(centres))
            goes = (own == to) | ((own > to) == ((own + to) % 2 == 1))
            row, cell = np.nonzero(goes & (near[np.arange(len(x)), home][:, None] - near <= reach * apart[home] + 1e-9))
            yield frame.iloc[row].assign(cell=cell.astype(np.int32), home=home[row] == cell)

    placed = stored(classes.mapInPandas(assign, "id long, vector array<float>, copies long, cell int, home boolean"), "embedding_dedup")
    # One row for each cell, of which there are few.
    sizes = placed.groupBy("cell").agg(F.count_if("home").alias("at_home"), F.count("*").alias("all")).collect()

    def blocks(rows: str) -> Column:
        counts = {r["cell"]: -(-r[rows] // BLOCK_ROWS) or 1 for r in sizes} or {0: 1}
        return F.element_at(F.create_map(*[F.lit(x) for c in counts.items() for x in c]), F.col("cell"))

    def dealt(rows: DataFrame, own: str, own_blocks: Column, other: str, other_blocks: Column) -> DataFrame:
        """Rows with the number of their own block, once for each block that it meets."""
        numbered = rows.withColumn(own, F.pmod(F.xxhash64("id"), own_blocks).cast("int"))
        return numbered.withColumn(other, F.explode(F.sequence(F.lit(0), other_blocks - 1))).groupBy("cell", "i", "j")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"a": [], "b": [], "links": []})]
        if len(left) and len(right):
            x, y = matrix(left["vector"]), matrix(right["vector"])
            width = max(x.shape[1], y.shape[1])
            x, y = (_unit(np.pad(m, ((0, 0), (0, width - m.shape[1])))) for m in (x, y))
            ids, others, copies = left["id"].to_numpy(), right["id"].to_numpy(), right["copies"].to_numpy()
            # Vectors at home are on the left in a block of their own; visitors are on the right alone.
            visits, own_copies = ~right["home"].to_numpy(), left["copies"].to_numpy()
            links, visitor_links, a, b = np.zeros(len(x), np.int64), np.zeros(len(y), np.int64), ids[:0], ids[:0]
            for at in range(0, len(x), 1024):
                row, column = np.nonzero(x[at : at + 1024] @ y.T >= threshold)
                np.add.at(links, at + row, copies[column])
                np.add.at(visitor_links, column, own_copies[at + row] * visits[column])
                a, b = spanning_links(np.concatenate([a, ids[at + row]]), np.concatenate([b, others[column]]))
            out += [pd.DataFrame({"a": i, "b": None, "links": n})[n > 0] for i, n in ((ids, links), (others, visitor_links))]
            out.append(pd.DataFrame({"a": a, "b": b, "links": 0}))
        return pd.concat(out).astype({"a": "int64", "b": "Int64", "links": "int64"})

    here = dealt(placed.where("home"), "i", blocks("at_home"), "j", blocks("all"))
    everyone = dealt(placed, "j", blocks("all"), "i", blocks("at_home"))
    return here.cogroup(everyone).applyInPandas(compare, "a long, b long, links long")


def embedding_groups(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Near-duplicate group of every vector.

    embeddings: vec_id and embedding; other columns are not read.  Vectors link
    when their cosine, in double precision, reaches the threshold.  Returns
    vec_id, n_links (vectors linked directly), component_id (the smallest vec_id
    reachable) and kept, whether it is that vector.  Null, zero and empty vectors
    and those with null or non-finite components link with nothing.  Shorter
    vectors count as padded with zeros.  Rows that repeat a vec_id count once;
    rows without one are left out.
    """
    rows = embeddings.where("vec_id IS NOT NULL").select("vec_id", F.col("embedding").cast("array<float>").alias("vector")).dropDuplicates(["vec_id"])
    rows = stored(rows.withColumn("links_at_all", usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)), "embedding_dedup")
    valid = rows.where("links_at_all").select("vec_id", "vector")
    classes = stored(valid.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "embedding_dedup")
    found = stored(near_vectors(classes.select("id", "vector", "copies"), threshold), "embedding_dedup")
    groups = connected_components(found.where("b IS NOT NULL").select("a", "b"), "embedding_dedup")
    links = found.where("b IS NULL").groupBy(F.col("a").alias("id")).agg((F.sum("links") - 1).alias("n_links"))
    known = (
        classes.join(links, "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("vector", "n_links", F.coalesce("component", "id").alias("component_id"))
    )
    linked = valid.join(known, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT coalesce(links_at_all, false)").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
