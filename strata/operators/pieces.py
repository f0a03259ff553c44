"""The piece catalogue as a dimension, and every in-bounds placement.

Pieces never rotate.  A shape is text: '#' a cell, '.' a gap, '/' a new row.
The dimension is built from the whole ``pieces`` table with Spark.  Its rows are
counted first: a catalogue of up to BROADCAST_PIECES pieces is broadcast to the
joins that use it, a larger one is joined however Spark sees fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.bits import COL0, band, bor, popcount, shl, shr

# Most pieces, of up to 64 placements each, that are broadcast.
BROADCAST_PIECES = 2_000


def piece_dimension(pieces: DataFrame) -> DataFrame:
    """One row per piece: cells, height, width, perimeter, base mask at anchor 0,
    in-bounds anchors, padded cell offsets o1..o9, any more offsets, and all
    placement masks."""
    small = pieces.limit(BROADCAST_PIECES + 1).count() <= BROADCAST_PIECES
    lines = pieces.select("piece_id", "shape", "piece_class", "difficulty_weight",
                          F.posexplode(F.split("shape", "/")).alias("dr", "line"))
    cells = lines.select(
        "piece_id", "dr", "line",
        F.posexplode(F.split("line", "")).alias("dc", "ch"),
    )
    per_piece = (
        cells.groupBy("piece_id")
        .agg(
            F.count_if(F.col("ch") == "#").alias("cells"),
            F.countDistinct("dr").alias("height"),
            F.max(F.length("line")).alias("width"),
            F.sum(F.when(F.col("ch") == "#", shl(F.lit(1).cast("bigint"), F.col("dr") * 8 + F.col("dc")))).alias("base"),
            F.sort_array(F.collect_list(F.when(F.col("ch") == "#", F.col("dr") * 8 + F.col("dc")))).alias("offsets"),
        )
    )
    dim = pieces.select("piece_id", "shape", "piece_class", "difficulty_weight").join(per_piece, "piece_id", "left")
    row_anchors = shl(F.lit(1).cast("bigint"), 9 - F.col("width")) - 1
    valid = F.aggregate(
        F.sequence(F.lit(0), 8 - F.col("height")), F.lit(0).cast("bigint"),
        lambda acc, r: bor(acc, shl(row_anchors, r * 8)),
    )
    dim = dim.withColumn("valid", F.when((F.col("height") <= 8) & (F.col("width") <= 8) & (F.col("cells") > 0), valid).otherwise(F.lit(0).cast("bigint")))
    dim = dim.withColumns({f"o{i}": F.coalesce(F.get("offsets", i - 1), F.get("offsets", 0), F.lit(0)) for i in range(1, 10)})
    base = F.col("base")
    adjacent = popcount(band(base, shr(base, 1), ~(COL0 << 7) & ((1 << 64) - 1))) + popcount(band(base, shr(base, 8)))
    dim = dim.withColumn("perimeter", (F.col("cells") * 4 - adjacent * 2).cast("int"))
    anchors = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda b: band(shr(F.col("valid"), b), 1) == 1)
    dim = dim.withColumn("anchors", anchors).withColumn("masks", F.transform("anchors", lambda b: shl(base, b)))
    dim = dim.select(
        "piece_id", "shape", "piece_class", "difficulty_weight",
        F.col("cells").cast("int").alias("cells"), F.col("height").cast("int").alias("height"),
        F.col("width").cast("int").alias("width"), "perimeter", "base", "valid",
        *[f"o{i}" for i in range(1, 10)], F.slice("offsets", 10, 64).alias("more"), "anchors", "masks",
    )
    return F.broadcast(dim) if small else dim


def piece_struct(dim: DataFrame, name: str = "piece") -> DataFrame:
    """The dimension as (piece_id, struct) for attaching a piece to a row."""
    return dim.select(
        F.col("piece_id").alias(f"{name}_id"),
        F.struct("piece_id", "cells", "height", "width", "valid", *[f"o{i}" for i in range(1, 10)], "more", "masks").alias(name),
    )


def placements(dim: DataFrame) -> DataFrame:
    """Every in-bounds placement: (piece_id, row, col, pmask)."""
    return dim.select(
        "piece_id", F.posexplode(F.arrays_zip(F.col("anchors").alias("a"), F.col("masks").alias("m"))).alias("_i", "z"),
    ).select(
        "piece_id",
        (F.col("z.a") / 8).cast("int").alias("row"),
        (F.col("z.a") % 8).cast("int").alias("col"),
        F.col("z.m").alias("pmask"),
    )
