"""Interleave the documents of several sources at target weights.

Each source's documents are laid end to end and cut into blocks of equal size.
The blocks are scheduled as in Pfair scheduling: the k-th block of a source with
the share r of the weights may not start before slot k / r and must be placed by
slot (k + 1) / r, and each slot goes to the block released with the earliest
deadline.  So at every slot each source is less than one block away from its
target.

A source that runs out leaves its slots to the others, whose weights keep their
proportions; from that slot on, targets are counted anew.  Every document appears
once.  Everything runs as DataFrame operations; the schedule itself depends on the
numbers of sources and blocks alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Characters in a block of a source.
BLOCK_CHARS = 1 << 16
# Share of the mix for a source without a usable weight.
LEAST_SHARE = 0.001
# Units into which the weights are divided, so that slots are compared as whole numbers.
UNITS = 1 << 36
# Slots that are filled before they join the list of all, which is copied each time.
RUN_SLOTS = 1000
# Parts in which the documents of a source are numbered, so that no source meets in one task.
PARTS = 256

# The source and block of every slot, by earliest deadline first.  s holds the
# sources with their blocks and units; done counts from the slot where a source
# last ran out, at is the slots since then and total the units still in the mix.
_EDF = f"""
aggregate(
  sequence(0L, slots - 1, {RUN_SLOTS}L),
  named_struct('at', 0L, 'total', aggregate(s.units, 0L, (a, b) -> a + b), 'left', s.blocks,
    'done', transform(s, x -> 0L), 'turns', cast(array() as array<struct<source: int, block: bigint>>)),
  (held, first) -> transform(
    array(aggregate(
      sequence(first, least(first + {RUN_SLOTS}L, slots) - 1),
      named_struct('at', held.at, 'total', held.total, 'left', held.left, 'done', held.done,
        'turns', cast(array() as array<struct<source: int, block: bigint>>)),
      (now, slot) -> transform(
        array(array_min(filter(
          transform(now.done, (k, i) -> if(now.left[i] > 0 and k * now.total div s[i].units <= now.at,
            named_struct('deadline', ((k + 1) * now.total + s[i].units - 1) div s[i].units, 'source', i), null)),
          x -> x is not null)).source),
        turn -> named_struct(
          'at', if(now.left[turn] > 1, now.at + 1, 0L),
          'total', if(now.left[turn] > 1, now.total, now.total - s[turn].units),
          'left', transform(now.left, (n, i) -> if(i = turn, n - 1, n)),
          'done', transform(now.done, (k, i) -> if(now.left[turn] > 1, if(i = turn, k + 1, k), 0L)),
          'turns', concat(now.turns, array(named_struct('source', turn, 'block', s[turn].blocks - now.left[turn])))))[0])),
    run -> named_struct('at', run.at, 'total', run.total, 'left', run.left, 'done', run.done,
      'turns', concat(held.turns, run.turns)))[0],
  held -> held.turns)
"""


def tempered_weights(documents: DataFrame, power: float = 0.7) -> DataFrame:
    """Weights that favour small sources: each source's characters to a power below 1."""
    size = F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).cast("double")
    return documents.groupBy("source").agg(F.pow(size, F.lit(power)).alias("weight"))


def schedule(sources: DataFrame) -> DataFrame:
    """Slot of every block.

    sources: source, blocks (how many it has) and weight.  The sources, few by
    nature, meet in one row.
    """
    usable = F.when((F.col("weight") > 0) & (F.col("weight") < float("inf")), F.col("weight").cast("double"))
    every = (
        sources.select("source", F.col("blocks").cast("long").alias("blocks"), usable.alias("weight"))
        .agg(F.sort_array(F.collect_list(F.struct("source", "blocks", "weight"))).alias("s"), F.max("weight").alias("most")).where("size(s) > 0")
        # Divided by the greatest first, since the sum of weights may be too large for a double.
        .withColumn("sum", F.expr("aggregate(s, 0D, (a, x) -> a + coalesce(x.weight / most, 0D))"))
        .withColumn("s", F.expr(f"transform(s, x -> named_struct('source', x.source, 'blocks', x.blocks, 'units', greatest(1L, cast(round(coalesce(x.weight / most / sum, {LEAST_SHARE}D) * {UNITS}) as bigint))))"))
        .withColumn("slots", F.expr("aggregate(s.blocks, 0L, (a, b) -> a + b)"))
    )
    # A plain posexplode would add a filter that builds the schedule again, with its inputs anew in every step.
    turns = every.withColumn("turns", F.expr(_EDF)).select("s", F.posexplode_outer("turns").alias("slot", "turn"))
    return turns.selectExpr("s[turn.source].source AS source", "turn.block AS block", "cast(slot AS bigint) AS slot")


def mix_order(documents: DataFrame, weights: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Place of every document in the mix.

    documents: doc_id, text and source; other columns are not read.  weights:
    source and weight, of any sum.  Returns doc_id, source, block (of its
    source), slot (of that block in the mix) and start (the characters of its
    source before it).  Reading by slot, then start, gives the mix.  A document
    belongs to the block in which it starts; a longer one leaves the blocks it
    covers empty.  Null texts count as empty.  Null is a source like any other.
    Sources without a positive, finite weight get a thousandth of the mix.  Repeated
    rows each have a place.  No rows give no rows.
    """
    sized = documents.select(
        "doc_id", "source", (F.coalesce(F.length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("part"),
    )
    in_source = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("chars")).withColumn("before", F.sum("chars").over(in_source) - F.col("chars"))
    in_part = Window.partitionBy("source", "part").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        sized.withColumn("start", F.sum("size").over(in_part) - F.col("size")).alias("d")
        .join(parts.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.part") == F.col("p.part")))
        .select("d.doc_id", "d.source", (F.col("start") + F.col("before")).alias("start"))
        .withColumn("block", F.floor(F.col("start") / block_chars))
    )
    totals = parts.groupBy("source").agg(F.ceil(F.sum("chars") / block_chars).alias("blocks"))
    weighted = totals.alias("t").join(
        weights.groupBy("source").agg(F.max("weight").alias("weight")).alias("w"), F.col("t.source").eqNullSafe(F.col("w.source")), "left"
    ).select("t.source", "blocks", "weight")
    slots = schedule(weighted)
    return placed.alias("d").join(
        slots.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.block") == F.col("s.block"))
    ).select("d.doc_id", "d.source", "d.block", "s.slot", "d.start")


def in_mixed_order(documents: DataFrame, weights: DataFrame) -> DataFrame:
    """All documents, with their columns as they are, sorted into the mix."""
    order = mix_order(documents, weights).groupBy("doc_id").agg(F.min(F.struct("slot", "start")).alias("place"))
    rows = documents.select(F.struct("*").alias("row"))
    return (
        rows.join(order, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
        .select("row", "place").orderBy("place").select("row.*")
    )
