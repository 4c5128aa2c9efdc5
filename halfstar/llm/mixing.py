"""Mixes sources to target weights by pivotal dependent rounding.

A source's target divided by its size is the number of copies that each of its
documents should have on average. The whole part is certain. The fractional parts
are rounded together: two documents meet, and words are moved from one to the other
at random until one of them has a whole number of copies. That keeps both the
expected copies of each document and the source's total of words. The document
that is still fractional goes on to the next meeting.

Documents are dealt to many small groups by a hash, whatever their source, so a
source with a third of all rows is spread like any other. The one residual
document of each group moves up a reduction tree, where groups merge until one
document per source is left. The plan takes that one in part, so that each source meets
its target to the word; the mixed rows themselves hold whole documents only.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common import keyed, read_parquet, row_id, row_key, running_totals, text_or_empty, word_count
from halfstar.session import materialize

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
GROUP_ROWS = 4096
FAN_IN = 64
SEED = 29


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) for a table (source, size).

    Sources in order of their code points, null last, have ``weights`` in turn
    and divide ``share`` times all words by them. A target stops at ``most``
    times its source's size; what is cut off goes to the others by weight,
    until none is above. Each round of that is one grouped sum.
    """
    totals = materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.lit(1).alias("one")), "sources")
    placed = running_totals(totals, [F.col("source").asc_nulls_last()], "one", "place", "source-order")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    weighted = materialize(placed.select("source", "source_size", weight.alias("weight")), "weights")
    all_words = weighted.agg(F.sum("source_size")).first()[0] or 0
    rate = 0.0
    while True:
        # rate: words per unit of weight for the sources that are not capped yet
        full = F.col("source_size") * most <= F.col("weight") * F.lit(rate)
        capped, open_weight = weighted.agg(
            F.sum(F.when(full, F.col("source_size") * float(most)).otherwise(0.0)),
            F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        if not open_weight or (new := (share * all_words - capped) / open_weight) <= rate:
            break
        rate = new
    return weighted.select("source", "source_size", F.least(
        F.col("source_size") * float(most), F.col("weight") * F.lit(rate)).alias("target"))


def settle(x: float, size: int, y: float, other: int, u: float) -> tuple[float, float]:
    """Moves words between two documents with fractional copies ``x`` and ``y``
    until one of them is 0 or 1; ``u`` in [0, 1) picks the direction so that
    neither expectation changes."""
    up = min(1 - x, y * other / size)
    down = min(x, (1 - y) * other / size)
    move = up if u * (up + down) < down else -down
    x, y = x + move, y - move * size / other
    clean = lambda v: 0.0 if v < 1e-12 else 1.0 if v > 1 - 1e-12 else v
    return clean(x), clean(y)


def _round_groups(rows: DataFrame) -> DataFrame:
    """One level of the tree: in each (bucket, source) at most one document
    stays fractional. Groups are read as a stream; only one row is held."""
    names = rows.columns
    source, size, luck, bucket, part = (names.index(c) for c in ("source", "size", "luck", "bucket", "part"))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, None
        for b in batches:
            out = []
            for row in map(list, zip(*(c.to_pylist() for c in b.columns))):
                if (row[bucket], row[source]) != group:
                    if held:
                        out.append(held)
                    group, held = (row[bucket], row[source]), None
                if held and 0 < row[part] < 1:
                    u = ((held[luck] * 31 + row[luck]) & 0xFFFFFFFF) / 2**32
                    held[part], row[part] = settle(held[part], held[size], row[part], row[size], u)
                    if not 0 < held[part] < 1:
                        held, row = row, held
                    out.append(row)
                elif held:
                    out.append(row)
                else:
                    held = row
                if not 0 < held[part] < 1:
                    out.append(held)
                    held = None
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), b.schema.types)], names)
            types = b.schema.types
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(held, types)], names)

    return (rows.repartition("bucket", "source").sortWithinPartitions("bucket", "source", "luck", "row_key", "part")
            .mapInArrow(pair, rows.schema))


def mix_plan(docs: DataFrame, **targets) -> DataFrame:
    """(doc_id, row_key, size, source_size, target, taken), one row per row of
    ``docs``: how many of its words the mix takes, repeats counted.

    Null and empty texts have no words, so nothing of them is taken. Null is a
    source of its own. Rows that repeat an id are documents of their own. Equal
    inputs give equal mixes. ``targets`` are the options of ``source_targets``.
    """
    sizes = materialize(docs.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), "source",
                                    word_count(text_or_empty()).alias("size")), "sizes")
    goals = source_targets(sizes, **targets).withColumnRenamed("source", "_source")
    groups, n_rows = 1, sizes.count()
    while groups * GROUP_ROWS < n_rows:
        groups *= FAN_IN
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    level = (sizes.join(goals, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("whole", F.floor(copies))
             .withColumn("part", F.when(F.col("size") > 0, copies - F.col("whole")).otherwise(0.0))
             .withColumn("luck", F.xxhash64("row_key", F.lit(SEED)))
             .withColumn("bucket", F.pmod(F.xxhash64("row_key", F.lit(SEED + 1)), F.lit(groups))))
    settled = None
    while True:
        rounded = materialize(_round_groups(level), "rounded")
        open_ = (F.col("part") > 0) & (F.col("part") < 1)
        done = rounded if groups == 1 else rounded.where(~open_)
        settled = settled.unionByName(done) if settled else done
        if groups == 1:
            break
        groups //= FAN_IN
        level = rounded.where(open_).withColumn("bucket", F.floor(F.col("bucket") / FAN_IN))
    taken = F.col("size") * F.col("whole") + F.round(F.col("part") * F.col("size")).cast("long")
    return settled.select("doc_id", "row_key", "size", "source_size", "target", taken.alias("taken"))


def mix(docs: DataFrame, **targets) -> DataFrame:
    """The mixed rows: each document, whole, as often as the plan takes it. Of a document
    that the plan takes in part, one more copy is taken or not by a draw with that chance,
    so that a source differs from its target by less than one document."""
    copies = F.col("taken") / F.col("size")
    draw = F.pmod(F.xxhash64("row_key", F.lit(SEED + 2)), F.lit(1 << 30)) / float(1 << 30)
    # rows that repeat both id and text share one number of copies
    plan = (mix_plan(docs, **targets).where("taken > 0").select("row_key", row_id(), copies.alias("copies"))
            .groupBy("row_key", "id").agg(F.avg("copies").alias("copies"))
            .select("row_key", "id", (F.floor("copies") + (draw < F.col("copies") % 1).cast("int")).cast("int").alias("n"))
            .where("n > 0"))
    return (keyed(docs).join(plan, ["row_key", "id"])
            .select("row", F.explode(F.sequence(F.lit(1), F.col("n")))).select("row.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document how many of its words the weighted mix takes."""
    return mix_plan(read_parquet(spark, data_dir, "documents")).drop("row_key")
