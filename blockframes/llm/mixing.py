"""Mixing sources to target weights by pivotal dependent rounding, in DataFrame functions only.

Each source has a target in words. Its documents are all taken equally often on
average: the target divided by the source's size, for instance 1.3 times. The
whole part of that is certain. The rest is a probability that pivotal rounding
settles: two undecided documents exchange probability, weighed by their words,
until one of them is decided, and the other goes on to the next. Which way it
flows is drawn so that every document keeps its probability, while the words
taken from a source never move from the target by more than one document.

The exchange runs as a reduction tree. Documents are dealt to small groups by a
hash; each group leaves one undecided document at most, and these meet again in
groups on the next level. So no source is gathered anywhere, however large.

All draws are hashes of ids and texts, so reruns agree. Null texts have no
words; documents without words are taken once, which costs nothing. Repeated
rows are documents of their own. A null source is a source like any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockframes.session import settle


#: Weights that the sources get in turn, and the size of the mix as a share of all words.
WEIGHTS, SHARE = (5, 2, 1), 1.5
#: A document is taken so many times at most.
MOST_COPIES = 2
#: Documents in a group of the reduction tree, on average.
GROUP = 16

WORD = r"[^\x20\x09-\x0D]+"


def targets(sources: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """``source, source_size, units, target`` from ``source, source_size, units``.

    Sources take their weights in order of their names, null last. No target
    exceeds ``most`` times the source's size; what is cut off there is shared
    by weight among the others. The level at which the rest of the mix fills up
    the uncapped sources follows from running sums over the sources in the
    order in which they reach their caps.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn % len(weights) + 1))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    cap = F.col("source_size") * float(most)
    filling = (weighed.withColumn("before", F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)))
               .withColumn("weights", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
               .withColumn("total", F.sum("source_size").over(Window.partitionBy()))
               .withColumn("level", (F.col("total") * share - F.coalesce("before", F.lit(0.0))) / F.col("weights")))
    reached = F.col("level") * F.col("weight") >= cap
    level = F.max(F.when(~reached, F.col("level"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (filling.withColumn("target", F.when(reached & level.isNull(), cap)
                               .otherwise(F.least(F.first(F.when(~reached, F.col("level")), ignorenulls=True)
                                                  .over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
                                                  * F.col("weight"), cap)))
            .select("source", "source_size", "units", "target"))


def _exchange(state: Column, new: Column) -> Column:
    """Let the undecided document of ``state`` and a new one exchange probability until one is decided."""
    held = state["held"]

    def with_chance(unit: Column, chance: Column) -> Column:
        return F.struct(unit["id"].alias("id"), unit["size"].alias("size"),
                        F.greatest(F.lit(0.0), F.least(F.lit(1.0), chance)).alias("chance"))

    def decided(unit: Column, extra: int, other: Column) -> Column:
        return F.struct(other.alias("held"), F.concat(state["done"], F.array(
            F.struct(unit["id"].alias("id"), F.lit(extra).alias("extra")))).alias("done"))

    full, empty = held["size"] * (1 - held["chance"]), held["size"] * held["chance"]
    new_full, new_empty = new["size"] * (1 - new["chance"]), new["size"] * new["chance"]
    up, down = F.least(full, new_empty), F.least(empty, new_full)
    draw = F.abs(F.xxhash64(held["id"], new["id"]) / F.lit(float(2 ** 63)))
    to_held = draw * (up + down) < down
    return (F.when(held.isNull(), F.struct(new.alias("held"), state["done"].alias("done")))
            .when(to_held & (full <= new_empty), decided(held, 1, with_chance(new, new["chance"] - up / new["size"])))
            .when(to_held, decided(new, 0, with_chance(held, held["chance"] + up / held["size"])))
            .when(empty <= new_full, decided(held, 0, with_chance(new, new["chance"] + down / new["size"])))
            .otherwise(decided(new, 1, with_chance(held, held["chance"] - down / held["size"]))))


def copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document.

    Returns ``id`` (``doc_id``, ``text_key``, ``source`` and the number among equal rows),
    ``source, size, source_size, target, copies``.
    """
    sized = settle(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                    F.xxhash64("text").alias("text_key"))
        .groupBy("doc_id", "text_key", "source", "size").agg(F.count("*").alias("rows"))
        .select("source", "size", "doc_id", "text_key", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("row"))
        .select(F.struct("doc_id", "text_key", "source", "row").alias("id"), "source", "size"), "sized-documents")
    sources = settle(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("units")),
                             weights, share, most), "source-targets")
    units = (sized.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
             .select("id", "d.source", "size", "source_size", "units", "target",
                     F.when(F.col("size") == 0, F.lit(1.0)).otherwise(F.col("target") / F.greatest("source_size", F.lit(1)))
                     .alias("times"))
             .withColumn("chance", F.col("times") - F.floor("times")))
    group = F.pmod(F.xxhash64("id", F.lit("group")), F.floor(F.col("units") / GROUP) + 1)
    waiting = units.where("chance > 0").select("source", group.alias("group"), F.struct(
        "id", F.col("size").cast("double").alias("size"), "chance").alias("unit"))
    unit_type = dict(waiting.dtypes)["unit"]
    id_type = dict(units.dtypes)["id"]
    start = F.struct(F.lit(None).cast(unit_type).alias("held"),
                     F.array().cast(f"array<struct<id:{id_type},extra:int>>").alias("done"))
    groups = (sources.agg(F.max("units")).first()[0] or 0) // GROUP + 1
    decided = []
    while True:
        level = settle(waiting.groupBy("source", "group").agg(
            F.aggregate(F.array_sort(F.collect_list("unit")), start, _exchange).alias("state")), "mixing-level")
        decided.append(level.select(F.explode("state.done").alias("d")).select("d.*"))
        waiting = level.select("source", F.floor(F.col("group") / GROUP).alias("group"), F.col("state.held").alias("unit"))
        if groups == 1:
            break
        groups = (groups - 1) // GROUP + 1
    draw = F.abs(F.xxhash64("unit.id", F.lit("last")) / F.lit(float(2 ** 63)))
    decided.append(waiting.where("unit is not null").select("unit.id", (draw < F.col("unit.chance")).cast("int").alias("extra")))
    extra = reduce(DataFrame.unionByName, decided)
    return (units.join(extra.withColumnRenamed("id", "decided"), F.col("id").eqNullSafe(F.col("decided")), "left")
            .select("id", "source", "size", "source_size", "target",
                    (F.floor("times") + F.coalesce("extra", F.lit(0))).cast("int").alias("copies")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """``docs`` mixed: each row as often as the mix takes it, with all columns as they are.

    Rows with equal id, text and source share their copies evenly, so what they hold in other columns stays.
    """
    taken = copies(docs, weights, share, most).groupBy("id.doc_id", "id.text_key", "source").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("rows"))
    taken = taken.where("copies > 0").toDF("taken_id", "taken_key", "taken_source", "copies", "rows")
    rows = docs.select(F.struct("*").alias("row")).withColumn("key", F.xxhash64("row.text"))
    others = F.xxhash64(*(F.col("row")[c].cast("string") for c in docs.columns if c != "text"))
    place = F.row_number().over(Window.partitionBy("taken_id", "taken_key", "taken_source").orderBy(others))
    own = F.floor(F.col("copies") / F.col("rows")) + (F.col("place") <= F.col("copies") % F.col("rows")).cast("int")
    return (rows.join(taken, F.col("row.doc_id").eqNullSafe(F.col("taken_id")) & (F.col("key") == F.col("taken_key"))
                      & F.col("row.source").eqNullSafe(F.col("taken_source")))
            .withColumn("place", place).withColumn("own", own.cast("int")).where("own > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("own"))).alias("copy"))
            .select("row.*"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document of a folder a mix of 150% of all words takes."""
    found = copies(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("id.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
