"""Mix sources to target weights by pivotal dependent rounding, in DataFrame operations only.

Every source gets a target in words; a document of a source is wanted target / source size times.
The whole part of that is certain. The fractions are settled in duels: two documents trade words
until one of them is in or out for good, and the other carries the rest on. Buckets of some dozens
of documents fold in parallel, and each bucket's one open document moves up a tree of buckets, so a
source's words end within one document of its target, and no document is taken more often than its
fraction rounded up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retention.llm.storage import settle
from retention.llm.text import WORD

#: Documents that one bucket of the reduction tree settles, on average.
BUCKET = 48


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target words per source, from rows of (source, size).

    Sources in code-point order, null last, get the weights in turn. They share ``share`` times all
    words by weight; a target stops at ``most`` times its source's words, and the rest is shared
    again. The windows below run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, since = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    nth = F.pmod(F.row_number().over(turn) - 1, F.lit(len(weights))) + 1
    level = ((share * F.sum("source_size").over(every) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
             / F.sum("weight").over(since))
    return (sources
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), nth.cast("int")))
            .withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= most * F.col("source_size"),
                                              F.struct(F.col("source_size") / F.col("weight"), "level"))).over(every)["level"])
            .select("source", "source_size",
                    F.least(F.col("level") * F.col("weight"), most * F.col("source_size")).alias("target")))


def _duel(state: Column, new: Column) -> Column:
    """Let the open document and a new one trade words until one of them is settled."""
    old, size, odds = state["open"], new["words"], new["odds"]
    old_gain, new_loss = (1 - old["odds"]) * old["words"], odds * size
    old_loss, new_gain = old["odds"] * old["words"], (1 - odds) * size
    up, down = F.least(old_gain, new_loss), F.least(old_loss, new_gain)
    rises = new["draw"] * (up + down) < down
    settled = lambda doc, taken: F.array_append(state["done"], F.struct(doc["key"].alias("key"), F.lit(taken).alias("up")))
    goes_on = lambda doc, share: F.struct(
        doc["key"].alias("key"), doc["words"].alias("words"),
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)).alias("odds"), doc["draw"].alias("draw"))
    result = lambda done, rest: F.struct(done.alias("done"), rest.alias("open"))
    return (F.when(old.isNull(), result(state["done"], goes_on(new, odds)))
            .when(rises & (old_gain <= new_loss), result(settled(old, 1), goes_on(new, odds - up / size)))
            .when(rises, result(settled(new, 0), goes_on(old, old["odds"] + up / old["words"])))
            .when(old_loss <= new_gain, result(settled(old, 0), goes_on(new, odds + down / size)))
            .otherwise(result(settled(new, 1), goes_on(old, old["odds"] - down / old["words"]))))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        seed: int = 0) -> DataFrame:
    """How often the mix takes every document.

    Reads ``doc_id``, ``text`` and ``source``; returns one row per document with ``doc_id``,
    ``source``, ``size`` (words), ``source_size``, ``target`` and ``copies``. The same rows and seed
    give the same mix, in any order of rows. Null texts and texts without words have size 0 and are
    not taken; null is a source of its own. Repeated rows of one doc_id, source and size are rounded
    together and get equal copies. An empty table gives an empty result.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    units = settle(sizes.groupBy("source", "doc_id", "size").agg(F.count(F.lit(1)).alias("rows")))
    targets = source_targets(units.select("source", (F.col("size") * F.col("rows")).alias("size")), weights, share, most)
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    units = (units.withColumnRenamed("source", "own")
             .join(F.broadcast(targets) if _few(targets) else targets, F.col("own").eqNullSafe(F.col("source")))
             .drop("own").withColumn("wanted", wanted)
             .withColumn("sure", F.when(F.col("size") > 0, F.floor("wanted")).otherwise(F.lit(0)).cast("int"))
             .withColumn("key", F.struct("doc_id", "size")))
    open_units = units.where((F.col("size") > 0) & (F.col("wanted") > F.col("sure"))).select(
        "source", "key", (F.col("size") * F.col("rows")).cast("double").alias("words"),
        (F.col("wanted") - F.col("sure")).alias("odds"), F.lit(0.0).alias("draw"))
    settled = _settle(open_units, seed).select(F.col("source").alias("own"), F.col("key").alias("own_key"), "up")
    same = F.col("own").eqNullSafe(F.col("source")) & F.col("own_key").eqNullSafe(F.col("key"))
    return (units.join(settled, same, "left")
            .withColumn("copies", F.col("sure") + F.coalesce("up", F.lit(0)))
            .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def _few(targets: DataFrame, bound: int = 10_000) -> bool:
    """Whether there are few enough sources to send their targets to every task."""
    return targets.limit(bound + 1).count() <= bound


def _settle(units: DataFrame, seed: int) -> DataFrame:
    """Round every document's fraction to 0 or 1 by a tree of buckets; returns source, key and up."""
    most = units.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    done, level = None, 0
    unit = "struct<key:struct<doc_id:bigint,size:bigint>,words:double,odds:double,draw:double>"
    while most:
        most = 0 if most <= BUCKET else -(-most // BUCKET)
        draw = lambda salt: F.xxhash64(F.lit(seed), F.lit(level), F.lit(salt), "source", "key")
        doc = F.struct("key", "words", "odds", (F.pmod(draw("draw"), F.lit(1 << 52)) / float(1 << 52)).alias("draw"))
        # The largest documents duel first, so that the one left open at the end is small.
        folded = (units.withColumn("bucket", F.pmod(draw("bucket"), F.lit(max(most, 1))))
                  .groupBy("source", "bucket")
                  .agg(F.sort_array(F.collect_list(F.struct((-F.col("words")).alias("by"), doc.alias("doc")))).alias("docs"))
                  .select("source", F.aggregate(
                      F.transform("docs", lambda x: x["doc"].cast(unit)),
                      F.struct(F.array().cast("array<struct<key:struct<doc_id:bigint,size:bigint>,up:int>>").alias("done"),
                               F.lit(None).cast(unit).alias("open")),
                      _duel).alias("fold")))
        folded = settle(folded)
        some = folded.select("source", F.explode("fold.done").alias("one")).select("source", "one.key", "one.up")
        done = some if done is None else done.union(some)
        units, level = folded.select("source", "fold.open.*"), level + 1
    last = units.select("source", "key", F.round("odds").cast("int").alias("up"))
    return last if done is None else done.union(last)
