"""Mix the sources of a corpus to target weights by Pareto order sampling.

Every source gets a target in words. A source that must give more words than it
has gives whole copies of all its documents first. The rest is drawn: each
document gets a random number, its odds are divided by the odds of being
included, and the documents with the smallest quotients are taken until the
source's words are reached. One more document closes the gap that is left.

Only counts by source and by rank interval are gathered. They settle a border
for each source, so that every row can tell by itself how often it is taken, and
no text is shuffled. Results depend on ids, sizes and the seed alone, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.columns import fresh_name, word_count
from pitchside.session import materialize

#: Rank intervals per source and pass, and passes; the last interval is ordered row by row.
INTERVALS = 1024
PASSES = 2


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Add each source's ``target`` to rows of (source, source_size), one per source.

    Sources in code point order, null last, have the given weights in turn. They
    share ``share`` times all words by weight. No target exceeds ``most`` times the
    source's own words; what is above goes to the others by weight.
    """
    by_name, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limit = F.col("source_size") * F.lit(float(most))
    # Sources reach their limits in the order of limit per weight. The common level
    # of target per weight is the highest that any number of full sources leaves.
    full_first = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.sum("limit").over(full_first) - F.col("limit")
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(full_first) + F.col("weight")
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - full
    return (sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1))
            .withColumn("limit", limit)
            .withColumn("level", left / open_weight)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def _rank(doc_id: str, chance: str, seed: int) -> Column:
    """The quotient of random odds and inclusion odds, as a number from 0 to 1."""
    random = (F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    odds = random / (1 - random) * (1 - F.col(chance)) / F.col(chance)
    return F.when(F.col(chance) > 0, odds / (1 + odds)).otherwise(1.0)


def _borders(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source, the last document that is drawn and the one that closes the gap.

    ``sizes`` has doc_id, source, size, rank, one row per document.
    """
    open_rows = sizes.where("chance > 0")
    cuts = materialize(targets.where("chance > 0").select(
        "source", (F.col("chance") * F.col("source_size")).alias("room"), F.lit(0).cast("long").alias("interval")), "cuts")
    for step in range(1, PASSES + 1):
        scale = float(INTERVALS ** step)
        inside = _by_source(open_rows, cuts).where(
            F.floor(F.col("rank") * F.lit(scale / INTERVALS)) == F.col("interval"))
        words = (inside.groupBy("source", "room", F.floor(F.col("rank") * F.lit(scale)).alias("interval"))
                 .agg(F.sum("size").alias("words")))
        in_order = Window.partitionBy("source").orderBy("interval")
        cuts = materialize(
            words.withColumn("until", F.sum("words").over(in_order)).where("until > room")
            .groupBy("source").agg(F.min(F.struct("interval", (F.col("room") - F.col("until") + F.col("words")).alias("room"))).alias("cut"))
            .select("source", "cut.room", "cut.interval"), "cuts")
    edge = F.col("interval") / F.lit(scale)
    last = (_by_source(open_rows, cuts).where(F.floor(F.col("rank") * F.lit(scale)) == F.col("interval"))
            .withColumn("until", F.sum("size").over(Window.partitionBy("source").orderBy("rank", "doc_id")))
            .where("until <= room").groupBy("source")
            .agg(F.max(F.struct("rank", "doc_id")).alias("last"), F.max("until").alias("drawn")))
    borders = materialize(cuts.join(last, cuts["source"].eqNullSafe(last["source"]), "left").select(
        cuts["source"], F.coalesce("last.rank", edge).alias("last_rank"), F.col("last.doc_id").alias("last_id"),
        (F.col("room") - F.coalesce("drawn", F.lit(0))).alias("gap")), "borders")
    off = F.abs(F.col("size") - F.col("gap"))
    closing = (_by_source(open_rows, borders).where(~_is_drawn("doc_id") & (off < F.col("gap")))
               .groupBy("source").agg(F.min(F.struct(off, "rank", "doc_id"))["doc_id"].alias("closing_id")))
    closing = materialize(closing, "closing")
    return borders.join(closing, borders["source"].eqNullSafe(closing["source"]), "left").select(borders["*"], "closing_id")


def _by_source(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Join one row per source; written tables are small enough to be broadcast, as Spark can see."""
    key = fresh_name("source")
    facts = facts.withColumnRenamed("source", key)
    return rows.join(facts, F.col("source").eqNullSafe(F.col(key))).drop(key)


def _is_drawn(doc_id: str) -> Column:
    return F.coalesce((F.col("rank") < F.col("last_rank"))
                      | ((F.col("rank") == F.col("last_rank")) & (F.col(doc_id) <= F.col("last_id"))), F.lit(False))


def _take(rows: DataFrame, shares: DataFrame, seed: int, doc_id: str = "doc_id") -> DataFrame:
    """Add each row's share of its source and ``copies``, how often the mix takes it. No row moves."""
    extra = _is_drawn(doc_id) | F.coalesce(F.col(doc_id) == F.col("closing_id"), F.lit(False))
    return (_by_source(rows, shares).withColumn("rank", _rank(doc_id, "chance", seed))
            .withColumn("copies", F.col("whole") + extra.cast("long")))


def _shares(sizes: DataFrame, weights: Sequence[float], share: float, most: float, seed: int) -> DataFrame:
    """One row per source: its target, the whole copies of all its documents, and its borders in the draw."""
    totals = materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "totals")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = materialize(
        source_targets(totals, weights, share, most).withColumn("whole", F.floor(ratio + 1e-12))
        .withColumn("chance", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
        .withColumn("chance", F.when(F.col("chance") > 1e-9, F.col("chance")).otherwise(0.0)), "targets")
    ranked = _by_source(sizes, targets).withColumn("rank", _rank("doc_id", "chance", seed))
    borders = _borders(ranked.select("doc_id", "source", "size", "chance", "rank"), targets)
    return materialize(targets.join(borders, targets["source"].eqNullSafe(borders["source"]), "left")
                       .select(targets["*"], "last_rank", "last_id", "closing_id"), "shares")


def draw(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
         seed: int = 1, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies.

    Sizes are words; a null text has none. Sources without any words give nothing.
    Rows that share an id are drawn together.
    """
    sizes = materialize(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                                    word_count(text).alias("size")), "sizes")
    return _take(sizes, _shares(sizes, weights, share, most, seed), seed).select(
        "doc_id", "source", "size", "source_size", "target", "copies")


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        seed: int = 1, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mixed corpus: every row as often as ``draw`` takes it, with all its columns."""
    sizes = materialize(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                                    word_count(text).alias("size")), "sizes")
    whole_row = fresh_name("row")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias(whole_row),
                       F.col(doc_id).alias("doc_id"), F.col(source).alias("source"))
    return (_take(rows, _shares(sizes, weights, share, most, seed), seed)
            .select(whole_row, F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))))
            .select(f"{whole_row}.*"))
