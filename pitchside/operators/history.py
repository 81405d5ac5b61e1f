"""Run history helpers: run order, first producers, and versions valid as of a run.

Runs are ordered by ``run_key = (as_of, run_id)``. A step stores an item in a
run when the run is forced or no earlier run stored it; the first run that
produces an item always stores it, so "stored before run r" is the same as
"first produced before r". That turns the replay of every run into
aggregates and joins without a loop over runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.session import materialize


def first_key(df: DataFrame, keys: list[str], name: str, order: str = "run_key") -> DataFrame:
    """Per key, the smallest run key that produced it."""
    return df.groupBy(*keys).agg(F.min(order).alias(name))


def with_validity(versions: DataFrame, keys: list[str], order: str = "run_key") -> DataFrame:
    """Adds ``valid_to``: the next version's run key (null for the newest).

    A version stored by run v is the one a run r sees when
    ``v <= r < valid_to``. Windows are per item key, over its versions only.
    A run that stored the same values again makes no new version, so that
    lookups meet as many versions as there were changes, not as many as runs.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    values = F.struct(*(c for c in versions.columns if c not in (*keys, order)))
    changed = versions.withColumn("_before", F.lag(values).over(w)).where(~F.col("_before").eqNullSafe(values)).drop("_before")
    return changed.withColumn("valid_to", F.lead(order).over(w))


def valid_at(version_key: Column, valid_to: Column, at: Column) -> Column:
    """The version is the one seen at run key ``at``."""
    return (version_key <= at) & (valid_to.isNull() | (at < valid_to))


def valid_before(version_key: Column, valid_to: Column, at: Column) -> Column:
    """The version is the newest one that a run earlier than run key ``at`` stored."""
    return (version_key < at) & (valid_to.isNull() | (at <= valid_to))


def global_rank(df: DataFrame, order: list[str], name: str, partitions: int | None = None) -> DataFrame:
    """1-based rank of every row by ``order`` without funnelling rows into one task.

    Rows are range-partitioned and sorted by the order; inside a partition,
    ``monotonically_increasing_id`` numbers rows in that sorted order (its low
    bits are the row's position), so no window or second shuffle is needed.
    Each row is then shifted by the row count of all earlier partitions; only
    the per-partition counts (one row per partition) meet in one place.
    ``order`` must identify rows uniquely for ranks to be deterministic.
    """
    # Without a fixed count, adaptive execution sizes the range partitions; the
    # partition id and the row id both follow the final partitions.
    spread = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = materialize(
        spread.sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33)),
        "ranked")
    counts = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_local") + F.col("_offset") + 1)
        .drop("_part", "_local", "_offset")
    )
