"""Exactly-once micro-batch appends for Structured Streaming jobs.

Streamed captures can repeat entries long after the first copy (a re-uploaded
log tail), so de-duplication cannot rely on a watermark. Instead of keeping
every key in streaming state, each micro-batch is appended to a table
partitioned by ``batch_id``, after removing keys that earlier batches already
stored: the output table is the de-duplication state. A batch that is replayed
after a restart rewrites only its own ``batch_id`` partition (dynamic
overwrite) and compares only with earlier batches, so output has neither gaps
nor repeats.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"


def stored_batches(spark, path: str, schema: StructType) -> DataFrame | None:
    """The table at ``path`` read with its known schema, or None if never written."""
    full = StructType([f for f in schema.fields if f.name != BATCH] + [StructField(BATCH, LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_new(batch: DataFrame, batch_id: int, path: str, key: list[str]) -> DataFrame:
    """Append the batch's rows whose key no earlier batch stored; return what was appended.

    Repeats inside the batch are dropped too. Only the key columns of earlier
    batches are read, from the partitions before this batch.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates(key)
    prior = stored_batches(spark, path, rows.schema)
    if prior is not None:
        earlier = prior.where(F.col(BATCH) < batch_id)
        # Only earlier rows within this batch's range of the leading key can
        # match; the range reaches the Parquet reader, whose row-group
        # statistics then skip most of the history.
        low, high = batch.agg(F.min(key[0]), F.max(key[0])).first()
        if low is None:
            earlier = earlier.limit(0)
        else:
            earlier = earlier.where(F.col(key[0]).between(low, high))
        rows = rows.join(earlier.select(*key).distinct(), key, "left_anti")
    overwrite_batch(rows.sortWithinPartitions(*key), batch_id, path)
    return stored_batches(spark, path, rows.schema).where(F.col(BATCH) == batch_id).drop(BATCH)


def overwrite_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Store ``rows`` as the output of one batch, replacing a replayed batch's output."""
    (rows.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def read_all(spark, path: str, schema) -> DataFrame:
    """Everything stored so far, without the batch column; empty if nothing was stored."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    stored = stored_batches(spark, path, schema)
    if stored is None:
        return spark.createDataFrame([], schema)
    return stored.drop(BATCH)
