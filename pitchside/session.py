"""Session helpers: a tuned SparkSession for local use, and lineage cutting.

Intermediate results that several later stages read are written once as
Parquet tables under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) and read back. That computes each stage once, cuts
the lineage (a lost executor never re-runs the upstream parse), and gives the
optimizer real statistics for the next joins.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import VariantType

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Compressed documents that one task reads: a few seconds of work, so that cores finish at about the same time.
DOCUMENT_TASK_SIZE = "2m"
# Least bytes that a task reads from a shuffle where each row holds or meets a long list to parse.
LIST_TASK_SIZE = "64k"
# Texts that are sent to a Python worker at a time.
TEXT_BATCH_SIZE = "4m"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "pitchside",
                  driver_memory: str | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    UTC session time (kick-offs and run clocks are UTC instants), AQE with
    partition coalescing and skew-join splitting (one tournament and one
    beacon URL are hot), and no UI server. ``checkpoint_dir`` is only used
    when the session has no checkpoint folder yet.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        ensure_work_dir(spark, checkpoint_dir)
    return spark


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let the session read JSON objects that repeat a key, as browsers do: the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def handle_long_documents(spark: SparkSession) -> None:
    """Let the session store and read rows that each hold a document of up to megabytes.

    Variants are stored whole. Spark would else hold back thousands of documents in each task to split them
    into typed columns, and put them together again on reading, which takes longer than to parse them.
    Readers hold a few hundred rows at a time in place of thousands.
    """
    spark.conf.set("spark.sql.variant.inferShreddingSchema", "false")
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", "256")


def handle_long_texts(spark: SparkSession) -> None:
    """Send workers texts in batches of a few megabytes.

    A batch else has 10,000 rows, however long they are. Executor and worker each hold several copies of it.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", TEXT_BATCH_SIZE)


@contextmanager
def task_sizes(spark: SparkSession, least: str | None = None, usual: str | None = None) -> Iterator[None]:
    """Bytes that tasks read from a shuffle, at least and usually, for work that takes longer than its bytes suggest."""
    sizes = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": least,
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": usual}
    before = {name: spark.conf.get(name, None) for name, size in sizes.items() if size is not None}
    for name in before:
        spark.conf.set(name, sizes[name])
    try:
        yield
    finally:
        for name, size in before.items():
            if size is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, size)


def work_dir(spark: SparkSession) -> str | None:
    """The shared folder for intermediate tables: the session's checkpoint folder.

    A local-mode session without one (a single machine, as in tests) gets a
    fresh temporary folder; on a cluster the folder must be configured, since
    a machine-local folder is not visible to other executors.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return ensure_work_dir(spark, tempfile.mkdtemp(prefix="pitchside-"))
    return None


def ensure_work_dir(spark: SparkSession, fallback: str) -> str:
    """The session's checkpoint folder, setting ``fallback`` only when none is set."""
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared work folder for one result."""
    root = work_dir(spark)
    if root is None:
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    return f"{root}/pitchside/{uuid.uuid4().hex}/{name}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows are written as a Parquet table under the shared work folder and
    read back (one pass, survives executor loss). Tables of documents (variants)
    are compressed more tightly, and made by more and smaller tasks.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    documents = any(isinstance(field.dataType, VariantType) for field in df.schema.fields)
    with task_sizes(spark, usual=DOCUMENT_TASK_SIZE if documents else None):
        df.write.parquet(path, compression="zstd" if documents else None)
    return spark.read.parquet(path)
