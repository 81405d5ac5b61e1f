"""Stored tables: run-partitioned Parquet, SQL over named views, and JDBC.

A stored table lives under ``<root>/raw/<table>/run_id=<id>/``. Every run writes
its rows as its own partition; writing a run again replaces only that run's
partition (dynamic partition overwrite), so a restarted run never duplicates
rows and never touches other runs. ``run_id`` is always read back as text:
``007`` stays ``007``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from pitchside.session import materialize, task_sizes

RUN_COLUMN = "run_id"
# True in the only row of a partition that a rerun has emptied; other files lack the column.
EMPTIED = "_emptied"


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/raw/{table}"


def write_run_partition(df: DataFrame, root: str, table: str, run_id: str | None = None,
                        runs: DataFrame | None = None) -> None:
    """Write rows as run partitions of ``table``; each written run replaces its partition.

    With ``run_id`` every row is stamped with that run; otherwise the rows keep
    their own ``run_id`` column, and one write stores the partitions of all the
    runs present (one task set, one commit). An empty input writes nothing, so
    it never creates a partition folder. Other runs' partitions are untouched.

    ``runs`` lists the runs (run_id) whose result ``df`` is. Those that stored
    rows before and have none now get a partition that reads as empty.
    """
    if run_id is not None:
        df = df.withColumn(RUN_COLUMN, F.lit(run_id))
    if runs is None:
        return _overwrite(df, root, table)
    before = materialize(_partition_files(df.sparkSession, root, table).join(runs, RUN_COLUMN, "left_semi"), "stored_before")
    _overwrite(df, root, table)
    if not before.isEmpty():
        # Runs whose old files are still there got no rows from this write.
        emptied = materialize(_partition_files(df.sparkSession, root, table).join(before, [RUN_COLUMN, "file"], "left_semi")
                              .select(RUN_COLUMN).distinct().withColumn(EMPTIED, F.lit(True)), "emptied")
        _overwrite(emptied, root, table)


def _partition_files(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The files (run_id, file) behind a table's rows."""
    return scan_run_partitions(spark, root, table, StructType([])).select(RUN_COLUMN, F.input_file_name().alias("file")).distinct()


def _overwrite(df: DataFrame, root: str, table: str) -> None:
    # Few files a run, and several tasks for a very large one. A partition takes a while to write however few
    # bytes it has, and Spark would put thousands of small runs into one task.
    with task_sizes(df.sparkSession, least="1k"):
        (df.hint("rebalance", RUN_COLUMN).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(RUN_COLUMN)
         .parquet(table_path(root, table)))


def _with_run_column(schema: StructType) -> StructType:
    fields = [f for f in schema.fields if f.name != RUN_COLUMN]
    return StructType(fields + [StructField(RUN_COLUMN, StringType(), True)])


def scan_run_partitions(spark: SparkSession, root: str, table: str, schema: StructType) -> DataFrame:
    """Every run partition of ``table`` as one relation, ``run_id`` read from folder names as text.

    The declared schema stops partition-value inference (which would read
    ``run_id=007`` as the number 7). A table that has never been written reads
    as an empty DataFrame of that schema; any other error propagates.
    """
    full = _with_run_column(schema)
    try:
        marked = StructType([StructField(EMPTIED, BooleanType(), True), *full.fields])
        return spark.read.schema(marked).parquet(table_path(root, table)).where(F.col(EMPTIED).isNull()).drop(EMPTIED)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], full)
        raise


def stored_schema(spark: SparkSession, root: str, table: str, declared: StructType) -> StructType:
    """The declared columns of a table, and all others that its partitions hold."""
    try:
        stored = spark.read.option("mergeSchema", "true").parquet(table_path(root, table)).schema
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return declared
    known = {f.name.lower() for f in declared.fields} | {RUN_COLUMN, EMPTIED}
    return StructType([*declared.fields, *(f for f in stored.fields if f.name.lower() not in known)])


class StoredTables:
    """Caller SQL over stored tables registered as named temporary views.

    ``refresh()`` re-registers every view; call it after each write so the
    next query sees the new partitions. A view has the declared columns and all
    others that were stored. Parameters are always bound by name, never pasted
    into the SQL text.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType],
                 extra: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.schemas = schemas
        self.extra = extra or {}
        self.refresh()

    def refresh(self) -> None:
        for name, schema in self.schemas.items():
            schema = stored_schema(self.spark, self.root, name, schema)
            scan_run_partitions(self.spark, self.root, name, schema).createOrReplaceTempView(name)
        for name, df in self.extra.items():
            df.createOrReplaceTempView(name)

    def write(self, df: DataFrame, table: str, run_id: str | None = None) -> None:
        write_run_partition(df, self.root, table, run_id)
        self.refresh()

    def read_sql(self, query: str, args: dict | None = None) -> DataFrame:
        """All rows of the query."""
        return self.spark.sql(query, args=args or {})

    def fetch_one(self, query: str, args: dict | None = None):
        """The first row of the query, or None."""
        return self.read_sql(query, args).first()

    def execute(self, query: str, args: dict | None = None) -> None:
        """Run a statement for its effect; no result."""
        self.read_sql(query, args).collect()


# ---- JDBC ---------------------------------------------------------------------

JDBC_MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}


def jdbc_write(df: DataFrame, url: str, table: str, if_exists: str = "append",
               properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Write a DataFrame to a warehouse table; ``if_exists`` is append, replace or fail.

    Each task writes its own partition in batches; repartition beforehand to
    bound the number of concurrent database connections.
    """
    if if_exists not in JDBC_MODES:
        raise ValueError(f"if_exists must be one of {sorted(JDBC_MODES)}")
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=JDBC_MODES[if_exists], properties=props)


def jdbc_read(spark: SparkSession, url: str, query: str | None = None, table: str | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              properties: dict | None = None) -> DataFrame:
    """Read a query result or a table over JDBC.

    For a large table, give ``partition_column`` with bounds and a partition
    count: each task then reads one range of that numeric column in parallel.
    A free-form ``query`` is read by one task.
    """
    props = dict(properties or {})
    if partition_column is not None:
        if table is None:
            raise ValueError("a split read needs a table, not a query")
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in props.items():
        reader = reader.option(key, value)
    if query is not None:
        return reader.option("query", query).load()
    return reader.option("dbtable", table).load()
