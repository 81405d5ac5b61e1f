"""Input tables of captured traffic, read once per job with pruning left to Catalyst."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.session import allow_repeated_keys, handle_long_documents

INPUT_TABLES = (
    "tournaments",
    "month_overrides",
    "run_requests",
    "captures",
    "network_log",
    "response_bodies",
    "object_listing",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_source(root: str, name: str) -> str:
    """A path pattern matching the table's files, stored as one file or as a folder.

    Streaming file sources need a pattern or folder to watch for new files.
    """
    return f"{root.rstrip('/')}/{name}.parquet*"


@dataclass(frozen=True)
class Inputs:
    """The captured-traffic tables a job reads.

    DataFrames are lazy, so holding all of them costs nothing; each job's plan
    only scans the columns and rows it uses.
    """

    spark: SparkSession
    tournaments: DataFrame
    month_overrides: DataFrame
    run_requests: DataFrame
    captures: DataFrame
    network_log: DataFrame
    response_bodies: DataFrame
    object_listing: DataFrame
    root: str

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Inputs":
        allow_repeated_keys(spark)
        handle_long_documents(spark)
        return cls(spark=spark, root=root, **{name: read_table(spark, root, name) for name in INPUT_TABLES})

    def files(self, name: str) -> DataFrame:
        """The files of a table: (path, size, modified). They are listed, not read."""
        listed = (self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
                  .load(f"{self.root.rstrip('/')}/{name}.parquet"))
        return listed.select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modified"))

    def read_files(self, name: str, paths: list[str]) -> DataFrame:
        """The rows of some files of a table."""
        whole = getattr(self, name)
        return self.spark.read.schema(whole.schema).parquet(*paths) if paths else whole.limit(0)
