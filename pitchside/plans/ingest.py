"""Incremental ingest: store what every run's seasons, matches and events steps produce.

The replay (:class:`~pitchside.plans.replay.Replay`) decides, for all new runs
at once, what each step of each run stores, given what earlier runs stored.
This module reads that starting state, takes only the new runs' captures, and
writes: one write per stored table covering every new run, each as its own
``run_id`` partition (dynamic overwrite, so re-running a run replaces exactly its
partitions), then the match documents. ``season_matches`` is
written after ``monthly_matches``, because a stored month is what the next
ingest reads as done.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
    VariantType,
)

from pitchside.functions.columns import run_key
from pitchside.operators import fixture_feeds as ff
from pitchside.operators import network_log as nl
from pitchside.plans import reports
from pitchside.plans.replay import Replay, StoredState, resolve_runs
from pitchside.session import materialize
from pitchside.sources.documents import write_match_documents
from pitchside.sources.inputs import Inputs
from pitchside.sources.tables import scan_run_partitions, write_run_partition


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, type_(), True) for name, type_ in fields])


SEASONS = _schema(("id", StringType), ("url", StringType), ("season_prefix", StringType),
                  ("tournament_prefix", StringType), ("tournament_name", StringType),
                  ("start_year", IntegerType), ("created_ts", TimestampType))
SEASON_MATCHES = _schema(("match_id", LongType), ("match_path", StringType), ("match_url", StringType),
                         ("date", StringType), ("season_id", StringType), ("created_ts", TimestampType))
# The fixed part of monthly_matches; feed keys add further columns.
MONTHLY_MATCHES = _schema(("capture_id", LongType), ("date", StringType), ("pos", IntegerType),
                          ("id", LongType), ("starttime", StringType), ("season_id", StringType),
                          ("created_ts", TimestampType))
SCRAPE_RUNS = _schema(("scrape_run_id", StringType), ("tournaments", StringType), ("season_id", StringType),
                      ("date", StringType), ("match_id", LongType), ("match_path", StringType),
                      ("is_scrapped", BooleanType), ("status", StringType), ("reason", StringType),
                      ("created_ts", TimestampType))

MATCH_DOCUMENTS = _schema(("match_path", StringType), ("created_ts", TimestampType), ("doc", VariantType))

STORED_SCHEMAS = {
    "seasons": SEASONS,
    "season_matches": SEASON_MATCHES,
    "monthly_matches": MONTHLY_MATCHES,
    "scrape_runs": SCRAPE_RUNS,
}

#: Tables whose files are read once, by the ingest that first finds them.
GROWING_TABLES = ("network_log", "response_bodies")
TAKEN_FILES = _schema(("path", StringType), ("size", LongType), ("modified", TimestampType), ("table", StringType))
INGESTED_RUNS = _schema(("attempt", IntegerType), ("as_of", TimestampType))


def step_rows(r: Replay) -> dict[str, DataFrame]:
    """Rows that the three steps store in their tables, with their ``run_id``, in write order."""
    return {
        "seasons": r.seasons_step.select(*SEASONS.fieldNames(), "run_id"),
        "monthly_matches": monthly_rows(r),
        "season_matches": r.matches_step.select(*SEASON_MATCHES.fieldNames(), "run_id"),
        "scrape_runs": reports.scrape_runs_audit(r).withColumn("run_id", F.col("scrape_run_id")),
    }


def stored_rows(r: Replay) -> dict[str, DataFrame]:
    """Rows each stored table receives, with their ``run_id``, in write order."""
    captures_run = r.inputs.captures.select("capture_id", "run_id")
    return {
        **step_rows(r),
        "match_documents": reports.saved_documents(r),
        "rejects": reports.rejected_rows(r).join(captures_run, "capture_id", "left"),
        "log_quarantine": nl.unparseable_entries(r.inputs.network_log).join(captures_run, "capture_id", "left"),
    }


def monthly_rows(r: Replay) -> DataFrame:
    """Monthly fixtures as they are stored: feed values as text, since a key's type may change between ingests."""
    columns = ff.monthly_columns(ff.feed_key_inventory(r.fixtures))
    return r.monthly_matches_step({name: ff.FeedColumn("string", column.keys) for name, column in columns.items()})


def _starting_state(spark: SparkSession, root: str, new: DataFrame) -> StoredState:
    """What all runs but the ``new`` ones have stored, copied before anything is overwritten."""
    def rows(table: str, *columns: str) -> DataFrame:
        stored = scan_run_partitions(spark, root, table, STORED_SCHEMAS[table]).join(new.select("run_id"), "run_id", "left_anti")
        if table == "scrape_runs":
            stored = stored.where("is_scrapped")
        return materialize(stored.select(*columns, run_key(F.col("created_ts"), F.col("run_id")).alias("run_key")), f"stored_{table}")

    return StoredState(
        seasons=rows("seasons", "tournament_name", "id", "url", "season_prefix", "start_year"),
        season_matches=rows("season_matches", *SEASON_MATCHES.fieldNames()),
        monthly_matches=rows("monthly_matches", "id", "starttime", "date", "season_id"),
        saved_documents=rows("scrape_runs", "match_path"))


class Intake:
    """What one ingest takes from the tables that grow with every visit: new files, and rows that waited.

    An ingest reads each file once. Rows that no ingested run has used yet, since
    their capture or their run isn't known so far, are written to a waiting table,
    where the next ingest finds them. Waiting rows have two slots that take turns,
    so an ingest that breaks off leaves the rows of the last complete one alone.
    """

    def __init__(self, inputs: Inputs, root: str):
        self.inputs, self.root = inputs, root
        taken = materialize(scan_run_partitions(inputs.spark, root, "taken_files", TAKEN_FILES), "taken_files")
        self.number = 1 + int(taken.agg(F.max(F.col("run_id").cast("int"))).first()[0] or 0)
        self.files = {name: materialize(inputs.files(name).join(taken.where(F.col("table") == name), ["path", "size", "modified"], "left_anti"),
                                        "new_files") for name in GROWING_TABLES}

    def rows(self, name: str) -> DataFrame:
        """Rows of new files, and those that wait."""
        schema = getattr(self.inputs, name).schema
        waiting = scan_run_partitions(self.inputs.spark, self.root, f"waiting_{name}", schema).where(F.col("run_id") == self._slot(self.number - 1))
        # Only the names of files that came in since the last ingest are gathered, as any read of them does.
        return self.inputs.read_files(name, [f.path for f in self.files[name].select("path").collect()]).unionByName(waiting.drop("run_id"))

    def finish(self, used: DataFrame) -> None:
        """Keep the rows of all captures but the ``used`` ones (capture_id) for later, then note the files as taken."""
        spark, slot = self.inputs.spark, self._slot(self.number)
        for name in GROWING_TABLES:
            rows = self.rows(name)
            left = materialize(rows.select("capture_id").distinct().join(used, "capture_id", "left_anti"), "waiting_captures")
            rows = rows.where(_in_range_of(left)).join(left, "capture_id", "left_semi")
            write_run_partition(rows.withColumn("run_id", F.lit(slot)), self.root, f"waiting_{name}",
                                runs=spark.createDataFrame([(slot,)], "run_id string"))
        files = reduce(DataFrame.unionByName, (found.withColumn("table", F.lit(name)) for name, found in self.files.items()))
        write_run_partition(files, self.root, "taken_files", run_id=str(self.number))

    @staticmethod
    def _slot(number: int) -> str:
        return f"slot-{number % 2}"


def _in_range_of(captures: DataFrame) -> Column:
    """Whether a capture id lies between the smallest and largest of ``captures``: skips whole parts of the files."""
    low, high = captures.agg(F.min("capture_id"), F.max("capture_id")).first()
    return F.col("capture_id").between(low, high) if low is not None else F.lit(False)


def _inputs_of(inputs: Inputs, intake: Intake, runs: DataFrame) -> Inputs:
    """The runs' own requests, captures, log entries and bodies; entries of unknown captures stay in the log."""
    runs = runs.select("run_id")
    captures = materialize(inputs.captures.join(runs, "run_id", "left_semi"), "captures")
    others = inputs.captures.join(runs, "run_id", "left_anti").select("capture_id")
    return replace(
        inputs, run_requests=inputs.run_requests.join(runs, "run_id", "left_semi"), captures=captures,
        network_log=intake.rows("network_log").join(others, "capture_id", "left_anti"),
        response_bodies=intake.rows("response_bodies").where(_in_range_of(captures))
        .join(captures.select("capture_id"), "capture_id", "left_semi"))


def ingest_runs(inputs: Inputs, root: str, before: dt.datetime | None = None) -> Replay | None:
    """Store all runs that ``root`` doesn't hold yet, starting from what it holds; None if there are none.

    A run counts as stored with the attempt that was ingested. A later attempt is
    a new run that replaces the partitions of the earlier one. With ``before``,
    only runs whose clock is earlier take part. Returns the replay of the new runs.

    Documents go to ``<root>/documents/<match_path>/events.json``; tables to
    ``<root>/raw/<table>/run_id=…``. The lists of ingested runs and of files taken
    are written last, so an ingest that broke off is done again as a whole.
    Log entries and bodies are read from files that no earlier ingest took. Those
    that come in after their run was stored aren't used.
    """
    spark = inputs.spark
    runs = resolve_runs(inputs.run_requests, inputs.tournaments)
    if before is not None:
        runs = runs.where(F.col("as_of") < F.lit(before))
    done = scan_run_partitions(spark, root, "ingested_runs", INGESTED_RUNS).select("run_id", "attempt")
    new = materialize(runs.join(done, ["run_id", "attempt"], "left_anti")
                      .select("run_id", F.col("attempt").cast("int").alias("attempt"), "as_of"), "new_runs")
    if new.isEmpty():
        return None
    intake = Intake(inputs, root)
    r = Replay(_inputs_of(inputs, intake, new), stored=_starting_state(spark, root, new))
    for table, rows in stored_rows(r).items():
        write_run_partition(rows, root, table, runs=new)
    write_match_documents(reports.final_documents(r), f"{root.rstrip('/')}/documents")
    write_run_partition(new, root, "ingested_runs")
    stored = scan_run_partitions(spark, root, "ingested_runs", INGESTED_RUNS).select("run_id", F.col("attempt").alias("stored_attempt"))
    intake.finish(used=inputs.captures.join(stored, "run_id").where("attempt <= stored_attempt").select("capture_id"))
    return r


def stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that runs have saved, the newest of each match path, as :mod:`pitchside.plans.match_data` reads them."""
    rows = scan_run_partitions(spark, root, "match_documents", MATCH_DOCUMENTS)
    # The newest row is chosen before any document is read.
    newest = rows.groupBy("match_path").agg(F.max(run_key(F.col("created_ts"), F.col("run_id"))).alias("k"))
    return rows.join(newest.select("match_path", F.col("k.as_of").alias("created_ts"), "k.run_id"), ["match_path", "created_ts", "run_id"])


def stored_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored per table and run."""
    tables = {**STORED_SCHEMAS, "rejects": StructType([]), "log_quarantine": StructType([])}
    counts = [scan_run_partitions(spark, root, table, schema).groupBy("run_id").agg(F.count("*").alias("rows"))
              .select(F.lit(table).alias("table"), "run_id", "rows") for table, schema in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def incremental_ingest(inputs: Inputs, root: str) -> DataFrame:
    """Store every run that is new to ``root``; returns the rows stored per table and run."""
    ingest_runs(inputs, root)
    return stored_counts(inputs.spark, root)


def added_items(r: Replay) -> DataFrame:
    """What a replay's runs stored: (run_id, item, path, created_ts) for seasons, matches and documents."""
    parts = {
        "season": r.seasons_step.withColumnRenamed("season_prefix", "path"),
        "match": r.matches_step.withColumnRenamed("match_path", "path"),
        "document": r.saved.select("run_id", F.col("match_path").alias("path"), F.col("as_of").alias("created_ts")),
    }
    return reduce(DataFrame.unionByName, (
        rows.select("run_id", F.lit(item).alias("item"), "path", "created_ts").distinct() for item, rows in parts.items()))
