"""Streaming jobs end with the batch results, and a restart adds nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitchside import jobs
from pitchside.functions.columns import LIVE
from pitchside.operators import live_pages as lp
from pitchside.plans.replay import Replay
from pitchside.session import scratch_path
from pitchside.sources.inputs import Inputs, read_table, table_source
from pitchside.streaming import jobs as st

from .conftest import table_dir


def _rows(df):
    return sorted(df.collect(), key=repr)


def test_stream_flatten_equals_batch_flatten(spark):
    root = table_dir("odd")
    assert _rows(jobs.stream_flatten_network_log(spark, root)) == _rows(jobs.flatten_network_log(spark, root))


def test_restart_from_checkpoint_repeats_nothing(spark):
    root = table_dir("sf0.001")
    schema = read_table(spark, root, "network_log").schema
    out = scratch_path(spark, "flat")
    for _ in range(2):
        stream = st.stream_of(spark, table_source(root, "network_log"), schema)
        st.flatten_log_stream(stream, out, out + "_checkpoint")
    assert _rows(st.flattened_log(spark, out)) == _rows(jobs.flatten_network_log(spark, root))


def test_replayed_batch_replaces_its_output(spark):
    root = table_dir("sf0.001")
    flat = jobs.flatten_network_log(spark, root)
    out = scratch_path(spark, "flat")
    from pitchside.streaming.batches import append_new
    log = Inputs.load(spark, root).network_log
    from pitchside.operators.network_log import flatten_network_log
    append_new(flatten_network_log(log), 0, out, ["capture_id", "seq"])
    append_new(flatten_network_log(log), 0, out, ["capture_id", "seq"])
    append_new(flatten_network_log(log), 1, out, ["capture_id", "seq"])
    assert st.flattened_log(spark, out).count() == flat.count()


def test_live_page_outcomes_equal_batch_outcomes(spark):
    root = table_dir("odd")
    streamed = jobs.stream_live_page_outcomes(spark, root)
    r = Replay(Inputs.load(spark, root))
    visits = r.inputs.captures.where(F.col("step") == "events").select("capture_id", "visited_url")
    batch = lp.live_page_outcomes(visits, r.target_urls(LIVE), r.live_documents.drop("doc")).select(
        "capture_id", "visited_url", F.coalesce("reason", F.lit("ok")).alias("outcome"))
    got = {(x.capture_id, x.visited_url, x.outcome) for x in streamed.collect()}
    want = {(x.capture_id, x.visited_url, x.outcome) for x in batch.collect()}
    assert got == want
    assert streamed.count() == visits.count()


def _write_part(df, folder, name):
    df.coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def test_outcomes_settle_whatever_the_arrival_order(spark):
    root = table_dir("odd")
    inputs = Inputs.load(spark, root)
    src = scratch_path(spark, "arrivals")
    even, odd = F.col("capture_id") % 2 == 0, F.col("capture_id") % 2 == 1
    # First wave: all visits, bodies of even captures, log of odd captures.
    _write_part(inputs.captures, src, "captures")
    _write_part(inputs.response_bodies.where(even), src, "response_bodies")
    _write_part(inputs.network_log.where(odd), src, "network_log")
    out = scratch_path(spark, "live_outcomes")

    def drain():
        streams = [st.stream_of(spark, f"{src}/{name}", read_table(spark, root, name).schema, files_per_batch=1)
                   for name in ("captures", "network_log", "response_bodies")]
        st.live_outcomes_stream(st.live_outcome_inputs(*streams), out, out + "_checkpoint")

    drain()
    # Second wave after a restart: the rest of the log and bodies, plus the log again (repeats).
    _write_part(inputs.network_log.where(even), src, "network_log")
    _write_part(inputs.response_bodies.where(odd), src, "response_bodies")
    _write_part(inputs.network_log, src, "network_log")
    drain()
    r = Replay(inputs)
    visits = inputs.captures.where(F.col("step") == "events").select("capture_id", "visited_url")
    batch = lp.live_page_outcomes(visits, r.target_urls(LIVE), r.live_documents.drop("doc")).select(
        "capture_id", F.coalesce("reason", F.lit("ok")).alias("outcome"))
    got = {(x.capture_id, x.outcome) for x in st.live_outcomes(spark, out).collect()}
    assert got == {(x.capture_id, x.outcome) for x in batch.collect()}


def test_late_repeats_are_dropped_across_batches(spark):
    root = table_dir("sf0.001")
    log = Inputs.load(spark, root).network_log
    src = scratch_path(spark, "arrivals")
    _write_part(log, src, "network_log")
    _write_part(log.where(F.col("seq") % 3 == 0), src, "network_log")
    out = scratch_path(spark, "flat")
    stream = st.stream_of(spark, f"{src}/network_log", log.schema, files_per_batch=1)
    st.flatten_log_stream(stream, out, out + "_checkpoint")
    assert _rows(st.flattened_log(spark, out)) == _rows(jobs.flatten_network_log(spark, root))


def test_window_counts_include_late_entries_once(spark):
    root = table_dir("odd")
    inputs = Inputs.load(spark, root)
    src = scratch_path(spark, "arrivals")
    late = F.col("timestamp") < inputs.network_log.agg(F.expr("percentile(timestamp, 0.5)")).first()[0]
    # Later event times first, earlier ones after, then everything again.
    _write_part(inputs.network_log.where(~late), src, "network_log")
    _write_part(inputs.network_log.where(late), src, "network_log")
    _write_part(inputs.network_log, src, "network_log")
    out = scratch_path(spark, "counts")
    stream = st.stream_of(spark, f"{src}/network_log", inputs.network_log.schema, files_per_batch=1)
    st.response_counts_stream(stream, inputs.captures, out, out + "_checkpoint")
    assert _rows(st.response_counts(spark, out)) == _rows(jobs.stream_response_counts(spark, root))
