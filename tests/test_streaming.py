"""Streams equal their batch counterparts, also when rows arrive late and after a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import canonical
from feedlab.plans import monitoring_jobs
from feedlab.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA
from feedlab.sources.tables import ensure_table
from feedlab.streaming import buckets as bk
from feedlab.streaming import ingest
from feedlab.streaming import jobs as stream_jobs
from feedlab.streaming.sources import read_stream, unified_actions

BOUNDS = ["2025-01-01", "2025-03-01", "2025-05-01", "2025-07-01"]


def land_chunk(spark, data_dir, landing, i):
    """Write arrival chunk ``i`` (by received_at) of both logs as new files."""
    lo, hi = BOUNDS[i], BOUNDS[i + 1]
    cond = (F.col("received_at") >= F.lit(lo).cast("timestamp_ntz")) & (
        F.col("received_at") < F.lit(hi).cast("timestamp_ntz")
    )
    for name, folder in (("feed_actions", "feed"), ("message_actions", "messages")):
        df = spark.read.parquet(f"{data_dir}/{name}.parquet").where(cond)
        df.coalesce(1).write.parquet(str(landing / folder / f"chunk{i}"))


def run(spark, landing, sink):
    f = read_stream(spark, str(landing / "feed" / "*"), FEED_SCHEMA, "part-*", max_files_per_trigger=1)
    m = read_stream(spark, str(landing / "messages" / "*"), MESSAGE_SCHEMA, "part-*", max_files_per_trigger=1)
    bk.start_buckets(unified_actions(f, m), sink).awaitTermination()


def test_stream_buckets_and_alerts_equal_batch(spark, sf001, tmp_path):
    landing = tmp_path / "landing"
    sink = bk.BucketSink(str(tmp_path / "out"), score=True)
    ensure_table(spark, sink.bucket_path, bk.BUCKET_SCHEMA, ("date",))
    ensure_table(spark, sink.scored_path, bk.SCORED_SCHEMA, ("date",))
    land_chunk(spark, sf001, landing, 0)
    land_chunk(spark, sf001, landing, 1)
    run(spark, landing, sink)
    # A restart from the checkpoint after more (partly late) rows landed.
    land_chunk(spark, sf001, landing, 2)
    run(spark, landing, sink)
    commits = tmp_path / "out" / "_checkpoint" / "commits"
    last = max(int(f.name) for f in commits.iterdir() if f.name.isdigit())
    assert last >= 2
    # Without the note that the last batch was done, as after a crash, a restart runs it again.
    for f in (commits / str(last), commits / f".{last}.crc"):
        f.unlink(missing_ok=True)
    run(spark, landing, sink)
    assert (commits / str(last)).exists()

    got = bk.read_buckets(spark, sink)
    batch = monitoring_jobs.bucket_series(spark, sf001).drop("date", "hm")
    assert canonical(got.collect()) == canonical(batch.select(*got.columns).collect())
    alerts = bk.read_alerts(spark, sink)
    want = monitoring_jobs.metric_alerts_backfill(spark, sf001)
    assert canonical(alerts.collect()) == canonical(want.collect())


def test_stream_ingest_counts_each_row_once(spark, sf001, tmp_path):
    target = str(tmp_path / "ingest")
    first = stream_jobs.stream_actions_ingest(spark, sf001, target=target).count()
    again = stream_jobs.stream_actions_ingest(spark, sf001, target=target).count()
    feed = spark.read.parquet(f"{sf001}/feed_actions.parquet")
    msgs = spark.read.parquet(f"{sf001}/message_actions.parquet")
    raw = feed.where("user_id IS NOT NULL AND post_id IS NOT NULL AND action IN ('view', 'like')").count()
    raw += msgs.where("receiver_id IS NOT NULL").count()
    assert first == again == raw
    bad = ingest.read_ingested(spark, target, stream_jobs.DATA_SCHEMA, ingest.QUARANTINE)
    assert bad.count() == feed.count() + msgs.count() - raw
    reasons = {r["reason"] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"missing_key", "bad_action", "missing_receiver"}


def test_stream_ingest_writes_days_side_by_side(spark, sf0001, tmp_path, monkeypatch):
    """While it runs, tasks keep the files of several days open, so that none has to sort all its rows by day."""
    setting = lambda: int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
    before, during, run = setting(), [], stream_jobs._run
    monkeypatch.setattr(stream_jobs, "_run", lambda queries: (run(queries), during.append(setting())))
    assert stream_jobs.stream_actions_ingest(spark, sf0001, target=str(tmp_path / "ingest")).count() > 0
    assert during[0] > 1 and setting() == before


def test_stream_reads_folder_tables(spark, sf001, tmp_path):
    """Tables stored as folders of part files stream as well as single files."""
    data = tmp_path / "data"
    for name in ("feed_actions", "message_actions"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(str(data / f"{name}.parquet"))
    got = stream_jobs.stream_metric_buckets(spark, str(data), target=str(tmp_path / "out"))
    want = monitoring_jobs.bucket_series(spark, sf001).drop("date", "hm")
    assert canonical(got.collect()) == canonical(want.select(*got.columns).collect())


def test_live_stream_runs_until_stopped(spark, sf001, tmp_path):
    import threading
    import time

    target = str(tmp_path / "live")
    result = {}

    def run():
        result["df"] = stream_jobs.stream_metric_buckets(spark, sf001, target=target, live=True, trigger_seconds=1)

    worker = threading.Thread(target=run)
    worker.start()
    deadline = time.time() + 120
    while not spark.streams.active and time.time() < deadline:
        time.sleep(0.5)
    query = spark.streams.active[0]
    query.processAllAvailable()
    query.stop()
    worker.join(timeout=120)
    got = result["df"]
    want = monitoring_jobs.bucket_series(spark, sf001).drop("date", "hm")
    assert canonical(got.collect()) == canonical(want.select(*got.columns).collect())
