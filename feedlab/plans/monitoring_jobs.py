"""15-minute monitoring jobs: bucket metrics, bands, alerts and backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.operators import monitoring as mon
from feedlab.plans import inputs

DEFAULT_NOW = "2025-05-01 14:37:00"
ALERT_COLUMNS = ["ts", "metric", "value", "low", "up", "deviation"]


def _window_rows(spark: SparkSession, data_dir: str, now) -> tuple[DataFrame, DataFrame]:
    start, end = mon.monitoring_window(now)
    feed = mon.closed_buckets(inputs.feed(spark, data_dir), start, end)
    msgs = mon.closed_buckets(inputs.messages(spark, data_dir), start, end)
    return feed, msgs


def feed_metrics_15min(spark: SparkSession, data_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Feed users, views and likes per closed bucket since the start of yesterday."""
    feed, _ = _window_rows(spark, data_dir, now)
    return mon.feed_buckets(feed)


def message_metrics_15min(spark: SparkSession, data_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Messenger metrics per closed bucket since the start of yesterday."""
    _, msgs = _window_rows(spark, data_dir, now)
    return mon.message_buckets(msgs)


def monitoring_series_15min(spark: SparkSession, data_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """The ten metrics per closed bucket where both logs had rows."""
    feed, msgs = _window_rows(spark, data_dir, now)
    return mon.monitoring_series(mon.feed_buckets(feed), mon.message_buckets(msgs))


def monitoring_series_gap_filled(spark: SparkSession, data_dir: str, now="2025-04-12 12:07:00") -> DataFrame:
    """The ten metrics for every bucket of the window, zeros where a log was silent."""
    start, end = mon.monitoring_window(now)
    feed, msgs = _window_rows(spark, data_dir, now)
    return mon.gap_filled_series(mon.feed_buckets(feed), mon.message_buckets(msgs), start, end)


def _series_long(spark: SparkSession, data_dir: str, now) -> DataFrame:
    return mon.metric_series(monitoring_series_15min(spark, data_dir, now))


def rolling_iqr_band(spark: SparkSession, data_dir: str, now=DEFAULT_NOW, a: float = 4.0, n: int = 5) -> DataFrame:
    """Each monitored value with rolling quartiles and the centred smoothed band."""
    band = mon.iqr_band(_series_long(spark, data_dir, now), a, n, causal=False)
    return band.select("ts", "metric", "value", "q25", "q75", "low", "up")


def bucket_series(spark: SparkSession, data_dir: str, from_ts=None, to_ts=None) -> DataFrame:
    """The ten metrics of every bucket where both logs had rows, over ``[from_ts, to_ts)`` or all time."""
    feed, msgs = inputs.feed(spark, data_dir), inputs.messages(spark, data_dir)
    if from_ts is not None:
        feed, msgs = mon.closed_buckets(feed, from_ts, to_ts), mon.closed_buckets(msgs, from_ts, to_ts)
    return mon.monitoring_series(mon.feed_buckets(feed), mon.message_buckets(msgs))


def anomaly_flags(spark: SparkSession, data_dir: str, a: float = 4.0, n: int = 5) -> DataFrame:
    """Every bucket of the whole logs judged against its causal band."""
    long = mon.metric_series(bucket_series(spark, data_dir))
    scored = mon.flag_anomalies(mon.iqr_band(long, a, n, causal=True))
    return scored.select("ts", "metric", "value", "low", "up", "alert")


def alert_records(spark: SparkSession, data_dir: str, now=DEFAULT_NOW, a: float = 4.0, n: int = 5) -> DataFrame:
    """Alert rows with bounds, relative jump and message for every bucket of the window."""
    scored = mon.score_series(_series_long(spark, data_dir, now), a, n)
    alerts = scored.where("alert")
    return alerts.select(*ALERT_COLUMNS, mon.alert_message().alias("message"))


def latest_bucket_values(spark: SparkSession, data_dir: str, now=DEFAULT_NOW, k: int = 2) -> DataFrame:
    """The last ``k`` points of each monitored series."""
    last = mon.latest(_series_long(spark, data_dir, now), k)
    return last.select("metric", F.col("recency").cast("int"), "ts", "value")


def metric_alerts_15min(spark: SparkSession, data_dir: str, now=DEFAULT_NOW, a: float = 4.0, n: int = 5) -> DataFrame:
    """Alerts on the last closed bucket of the ten metrics (drops and spikes)."""
    return mon.last_bucket_alerts(_series_long(spark, data_dir, now), a, n, "both")


def metric_alerts_lower_only(spark: SparkSession, data_dir: str, now=DEFAULT_NOW, a: float = 4.0, n: int = 5) -> DataFrame:
    """Alerts on the last closed bucket for drops below the band only."""
    return mon.last_bucket_alerts(_series_long(spark, data_dir, now), a, n, "lower")


def metric_alerts_gap_filled(spark: SparkSession, data_dir: str, now="2025-04-12 10:22:00", a: float = 4.0, n: int = 5) -> DataFrame:
    """Alerts on the last bucket of the gap-filled series, so an outage alerts."""
    series = monitoring_series_gap_filled(spark, data_dir, now)
    return mon.last_bucket_alerts(mon.metric_series(series), a, n, "both")


def metric_alerts_backfill(
    spark: SparkSession,
    data_dir: str,
    from_ts="2025-01-01 00:00:00",
    to_ts="2025-06-01 00:00:00",
    a: float = 4.0,
    n: int = 5,
) -> DataFrame:
    """Every alert a live monitor with the causal band would have raised in the period."""
    long = mon.metric_series(bucket_series(spark, data_dir, from_ts, to_ts))
    scored = mon.score_series(long, a, n)
    return scored.where("alert").select(*ALERT_COLUMNS)


def alert_breakdown(
    spark: SparkSession,
    data_dir: str,
    from_ts="2025-01-01 00:00:00",
    to_ts="2025-06-01 00:00:00",
    a: float = 4.0,
    n: int = 5,
) -> DataFrame:
    """Which posts, users, systems, channels or genders made views, likes or messages jump, for every alert."""
    long = mon.metric_series(bucket_series(spark, data_dir, from_ts, to_ts), list(mon.BREAKDOWN))
    alerts = inputs.materialize(mon.with_previous(mon.score_series(long, a, n)).where("alert"))
    logs = (mon.closed_buckets(read(spark, data_dir), from_ts, to_ts) for read in (inputs.feed, inputs.messages))
    return mon.alert_breakdown(*logs, alerts)
