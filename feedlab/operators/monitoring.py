"""15-minute monitoring: bucket metrics, rolling interquartile bands, alerts.

Each metric forms a series ordered by bucket start ``ts``.  A bucket is
judged against the quartiles of the ``n`` preceding values (positions count
rows, not time): ``q25 - a IQR`` and ``q75 + a IQR``, smoothed by a row mean
that skips NULLs.  Series hold one row per bucket and metric, so their size
is set by the time span, not by the event volume; the heavy work is the
bucket aggregation of the raw logs, which is partially aggregated per task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlab.functions.columns import as_datetime, count_equal, ntz

FEED_METRICS = ("users_feed", "views", "likes")
MESSAGE_METRICS = (
    "users_messages",
    "messages",
    "recipients",
    "messages_organic",
    "messages_ads",
    "messages_ios",
    "messages_android",
)
METRICS = FEED_METRICS + MESSAGE_METRICS
WIDTH = "15 minutes"
WIDTH_MINUTES = 15


def bucket_floor(now, minutes: int = WIDTH_MINUTES) -> dt.datetime:
    """Start of the ``minutes``-wide bucket that contains ``now``."""
    now = as_datetime(now)
    start = dt.datetime(now.year, now.month, now.day)
    steps = int((now - start).total_seconds() // (minutes * 60))
    return start + dt.timedelta(minutes=steps * minutes)


def monitoring_window(now, days_back: int = 1) -> tuple[dt.datetime, dt.datetime]:
    """From 00:00 of ``days_back`` days before ``now``'s date to the open bucket."""
    now = as_datetime(now)
    start = dt.datetime(now.year, now.month, now.day) - dt.timedelta(days=days_back)
    return start, bucket_floor(now)


def closed_buckets(df: DataFrame, start, end, time_col: str = "time") -> DataFrame:
    """Rows with ``start <= time < end``, a range pushed into the scan."""
    return df.where((F.col(time_col) >= ntz(start)) & (F.col(time_col) < ntz(end)))


def with_bucket(df: DataFrame, time_col: str = "time", width: str = WIDTH) -> DataFrame:
    """Add ``ts``, the start of the tumbling bucket; a row on a boundary starts a bucket."""
    return df.withColumn("ts", F.window(time_col, width).start)


def feed_buckets(feed: DataFrame) -> DataFrame:
    """Per bucket: distinct feed users, exact-spelling views and likes."""
    agg = with_bucket(feed).groupBy("ts").agg(
        F.count_distinct("user_id").alias("users_feed"),
        count_equal("action", "view").alias("views"),
        count_equal("action", "like").alias("likes"),
    )
    return agg.select("ts", F.to_date("ts").alias("date"), F.date_format("ts", "HH:mm").alias("hm"), *FEED_METRICS)


def message_buckets(msgs: DataFrame) -> DataFrame:
    """Per bucket: senders, messages, recipients and messages per channel and system.

    The four segment columns count messages, not users, and match values
    exactly (``ios`` and NULL match neither system).
    """
    return with_bucket(msgs).groupBy("ts").agg(
        F.count_distinct("user_id").alias("users_messages"),
        F.count("*").alias("messages"),
        F.count_distinct("receiver_id").alias("recipients"),
        count_equal("source", "organic").alias("messages_organic"),
        count_equal("source", "ads").alias("messages_ads"),
        count_equal("os", "iOS").alias("messages_ios"),
        count_equal("os", "Android").alias("messages_android"),
    )


def monitoring_series(feed_b: DataFrame, message_b: DataFrame) -> DataFrame:
    """The ten metrics per bucket, keeping only buckets where both logs had rows."""
    return feed_b.join(message_b, "ts").select("ts", "date", "hm", *METRICS)


def gap_filled_series(feed_b: DataFrame, message_b: DataFrame, start, end) -> DataFrame:
    """Every bucket start in ``[start, end)``, zeros where a log had no rows.

    The bucket grid holds one row per 15 minutes of the window and is
    generated, not read.
    """
    spark = feed_b.sparkSession
    grid = spark.range(1).select(
        F.explode(
            F.sequence(ntz(start), ntz(as_datetime(end) - dt.timedelta(minutes=WIDTH_MINUTES)), F.expr(f"INTERVAL {WIDTH_MINUTES} MINUTES"))
        ).alias("ts")
    )
    out = grid.join(feed_b.select("ts", *FEED_METRICS), "ts", "left").join(
        message_b.select("ts", *MESSAGE_METRICS), "ts", "left"
    )
    return out.select("ts", *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in METRICS])


def metric_series(series: DataFrame, metrics: Sequence[str] = METRICS, ids: Sequence[str] = ("ts",)) -> DataFrame:
    """Wide bucket rows to ``(ts, metric, value)`` with ``value`` a double."""
    wide = series.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot(list(ids), list(metrics), "metric", "value")


def _series_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("ts")


def rolling_quartiles(long: DataFrame, n: int = 5, keys: Sequence[str] = ("metric",)) -> DataFrame:
    """Add ``q25``/``q75``: interpolated quartiles of the ``n`` preceding values.

    NULL until ``n`` preceding values exist.
    """
    w = _series_window(keys).rowsBetween(-n, -1)
    full = F.count("value").over(w) == n
    return long.withColumn("q25", F.when(full, F.percentile("value", 0.25).over(w))).withColumn(
        "q75", F.when(full, F.percentile("value", 0.75).over(w))
    )


def iqr_band(
    long: DataFrame,
    a: float = 4.0,
    n: int = 5,
    smooth: int = 5,
    causal: bool = True,
    keys: Sequence[str] = ("metric",),
) -> DataFrame:
    """Add ``q25``, ``q75``, ``low`` and ``up``: the smoothed IQR band of each row.

    Raw bounds are ``q25 - a IQR`` and ``q75 + a IQR``.  ``causal=True``
    averages them over this row and the ``smooth // 2`` rows before it, so a
    verdict only uses the past; ``causal=False`` centres the mean on the row
    (``smooth // 2`` rows on each side), as a chart of past data would.
    NULL bounds are skipped; a band is NULL when all are NULL.
    """
    q = rolling_quartiles(long, n, keys)
    iqr = F.col("q75") - F.col("q25")
    q = q.withColumn("_raw_low", F.col("q25") - F.lit(float(a)) * iqr).withColumn(
        "_raw_up", F.col("q75") + F.lit(float(a)) * iqr
    )
    half = smooth // 2
    frame = _series_window(keys).rowsBetween(-half, 0 if causal else (smooth - 1) // 2)
    return q.withColumn("low", F.avg("_raw_low").over(frame)).withColumn(
        "up", F.avg("_raw_up").over(frame)
    ).drop("_raw_low", "_raw_up")


def with_deviation(long: DataFrame, keys: Sequence[str] = ("metric",)) -> DataFrame:
    """Add ``deviation = |1 - value / previous value|``, NULL without a non-zero previous value."""
    prev = F.lag("value").over(_series_window(keys))
    out = long.withColumn("_prev", prev)
    dev = F.when(F.col("_prev") != 0, F.abs(1.0 - F.try_divide(F.col("value"), F.col("_prev"))))
    return out.withColumn("deviation", dev).drop("_prev")


def flag_anomalies(band: DataFrame, sides: str = "both") -> DataFrame:
    """Add ``alert``: value strictly outside the band; no band, no alert.

    ``sides="lower"`` only flags drops below ``low`` (a monitor that
    ignores spikes); ``sides="upper"`` only spikes.
    """
    below = F.col("value") < F.col("low")
    above = F.col("value") > F.col("up")
    cond = {"both": below | above, "lower": below, "upper": above}[sides]
    return band.withColumn("alert", F.coalesce(cond, F.lit(False)))


def latest(long: DataFrame, k: int = 1, keys: Sequence[str] = ("metric",)) -> DataFrame:
    """The ``k`` latest rows of each series with ``recency`` 1 for the newest."""
    w = Window.partitionBy(*keys).orderBy(F.desc("ts"))
    return long.withColumn("recency", F.row_number().over(w)).where(F.col("recency") <= k)


def alert_message(name: str = "metric") -> F.Column:
    """A human-readable alert line: bucket, metric, value, band and deviation in percent."""
    dev = F.when(
        F.col("deviation").isNotNull(),
        F.format_string("%.2f%%", F.round(F.col("deviation") * 100, 2)),
    ).otherwise(F.lit("n/a"))
    return F.format_string(
        "Alert %s: %s = %s, outside [%s, %s], deviation %s",
        F.date_format("ts", "yyyy-MM-dd HH:mm"),
        F.col(name),
        F.format_string("%.2f", F.round("value", 2)),
        F.coalesce(F.format_string("%.2f", F.round("low", 2)), F.lit("n/a")),
        F.coalesce(F.format_string("%.2f", F.round("up", 2)), F.lit("n/a")),
        dev,
    )


def score_series(long: DataFrame, a: float = 4.0, n: int = 5, sides: str = "both") -> DataFrame:
    """Causal band, alert flag and deviation for every row of every series."""
    return flag_anomalies(with_deviation(iqr_band(long, a, n, causal=True)), sides)


def last_bucket_alerts(long: DataFrame, a: float = 4.0, n: int = 5, sides: str = "both") -> DataFrame:
    """Alerts on the last bucket of each series: ``ts, metric, value, low, up, deviation``."""
    scored = score_series(long, a, n, sides)
    last = latest(scored, 1)
    return last.where("alert").select("ts", "metric", "value", "low", "up", "deviation")


BREAKDOWN = {
    "views": ("gender", "os", "source", "user_id", "post_id"),
    "likes": ("gender", "os", "source", "user_id", "post_id"),
    "messages": ("gender", "os", "source", "user_id"),
}
"""Metrics that count rows, and the columns by which a jump of theirs is explained."""


def with_previous(long: DataFrame, keys: Sequence[str] = ("metric",)) -> DataFrame:
    """Add ``previous_ts`` and ``previous_value`` of the preceding bucket of each series."""
    w = _series_window(keys)
    return long.withColumns({f"previous_{c}": F.lag(c).over(w) for c in ("ts", "value")})


def alert_breakdown(feed: DataFrame, msgs: DataFrame, alerts: DataFrame) -> DataFrame:
    """What made each alert's value jump: rows per dimension value in its bucket and in the preceding one.

    ``alerts`` has ``ts``, ``metric``, ``value`` and the columns of
    :func:`with_previous`; metrics outside ``BREAKDOWN`` are passed over.
    ``share`` is the part of the metric's whole change, null if that is 0.
    """
    whole = (F.col("value") - F.col("previous_value")).alias("whole")
    pair = lambda ts, now: F.struct(F.col(ts).alias("bucket"), F.lit(now).alias("now"))
    buckets = F.array(pair("ts", 1), pair("previous_ts", 0))
    compared = alerts.select(F.col("ts").alias("alert_ts"), "metric", whole, F.inline(buckets))
    action = F.when(F.col("action") == "view", "views").when(F.col("action") == "like", "likes")

    def counted(log: DataFrame, metric: F.Column, dimensions: Sequence[str]) -> DataFrame:
        rows = with_bucket(log).withColumnRenamed("ts", "bucket").withColumn("metric", metric)
        values = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value")) for d in dimensions]
        # Two rows per alert: their number is bounded by the 15-minute buckets of the period.
        hits = rows.join(F.broadcast(compared), ["bucket", "metric"])
        return hits.select("alert_ts", "metric", "whole", "now", F.inline(F.array(*values)))

    rows = counted(feed, action, BREAKDOWN["views"]).unionByName(counted(msgs, F.lit("messages"), BREAKDOWN["messages"]))
    sums = rows.groupBy("alert_ts", "metric", "whole", "dimension", "dimension_value").agg(
        F.count_if(F.col("now") == 1).alias("value"), F.count_if(F.col("now") == 0).alias("previous_value")
    )
    change = F.col("value") - F.col("previous_value")
    return sums.select(
        F.col("alert_ts").alias("ts"), "metric", "dimension", "dimension_value", "value", "previous_value",
        change.alias("change"), F.try_divide(change.cast("double"), F.col("whole")).alias("share"),
    )
