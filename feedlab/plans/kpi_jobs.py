"""The daily KPI report: audience, new users, feed and messenger KPIs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.functions.columns import as_date
from feedlab.operators import kpis
from feedlab.plans import inputs

DEFAULT_AS_OF = "2025-04-15"


def feed_kpis_daily(spark: SparkSession, data_dir: str, from_date=None, to_date=None) -> DataFrame:
    """Per day: posts, views, likes, reactions, DAU, CTR (percent), likes per user."""
    return kpis.feed_kpis(inputs.feed(spark, data_dir), from_date, to_date)


def messenger_kpis_daily(spark: SparkSession, data_dir: str, from_date=None, to_date=None) -> DataFrame:
    """Per day: senders, messages, recipients and per-sender ratios."""
    return kpis.messenger_kpis(inputs.messages(spark, data_dir), from_date, to_date)


def active_users_by_segment(spark: SparkSession, data_dir: str, from_date=None, to_date=None) -> DataFrame:
    """Per day: distinct active users in total and by OS, channel and gender."""
    return kpis.active_users(inputs.feed(spark, data_dir), inputs.messages(spark, data_dir), from_date, to_date)


def combined_user_days(spark: SparkSession, data_dir: str, from_date=None, to_date=None) -> DataFrame:
    """Distinct user-day attribute combinations of each log, stacked."""
    return kpis.combined_user_days(inputs.feed(spark, data_dir), inputs.messages(spark, data_dir), from_date, to_date)


def first_seen_by_source(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, lookback: int = 120) -> DataFrame:
    """Earliest active day per user and channel within the lookback window."""
    return kpis.first_seen(inputs.feed(spark, data_dir), inputs.messages(spark, data_dir), as_of, lookback)


def new_users_daily(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, lookback: int = 120, days: int = 7) -> DataFrame:
    """Per day of the last week: users first seen within the lookback, by channel."""
    seen = kpis.first_seen(inputs.feed(spark, data_dir), inputs.messages(spark, data_dir), as_of, lookback)
    return kpis.new_users(seen, as_of, days)


def _week(as_of, days: int = 7) -> tuple[dt.date, dt.date]:
    as_of = as_date(as_of)
    return as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)


def weekly_kpis(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, how: str = "inner", lookback: int = 120) -> DataFrame:
    """Seven days of KPIs in one row per day (``how`` joins the four parts)."""
    feed, msgs = inputs.feed(spark, data_dir), inputs.messages(spark, data_dir)
    lo, hi = _week(as_of)
    audience = kpis.active_users(feed, msgs, lo, hi)
    new = kpis.new_users(kpis.first_seen(feed, msgs, as_of, lookback), as_of)
    return kpis.kpi_table(audience, new, kpis.feed_kpis(feed, lo, hi), kpis.messenger_kpis(msgs, lo, hi), how)


def weekly_kpi_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The report table: days missing a part are dropped."""
    return weekly_kpis(spark, data_dir, as_of, "inner")


def weekly_kpi_report_full_days(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The report table keeping days that miss a part (counts 0, ratios NULL)."""
    return weekly_kpis(spark, data_dir, as_of, "full")


def kpi_long_series(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The report table as one value per day and metric."""
    return kpis.kpi_long(weekly_kpi_report(spark, data_dir, as_of))


def weekly_kpi_chart_series(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The report's chart data: one point per chart, line and day."""
    return kpis.chart_series(weekly_kpi_report(spark, data_dir, as_of))


def daily_kpi_digest(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Yesterday's key metrics with day-over-day change, as message rows."""
    return kpis.daily_digest(weekly_kpi_report(spark, data_dir, as_of), as_of)


def _daily_metrics(feed: DataFrame, msgs: DataFrame) -> DataFrame:
    """Every feed and messenger KPI as one value per day and metric."""
    feed_k = kpis.kpi_long(kpis.feed_kpis(feed), kpis.FEED_KPIS)
    return feed_k.unionByName(kpis.kpi_long(kpis.messenger_kpis(msgs), kpis.MESSENGER_KPIS))


def kpi_late_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each day's KPIs moved after the report of the next morning, once late rows had arrived."""
    logs = [inputs.feed(spark, data_dir), inputs.messages(spark, data_dir)]
    return kpis.restatement(_daily_metrics(*map(kpis.reported_in_time, logs)), _daily_metrics(*logs))


def kpi_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of every feed and messenger KPI against the previous calendar day."""
    out = kpis.period_change(_daily_metrics(inputs.feed(spark, data_dir), inputs.messages(spark, data_dir)))
    return out.select("date", "metric", "value", "previous_value", "change", "direction")


def kpi_history(spark: SparkSession, data_dir: str, lookback: int = 120) -> DataFrame:
    """The report row of every day with feed rows, as the next morning's run gives it."""
    feed, msgs = inputs.feed(spark, data_dir), inputs.messages(spark, data_dir)
    # Audience and new users share one aggregation of both logs, written once
    # (one row per active user, day and channel, far smaller than the logs).
    segments = inputs.materialize(kpis.user_day_segments(feed, msgs))
    table = kpis.kpi_table(
        kpis.active_users(feed, msgs, segments=segments),
        kpis.new_users_history(feed, msgs, lookback, segments=segments),
        kpis.feed_kpis(feed),
        kpis.messenger_kpis(msgs),
        "inner",
    )
    return table.where(F.col("date").isNotNull())
