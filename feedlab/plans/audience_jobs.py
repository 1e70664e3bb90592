"""Who comes, stays and leaves: weekly audience flow, retention cohorts and user profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.operators import audience, churn, kpis, sessions
from feedlab.plans import inputs


def audience_flow_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week: active users, how many are new, stayed or came back, and how many left."""
    return audience.audience_flow(audience.user_weeks(inputs.feed(spark, data_dir), inputs.messages(spark, data_dir)))


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and 28-day active users with their ratio, for every date and segment."""
    days = kpis.user_day_segments(inputs.feed(spark, data_dir), inputs.messages(spark, data_dir))
    return audience.rolling_active_users(inputs.materialize(audience.segment_returns(days)))


def retention_cohorts_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users first seen in a week, the share active in each later week, in total and by channel."""
    weeks = audience.user_weeks(inputs.feed(spark, data_dir), inputs.messages(spark, data_dir))
    # One row per pair of weeks; the last week with any row ends every cohort's series.
    cohorts = inputs.materialize(audience.cohort_activity(weeks))
    last: dt.date | None = cohorts.agg(F.max(F.expr("date_add(cohort_week, 7 * week_number)"))).first()[0]
    return audience.retention(cohorts, last)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known attributes, first and last activity and lifetime totals per user."""
    return audience.user_profiles(inputs.feed(spark, data_dir), inputs.messages(spark, data_dir)).select(
        "user_id", "gender", "age", "os", "source", "exp_group", "first_active", "last_active", "active_days",
        "views", "likes", "messages_sent", "messages_received",
    )


def user_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Every user's visits to feed and messenger, which end when nothing follows for half an hour."""
    feed = inputs.feed(spark, data_dir)
    cells = inputs.materialize(sessions.session_cells(feed, inputs.messages(spark, data_dir), gap_minutes))
    return sessions.user_sessions(feed, cells, gap_minutes)


def churn_scores(spark: SparkSession, data_dir: str, as_of="2025-05-18") -> DataFrame:
    """Chance that each user seen in the last four weeks stays away for the next two, and whether they did."""
    looks = churn.user_looks(inputs.feed(spark, data_dir), inputs.messages(spark, data_dir), as_of)
    return churn.churn_scores(inputs.materialize(looks))
