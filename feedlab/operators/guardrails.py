"""Habits of an experiment's users, tested so that a gain in one figure doesn't hide a loss in another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlab.functions.columns import date_lit, day_range
from feedlab.operators.experiments import registry_span
from feedlab.operators.inference import welch_ttest

HABITS = ("active_days", "views", "likes", "messages", "recipients", "returned")
RETURN_DAYS = 7


def latest_groups(feed: DataFrame) -> DataFrame:
    """Each user's latest known experiment group."""
    latest = F.max(F.struct("time", "received_at", "exp_group"))["exp_group"]
    return feed.where("exp_group is not null").groupBy("user_id").agg(latest.alias("exp_group"))


def habit_units(feed: DataFrame, msgs: DataFrame, experiments: DataFrame) -> DataFrame:
    """One row per experiment and user active in its window, with ``role`` and the figures of ``HABITS``.

    ``returned`` is 1 for users seen within a week after the window.  What a user never did is 0.
    """
    span = registry_span(experiments)
    last = F.date_add("end_date", RETURN_DAYS)
    days = experiments.select("exp_id", "end_date", F.explode(F.sequence("start_date", last)).alias("date"))
    days = days.select("exp_id", "date", (F.col("date") <= F.col("end_date")).alias("inside"))

    def within(log: DataFrame) -> DataFrame:
        if span["start"] is None:
            return log.where(F.lit(False)).withColumn("date", F.to_date("time"))
        rows = day_range(log, span["start"]).withColumn("date", F.to_date("time"))
        return rows.where(F.col("date") <= F.date_add(date_lit(span["end"]), RETURN_DAYS))

    rows = within(feed).select("user_id", "date", "action").unionByName(
        within(msgs).select("user_id", "date", F.lit("message").alias("action"))
    )
    counts = {"views": "view", "likes": "like", "messages": "message"}
    per_day = rows.groupBy("user_id", "date").agg(*[F.count_if(F.col("action") == a).alias(c) for c, a in counts.items()])
    units = per_day.join(days, "date").groupBy("exp_id", "user_id").agg(
        F.count_if("inside").alias("active_days"),
        *[F.coalesce(F.sum(F.when(F.col("inside"), F.col(c))), F.lit(0)).alias(c) for c in counts],
        F.max((~F.col("inside")).cast("int")).alias("returned"),
    )
    written_to = within(msgs).where("receiver_id is not null").select("user_id", "date", "receiver_id").distinct()
    recipients = (
        written_to.join(days.where("inside"), "date").groupBy("exp_id", "user_id").agg(F.count_distinct("receiver_id").alias("recipients"))
    )
    role = F.when(F.col("exp_group") == F.col("control_group"), "control").when(
        F.col("exp_group") == F.col("treatment_group"), "treatment"
    )
    return (
        units.where("active_days > 0")
        .join(recipients, ["exp_id", "user_id"], "left")
        .join(latest_groups(feed), "user_id")
        .join(experiments.select("exp_id", "control_group", "treatment_group"), "exp_id")
        .select("exp_id", "user_id", role.alias("role"), *[F.coalesce(h, F.lit(0)).cast("double").alias(h) for h in HABITS])
        .where("role is not null")
    )


def guardrail_tests(units: DataFrame, experiments: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Welch's t-test of every habit in every experiment; ``units`` comes from :func:`habit_units`."""
    long = units.unpivot(["exp_id", "role"], list(HABITS), "metric", "value")
    tests = welch_ttest(long, "value", by=["exp_id", "metric"], alpha=alpha)
    grid = experiments.select("exp_id", F.explode(F.array(*[F.lit(h) for h in HABITS])).alias("metric"))
    return grid.join(tests, ["exp_id", "metric"], "left").select(
        "exp_id",
        "metric",
        *[F.coalesce(f"n_{x}", F.lit(0)).cast("long").alias(f"n_{role}") for x, role in (("a", "control"), ("b", "treatment"))],
        F.col("mean_a").alias("mean_control"),
        F.col("mean_b").alias("mean_treatment"),
        "t",
        "p_value",
        F.coalesce("reject", F.lit(False)).alias("reject"),
    )
