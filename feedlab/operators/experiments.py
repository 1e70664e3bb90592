"""Experiment units and click-through-rate (CTR) metrics.

The unit table has one row per experiment, group and user with likes,
views and CTR = likes / views.  It is the shared input of every test, so
the raw events are scanned and shuffled once per analysis.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from feedlab.functions.columns import day_range, ratio
from feedlab.functions.draws import unsigned_bucket


def registry_span(experiments: DataFrame) -> Row:
    """Earliest start and latest end.

    The registry holds a handful of rows, so this aggregate is a single
    small row that lets the event scan prune to the experiments' days.
    """
    return experiments.agg(
        F.min("start_date").alias("start"),
        F.max("end_date").alias("end"),
    ).first()


def experiment_days(experiments: DataFrame) -> DataFrame:
    """One row per (exp_id, day, exp_group) of each experiment's two groups."""
    days = experiments.select(
        "exp_id",
        F.explode(F.sequence("start_date", "end_date")).alias("date"),
        "control_group",
        "treatment_group",
    )
    return days.select(
        "exp_id", "date", F.explode(F.array("control_group", "treatment_group")).alias("exp_group")
    ).distinct()


def experiment_rows(feed: DataFrame, experiments: DataFrame, span: Row | None = None) -> DataFrame:
    """The feed rows of each experiment, with ``exp_id`` and ``date``.

    A feed row belongs to an experiment when its calendar day lies in the
    inclusive window and its ``exp_group`` is the control or the treatment
    (NULL is neither).  Experiments sharing a window and a group each get
    their own rows.

    The join to the registry is an equi-join on (day, exp_group) against the
    registry expanded to days, which Spark broadcasts when it is small.  ``span`` is
    the result of :func:`registry_span` when the caller already knows it.
    """
    span = span or registry_span(experiments)
    if span["start"] is None:
        rows = feed.where(F.lit(False))
    else:
        rows = day_range(feed, span["start"], span["end"])
    rows = rows.where(F.col("exp_group").isNotNull()).withColumn("date", F.to_date("time"))
    return rows.join(experiment_days(experiments), ["date", "exp_group"])


def experiment_units(
    feed: DataFrame, experiments: DataFrame, span: Row | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Likes, views and CTR per (exp_id, exp_group, user_id) for each experiment.

    ``by`` splits a user's units further, by columns of the feed or by ``date``.
    Rows and ``span`` are those of :func:`experiment_rows`.  Actions count only
    when spelled exactly; repeated rows count each time; CTR is NULL when a
    user has no views.
    """
    units = experiment_rows(feed, experiments, span).groupBy("exp_id", "exp_group", "user_id", *by).agg(
        F.count_if(F.col("action") == "like").alias("likes"),
        F.count_if(F.col("action") == "view").alias("views"),
    )
    return units.withColumn("ctr", ratio("likes", "views"))


def segment_units(units: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Units per value of each dimension: ``dimension, dimension_value`` in place of the dimensions' columns.

    ``units`` were split by ``dimensions``.  A user who reported two values has
    a unit in both; rows without a value are left out of that dimension only.
    """
    values = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value")) for d in dimensions]
    long = units.select("exp_id", "exp_group", "user_id", "likes", "views", F.inline(F.array(*values)))
    sums = long.where("dimension_value is not null").groupBy(
        "exp_id", "exp_group", "user_id", "dimension", "dimension_value"
    ).agg(F.sum("likes").alias("likes"), F.sum("views").alias("views"))
    return sums.withColumn("ctr", ratio("likes", "views"))


def prior_ctr(feed: DataFrame, experiments: DataFrame, name: str = "prior_ctr") -> DataFrame:
    """CTR per (exp_id, user_id) in the period before each experiment that is as long as its window.

    All of a user's rows count, whatever their group.
    """
    length = F.datediff("end_date", "start_date") + 1
    before = experiments.select(
        "exp_id", F.date_sub("start_date", length).alias("from"), F.date_sub("start_date", 1).alias("to")
    )
    span = before.agg(F.min("from").alias("from"), F.max("to").alias("to")).first()
    rows = feed.where(F.lit(False)) if span["from"] is None else day_range(feed, span["from"], span["to"])
    days = before.select("exp_id", F.explode(F.sequence("from", "to")).alias("date"))
    sums = rows.withColumn("date", F.to_date("time")).join(days, "date").groupBy("exp_id", "user_id").agg(
        F.count_if(F.col("action") == "like").alias("likes"), F.count_if(F.col("action") == "view").alias("views")
    )
    return sums.select("exp_id", "user_id", ratio("likes", "views").alias(name))


def prior_adjusted(units: DataFrame, value: str = "ctr", prior: str = "prior_ctr", by=("exp_id",)) -> DataFrame:
    """``adjusted = value - theta * (prior - mean prior)``, which takes out what the prior explains.

    ``theta`` is the regression slope of the value on the prior over both
    groups, 0 where it is undefined.  Units without a prior keep their value.
    """
    by = list(by)
    x, y = F.when(F.col(value).isNotNull(), F.col(prior)), F.col(value)
    slope = F.try_divide(F.covar_samp(x, y), F.var_samp(x))
    fits = units.groupBy(*by).agg(
        F.coalesce(F.when(F.min(x) < F.max(x), slope), F.lit(0.0)).alias("theta"), F.avg(x).alias("_mean")
    )
    out = units.join(F.broadcast(fits), by)
    explained = F.coalesce(F.col("theta") * (F.col(prior) - F.col("_mean")), F.lit(0.0))
    return out.withColumn("adjusted", y - explained).drop("_mean")


def with_roles(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Tag units with ``role`` 'control' or 'treatment' from the registry."""
    reg = experiments.select("exp_id", "control_group", "treatment_group")
    tagged = units.join(F.broadcast(reg), "exp_id")
    role = F.when(F.col("exp_group") == F.col("control_group"), "control").when(
        F.col("exp_group") == F.col("treatment_group"), "treatment"
    )
    return tagged.withColumn("role", role).drop("control_group", "treatment_group")


def group_sizes(units: DataFrame, by=("exp_group",)) -> DataFrame:
    """Units per group, largest first."""
    return units.groupBy(*by).agg(F.count("*").alias("users")).orderBy(F.desc("users"))


def pooled_ctr(units: DataFrame, by=("exp_group",)) -> DataFrame:
    """Users, summed likes and views and pooled CTR (sum likes / sum views) per group.

    Pooled CTR weighs users by views and so differs from the mean user CTR.
    """
    agg = units.groupBy(*by).agg(
        F.count("*").alias("users"),
        F.sum("likes").cast("long").alias("likes"),
        F.sum("views").cast("long").alias("views"),
    )
    return agg.withColumn("pooled_ctr", ratio("likes", "views"))


def smoothed_ctr(units: DataFrame, alpha: float = 5.0, prior: str = "pooled", by=("exp_group",)) -> DataFrame:
    """``(likes + alpha * g) / (views + alpha)`` per user, g being a per-group prior.

    ``prior="pooled"`` uses the group's pooled CTR; ``prior="sum"`` the sum
    of its users' CTRs (a prior that grows with the group, kept for
    comparison with analyses that used it).  Users with no views get the prior itself.  The per-group
    priors are one row per group and are broadcast.
    """
    by = list(by)
    if prior == "pooled":
        g = ratio(F.sum("likes"), F.sum("views"))
    elif prior == "sum":
        g = F.sum("ctr")
    else:
        raise ValueError(f"unknown prior {prior!r}")
    priors = units.groupBy(*by).agg(g.alias("_prior"))
    out = units.join(F.broadcast(priors), by)
    value = (F.col("likes") + F.lit(float(alpha)) * F.col("_prior")) / (F.col("views") + F.lit(float(alpha)))
    return out.withColumn("smoothed_ctr", value.cast("double")).drop("_prior")


def linearized_likes(units: DataFrame, by=("exp_id",)) -> DataFrame:
    """``likes - k * views`` per user, k being the control group's pooled CTR.

    ``units`` must carry ``role`` (see :func:`with_roles`).  Within the
    control group the metric sums to 0, and its mean difference between
    groups moves with the CTR difference while it has far less variance.
    """
    by = list(by)
    ctrl = units.where(F.col("role") == "control").groupBy(*by).agg(
        ratio(F.sum("likes"), F.sum("views")).alias("_k")
    )
    out = units.join(F.broadcast(ctrl), by, "left")
    return out.withColumn(
        "linearized_likes", (F.col("likes") - F.col("_k") * F.col("views")).cast("double")
    ).drop("_k")


def bucket_ctr(units: DataFrame, buckets: int = 50, by=("exp_group",)) -> DataFrame:
    """Pooled likes, views and CTR per group and hash bucket of users.

    ``bucket`` is unsigned XXH64 (seed 0) of the 8-byte user id modulo
    ``buckets``.  Bucket sums add up to the group totals.
    """
    tagged = units.withColumn("bucket", unsigned_bucket("user_id", buckets))
    agg = tagged.groupBy(*by, "bucket").agg(
        F.sum("likes").cast("long").alias("likes"),
        F.sum("views").cast("long").alias("views"),
    )
    return agg.withColumn("ctr", ratio("likes", "views"))


def group_summary(units: DataFrame, metrics=("ctr",), by=("exp_group",)) -> DataFrame:
    """Per group and metric: non-null count, mean and sample standard deviation.

    A group without any value has a count of 0 and nulls.
    """
    by = list(by)
    long = units.select(*by, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        by, list(metrics), "metric", "value"
    )
    return long.groupBy(*by, "metric").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
    )
