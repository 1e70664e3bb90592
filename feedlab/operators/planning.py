"""How long an experiment has to run, judged by past traffic."""

from __future__ import annotations

import datetime as dt
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlab.functions.columns import as_date, date_lit, day_range, ratio


def detectable_effects(feed: DataFrame, as_of, longest: int = 28, alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    """Per experiment group and length in days: users, mean and spread of their CTR, and the smallest detectable effect.

    A length of ``d`` days is judged by the ``d`` dates before ``as_of``.  The
    effect is a difference in mean CTR from a second group of the same size and
    spread, found with chance ``power`` by a two-sided test at level ``alpha``.
    A user's CTR changes only on days with rows, so each such day yields the
    user's CTR for all lengths up to the next one, and tasks sum these up at once.
    """
    as_of = as_date(as_of)
    rows = day_range(feed, as_of - dt.timedelta(days=longest), as_of - dt.timedelta(days=1)).where("exp_group is not null")
    days = rows.groupBy("exp_group", "user_id", F.datediff(date_lit(as_of), F.to_date("time")).alias("back")).agg(
        F.count_if(F.col("action") == "like").alias("likes"), F.count_if(F.col("action") == "view").alias("views")
    )
    own = Window.partitionBy("exp_group", "user_id").orderBy("back")
    until = F.coalesce(F.lead("back").over(own) - 1, F.lit(longest))
    ctr = ratio(F.sum("likes").over(own), F.sum("views").over(own))
    units = days.select("exp_group", ctr.alias("ctr"), F.sequence("back", until).alias("lengths"))
    figures = units.select("exp_group", "ctr", F.explode("lengths").alias("days")).groupBy("exp_group", "days").agg(
        F.count("ctr").alias("users"), F.avg("ctr").alias("mean"), F.stddev_samp("ctr").alias("sd")
    )
    grid = rows.select("exp_group").distinct().withColumn("days", F.explode(F.sequence(F.lit(1), F.lit(longest))))
    z = NormalDist().inv_cdf(1 - alpha / 2) + NormalDist().inv_cdf(power)
    out = grid.join(figures, ["exp_group", "days"], "left").withColumn("users", F.coalesce("users", F.lit(0)).cast("long"))
    out = out.withColumn("detectable", F.lit(z) * F.col("sd") * F.sqrt(ratio(F.lit(2), F.col("users"))))
    return out.select("exp_group", "days", "users", "mean", "sd", "detectable", ratio("detectable", "mean").alias("relative"))
