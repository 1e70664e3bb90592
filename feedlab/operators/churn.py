"""How likely recently active users are to stay away, learned from how earlier users behaved.

A user is known by two numbers on any date: days since they were last seen, and
days with activity among the last 28.  Earlier dates show how many users with
the same two numbers stayed away afterwards.  There are at most 406 such pairs,
so the model is fitted on that many counts, however many users there are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feedlab.functions.columns import as_date, date_lit, day_range

ACTIVE_DAYS = 28
"""Dates on which a user must have been seen to be scored."""
AWAY_DAYS = 14
"""Dates without activity that count as staying away."""
LOOKS = 5
"""Earlier dates that are learned from, each AWAY_DAYS before the next."""


def user_looks(feed: DataFrame, msgs: DataFrame, as_of) -> DataFrame:
    """One row per user and date looked at: ``user_id, look, since, days, stayed_away``.

    Look 0 is ``as_of`` itself, look ``k`` lies ``k * AWAY_DAYS`` days before.
    A look has the users seen on the ACTIVE_DAYS dates before it.  ``stayed_away``
    says whether they were not seen on the AWAY_DAYS dates from it on, which
    for all looks but 0 end before ``as_of``.
    """
    as_of = as_date(as_of)
    first = as_of - dt.timedelta(days=ACTIVE_DAYS + AWAY_DAYS * LOOKS)
    last = as_of + dt.timedelta(days=AWAY_DAYS - 1)
    seen = [day_range(log, first, last).select("user_id", F.to_date("time").alias("date")) for log in (feed, msgs)]
    days = seen[0].unionByName(seen[1]).distinct()
    back = F.datediff(date_lit(as_of), "date") - F.col("look") * AWAY_DAYS
    looks = days.withColumn("look", F.explode(F.sequence(F.lit(0), F.lit(LOOKS)))).withColumn("back", back)
    before = F.col("back") > 0
    return (
        looks.where(F.col("back").between(1 - AWAY_DAYS, ACTIVE_DAYS))
        .groupBy("user_id", "look")
        .agg(
            F.min(F.when(before, F.col("back"))).alias("since"),
            F.count_if(before).alias("days"),
            (F.count_if(~before) == 0).alias("stayed_away"),
        )
        .where("days > 0")
    )


def churn_scores(looks: DataFrame) -> DataFrame:
    """``user_id, score, stayed_away`` of the users of look 0; ``looks`` comes from :func:`user_looks`.

    The score is learned from the earlier looks alone.  Without any, it is 0.5.
    """
    cells = looks.where("look > 0").groupBy("since", "days").agg(
        F.count("*").alias("users"), F.count_if("stayed_away").alias("away")
    )
    weights = fit_shares(cells.collect())  # at most one row per pair of numbers up to ACTIVE_DAYS
    return looks.where("look = 0").select("user_id", _share(weights).alias("score"), "stayed_away")


def _terms(since, days, log) -> list:
    """What the log-odds of staying away are a sum of; the last one is the absence measured in usual gaps."""
    return [log(since), log(days), since * days / ACTIVE_DAYS]


def _share(weights: Sequence[float]) -> Column:
    odds = F.lit(float(weights[0]))
    for weight, term in zip(weights[1:], _terms(F.col("since"), F.col("days"), F.log)):
        odds = odds + F.lit(float(weight)) * term
    return 1 / (1 + F.exp(-odds))


def fit_shares(cells: Sequence[Row], ridge: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression on counts of ``users`` and those ``away``, by Newton's method."""
    since, days, users, away = np.array([(c.since, c.days, c.users, c.away) for c in cells], float).reshape(-1, 4).T
    terms = np.column_stack([np.ones(len(users)), *_terms(since, days, np.log)])
    weights = np.zeros(terms.shape[1])
    for _ in range(rounds):
        share = 1 / (1 + np.exp(-np.clip(terms @ weights, -30, 30)))
        slope = terms.T @ (away - users * share) - ridge * weights
        curve = (terms * (users * share * (1 - share))[:, None]).T @ terms + ridge * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights
