"""Scores of users who may stay away: their quality, and that they come from the past alone."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from feedlab.operators.churn import churn_scores, user_looks
from feedlab.plans import audience_jobs as jobs
from feedlab.plans import inputs

AS_OF = dt.date(2025, 5, 18)


def test_scores_tell_who_stays_away(spark, sf001):
    rows = jobs.churn_scores(spark, sf001).collect()
    score = np.array([r.score for r in rows])
    away = np.array([r.stayed_away for r in rows])
    assert len({r.user_id for r in rows}) == len(rows) >= 400 and ((score >= 0) & (score <= 1)).all()
    ahead = score[away][:, None] - score[~away][None]
    assert ((ahead > 0) + 0.5 * (ahead == 0)).mean() >= 0.8
    assert ((score - away) ** 2).mean() <= 0.8 * away.mean() * (1 - away.mean())


def test_later_rows_change_no_score(spark, sf001):
    feed, msgs = inputs.feed(spark, sf001), inputs.messages(spark, sf001)
    past = churn_scores(user_looks(feed.where(f"time < '{AS_OF}'"), msgs.where(f"time < '{AS_OF}'"), AS_OF)).collect()
    assert {r.user_id: r.score for r in past} == {r.user_id: r.score for r in jobs.churn_scores(spark, sf001).collect()}
    assert past and all(r.stayed_away for r in past)


def test_edges_of_the_periods(spark):
    """Made-up users seen on single days around the date."""
    seen = {1: [-28], 2: [-29], 3: [-1, 0], 4: [-1, 13], 5: [-1, 14], 6: [0], 7: [-1, -1, -3]}
    rows = [(user, dt.datetime.combine(AS_OF, dt.time(23, 59)) + dt.timedelta(days=d)) for user, days in seen.items() for d in days]
    log = spark.createDataFrame(rows, "user_id long, time timestamp_ntz")
    looks = {r.user_id: (r.since, r.days, r.stayed_away) for r in user_looks(log, log.limit(0), AS_OF).where("look = 0").collect()}
    assert looks == {1: (28, 1, True), 3: (1, 1, False), 4: (1, 1, False), 5: (1, 1, True), 7: (1, 2, True)}


def test_nothing_to_learn_from(spark):
    log = spark.createDataFrame([(1, dt.datetime(2025, 5, 17))], "user_id long, time timestamp_ntz")
    assert [tuple(r) for r in churn_scores(user_looks(log, log, AS_OF)).collect()] == [(1, pytest.approx(0.5), True)]
    assert churn_scores(user_looks(log.limit(0), log.limit(0), AS_OF)).isEmpty()
