"""Rolling distinct users stay exact, and the table behind them small, however far apart user ids are."""

from __future__ import annotations

import datetime as dt
import random

from feedlab.operators import audience

FIRST = dt.date(2025, 1, 1)


def made_up_days(n_users: int = 300):
    """Made-up rows of user-day flags: some users have two channels on a day, and one row has no user."""
    rng = random.Random(5)
    rows = {(FIRST, None, "ads", 1, 0, 1, 0)}
    for user in range(n_users):
        for day in rng.sample(range(60), rng.randint(1, 6)):
            for source in rng.sample(["ads", "organic", None], rng.randint(1, 2)):
                flags = [rng.randint(0, 1) for _ in range(4)]
                rows.add((FIRST + dt.timedelta(day), user * 10_000_000_019, source, *flags))
    return sorted(rows, key=str)


def test_counts_are_exact_and_stored_rows_do_not_grow_with_users(spark):
    rows = made_up_days()
    days = spark.createDataFrame(rows, "date date, user_id long, source string, _ios int, _android int, _g0 int, _g1 int")
    returns = audience.segment_returns(days).persist()
    assert returns.count() <= 60 * len(audience.SEGMENTS) * 28
    assert returns.agg({"users": "sum"}).first()[0] > returns.count() / 2
    assert {field.dataType.typeName() for field in returns.schema} == {"date", "string", "integer", "long"}

    seen = {name: set() for name in audience.SEGMENTS}
    for date, user, source, ios, android, g0, g1 in rows:
        flags = {"all": 1, "ios": ios, "android": android, "gender_0": g0, "gender_1": g1, source: 1}
        for name in seen:
            if flags.get(name) and user is not None:
                seen[name].add((date, user))
    got = {(r["date"], r["segment"]): (r["dau"], r["wau"], r["mau"]) for r in audience.rolling_active_users(returns).collect()}
    dates = [FIRST + dt.timedelta(i) for i in range((max(r[0] for r in rows) - FIRST).days + 1)]
    want = {
        (d, name): tuple(len({u for day, u in seen[name] if 0 <= (d - day).days < n}) for n in (1, 7, 28))
        for d in dates
        for name in seen
    }
    assert got == want
