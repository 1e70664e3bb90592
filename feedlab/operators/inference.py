"""Two-sample hypothesis tests as aggregations.

Each test reduces a long table of ``(by..., role, value)`` to one row per
``by`` group, so many experiments, metrics, pairs or replicates are tested
in one job.  Group ``a`` is the control and ``b`` the treatment; statistics
are signed as ``b - a``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlab.functions.stats import normal_two_sided_p, student_two_sided_p
from feedlab.operators.ranking import exclusive_running_sums


def welch_ttest(
    df: DataFrame,
    value: str,
    role: str = "role",
    by: Sequence[str] = (),
    a: str = "control",
    b: str = "treatment",
    alpha: float = 0.05,
) -> DataFrame:
    """Two-sided unequal-variance (Welch) t-test of ``value`` between roles.

    With ``e = var_samp / n`` per group: ``t = (mean_b - mean_a) /
    sqrt(e_a + e_b)`` and the Welch-Satterthwaite ``df``; the p-value is the
    two-sided Student tail.  t, df and p are NULL when a group has fewer
    than two values or both variances are 0; ``reject`` is then false.
    NULL values are left out; a ``by`` group with nothing else has counts of 0.
    Returns ``n_a, n_b, mean_a, mean_b, t, df, p_value, reject`` per ``by`` group.
    """
    rows = df.where(F.col(role).isin(a, b))
    v = F.col(value).cast("double")
    in_a, in_b = F.col(role) == a, F.col(role) == b
    agg = rows.groupBy(*by).agg(
        F.count(F.when(in_a, v)).alias("n_a"),
        F.count(F.when(in_b, v)).alias("n_b"),
        F.avg(F.when(in_a, v)).alias("mean_a"),
        F.avg(F.when(in_b, v)).alias("mean_b"),
        F.var_samp(F.when(in_a, v)).alias("_var_a"),
        F.var_samp(F.when(in_b, v)).alias("_var_b"),
    )
    return welch_from_moments(agg, alpha)


def welch_from_moments(agg: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Finish a Welch test from ``n_a, n_b, mean_a, mean_b, _var_a, _var_b``."""
    e_a = F.col("_var_a") / F.col("n_a")
    e_b = F.col("_var_b") / F.col("n_b")
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & ((e_a + e_b) > 0)
    t = F.when(ok, (F.col("mean_b") - F.col("mean_a")) / F.sqrt(e_a + e_b))
    dof = F.when(
        ok,
        (e_a + e_b) * (e_a + e_b)
        / (e_a * e_a / (F.col("n_a") - 1) + e_b * e_b / (F.col("n_b") - 1)),
    )
    out = agg.withColumn("t", t).withColumn("df", dof)
    out = out.withColumn("p_value", student_two_sided_p(F.col("t"), F.col("df")))
    out = out.withColumn("reject", F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)))
    return out.drop("_var_a", "_var_b")


def mann_whitney(
    df: DataFrame,
    value: str,
    role: str = "role",
    by: Sequence[str] = (),
    a: str = "control",
    b: str = "treatment",
    alpha: float = 0.05,
    count: str | None = None,
) -> DataFrame:
    """Two-sided Mann-Whitney U test with tie and continuity corrections.

    ``u`` is the U of group b: the number of (b, a) pairs with b larger plus
    half the ties.  The normal approximation is always used, also for small
    samples: ``sigma^2 = n_a n_b / 12 (N + 1 - sum(c^3 - c) / (N (N - 1)))``
    over tie classes c, ``z = (|U - n_a n_b / 2| - 0.5) / sigma`` and
    ``p = min(1, 2 P(Z > z))``.  z and p are NULL when sigma is 0 or a group
    is empty.  Values are compared exactly.  ``count`` names a column that
    says how many units a row stands for; without it, each row is one.

    Values are collapsed to per-value counts and the counts of smaller
    values come from a range-split running sum, so no task holds a group.
    """
    by = list(by)
    rows = df.where(F.col(value).isNotNull() & F.col(role).isin(a, b))
    units = F.lit(1) if count is None else F.col(count)
    counts = rows.groupBy(*by, value).agg(
        F.sum(F.when(F.col(role) == a, units).otherwise(0)).cast("double").alias("_ca"),
        F.sum(F.when(F.col(role) == b, units).otherwise(0)).cast("double").alias("_cb"),
    )
    cum = exclusive_running_sums(counts, by, value, ["_ca"])
    c = F.col("_ca") + F.col("_cb")
    agg = cum.groupBy(*by).agg(
        F.coalesce(F.sum("_ca"), F.lit(0.0)).cast("long").alias("n_a"),
        F.coalesce(F.sum("_cb"), F.lit(0.0)).cast("long").alias("n_b"),
        F.coalesce(F.sum(F.col("_cb") * (F.col("_ca_below") + F.col("_ca") / 2.0)), F.lit(0.0)).alias("u"),
        F.coalesce(F.sum(c * c * c - c), F.lit(0.0)).alias("_ties"),
    )
    return mann_whitney_from_sums(agg, alpha)


def mann_whitney_from_sums(agg: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Finish a rank test from ``n_a, n_b, u, _ties``."""
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    n = na + nb
    var = na * nb / 12.0 * (n + 1.0 - F.col("_ties") / (n * (n - 1.0)))
    ok = (F.col("n_a") > 0) & (F.col("n_b") > 0) & (n > 1)
    sigma = F.when(ok & (var > 0), F.sqrt(var))
    z = (F.abs(F.col("u") - na * nb / 2.0) - 0.5) / sigma
    out = agg.withColumn("z", z)
    out = out.withColumn("p_value", normal_two_sided_p(F.col("z")))
    out = out.withColumn("reject", F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)))
    return out.drop("_ties")


def false_positive_rate(pvalues: DataFrame, p_col: str = "p_value", alpha: float = 0.05, by: Sequence[str] = ()) -> DataFrame:
    """Share of tests with ``p < alpha``; near alpha for a sound split."""
    return pvalues.groupBy(*by).agg(
        F.count_if(F.col(p_col) < F.lit(alpha)).alias("rejected"),
        F.count(p_col).alias("tests"),
    ).withColumn("fpr", F.col("rejected") / F.col("tests"))


def pvalue_summary(pvalues: DataFrame, p_col: str = "p_value", alpha: float = 0.05) -> DataFrame:
    """One row: tests, rejected (``p < alpha``) and the KS distance to Uniform(0, 1).

    ``ks_uniform = max_i max(i / R - p_(i), p_(i) - (i - 1) / R)`` over the
    sorted p-values, ties handled as one step of the empirical
    distribution.  The ranks come from the range-split running sums.
    """
    counts = pvalues.where(F.col(p_col).isNotNull()).groupBy(p_col).agg(F.count("*").alias("_c"))
    total = counts.agg(F.sum("_c").alias("r")).first()["r"] or 0
    cum = exclusive_running_sums(counts, [], p_col, ["_c"])
    p, r = F.col(p_col), F.lit(float(max(total, 1)))
    gap = F.greatest((F.col("_c_below") + F.col("_c")) / r - p, p - F.col("_c_below") / r)
    return cum.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("tests"),
        F.coalesce(F.sum(F.when(p < F.lit(alpha), F.col("_c"))), F.lit(0)).cast("long").alias("rejected"),
        F.max(gap).alias("ks_uniform"),
    )


def ks_uniform(pvalues: DataFrame, p_col: str = "p_value") -> DataFrame:
    """The KS distance of the p-values to Uniform(0, 1), as a one-row table."""
    return pvalue_summary(pvalues, p_col).select("ks_uniform")
