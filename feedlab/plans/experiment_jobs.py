"""Experiment analyses: unit tables, CTR metrics, tests, bootstraps, A/A checks.

Group roles come from the experiment registry: ``control_group`` is the
control (a) and ``treatment_group`` the treatment (b); differences are
treatment minus control.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedlab.functions.columns import day_range, ratio
from feedlab.functions.stats import normal_two_sided_p
from feedlab.operators import diagnostics as diag
from feedlab.operators import experiments as exp
from feedlab.operators import guardrails
from feedlab.operators import inference as inf
from feedlab.operators import planning
from feedlab.operators import post_effects as pe
from feedlab.operators import quantile_effects as qe
from feedlab.operators import resampling as rs
from feedlab.plans import inputs
from feedlab.sources.schemas import UNIT_SCHEMA
from feedlab.sources.tables import work_dir, write_partitions

SEED = 20250310
UNIT_COLUMNS = ["exp_group", "user_id", "likes", "views", "ctr"]
REPORT_COLUMNS = ["method", "n_a", "n_b", "statistic", "p_value", "reject"]


def _registry(spark: SparkSession, data_dir: str, exp_id: int | None) -> DataFrame:
    reg = inputs.experiments(spark, data_dir)
    return reg if exp_id is None else reg.where(F.col("exp_id") == F.lit(int(exp_id)))


def _spec(reg: DataFrame):
    """The single registry row of an experiment (its parameters)."""
    row = reg.select("exp_id", "start_date", "end_date", "control_group", "treatment_group").first()
    if row is None:
        raise ValueError("experiment not found in the registry")
    return row


def units_of(spark: SparkSession, data_dir: str, exp_id: int | None, by: Sequence[str] = ()):
    """(units with roles, registry rows, parameters of a single experiment or None)."""
    reg = _registry(spark, data_dir, exp_id)
    spec, span = None, None
    if exp_id is not None:
        spec = _spec(reg)
        span = Row(start=spec["start_date"], end=spec["end_date"])
    units = exp.experiment_units(inputs.feed(spark, data_dir), reg, span, by)
    return exp.with_roles(units, reg), reg, spec


def experiment_user_ctr(spark: SparkSession, data_dir: str, exp_id: int = 2) -> DataFrame:
    """Likes, views and CTR per group and user over the experiment's window."""
    units, _, _ = units_of(spark, data_dir, exp_id)
    return units.select(*UNIT_COLUMNS)


def experiment_units_all(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The unit table of every registered experiment, written partitioned by exp_id."""
    target = target or work_dir(spark, "experiment_units")
    units, _, _ = units_of(spark, data_dir, None)
    # Rewriting replaces only the experiments present, so one experiment can be rebuilt alone.
    write_partitions(units.select(*UNIT_SCHEMA.fieldNames()), target, ("exp_id",), cluster_by=("exp_group", "user_id"))
    stored = spark.read.schema(UNIT_SCHEMA).parquet(target)
    return stored.select("exp_id", *UNIT_COLUMNS)


def experiment_group_sizes(spark: SparkSession, data_dir: str, exp_id: int = 2) -> DataFrame:
    """Users per group in the experiment window."""
    units, _, _ = units_of(spark, data_dir, exp_id)
    return exp.group_sizes(units)


def pooled_ctr_by_group(spark: SparkSession, data_dir: str, exp_id: int = 2) -> DataFrame:
    """Users, likes, views and pooled CTR per group."""
    units, _, _ = units_of(spark, data_dir, exp_id)
    return exp.pooled_ctr(units)


def smoothed_user_ctr(spark: SparkSession, data_dir: str, exp_id: int = 2, alpha: float = 5.0, prior: str = "pooled") -> DataFrame:
    """Per-user CTR smoothed toward the group's prior."""
    units, _, _ = units_of(spark, data_dir, exp_id)
    return exp.smoothed_ctr(units, alpha, prior).select(*UNIT_COLUMNS, "smoothed_ctr")


def linearized_likes(spark: SparkSession, data_dir: str, exp_id: int = 2) -> DataFrame:
    """Per-user likes linearized by the control group's pooled CTR."""
    units, _, _ = units_of(spark, data_dir, exp_id)
    return exp.linearized_likes(units).select("exp_group", "user_id", "likes", "views", "linearized_likes")


def bucketed_ctr(spark: SparkSession, data_dir: str, exp_id: int = 2, buckets: int = 50) -> DataFrame:
    """Pooled likes, views and CTR per group and user hash bucket."""
    units, _, _ = units_of(spark, data_dir, exp_id)
    return exp.bucket_ctr(units, buckets).select("exp_group", "bucket", "likes", "views", "ctr")


def group_summary_stats(spark: SparkSession, data_dir: str, exp_id: int = 2) -> DataFrame:
    """Count, mean and sample standard deviation of CTR and smoothed CTR per group."""
    units, _, _ = units_of(spark, data_dir, exp_id)
    return exp.group_summary(exp.smoothed_ctr(units), ("ctr", "smoothed_ctr"))


def _welch_row(result: DataFrame, *keys: str) -> DataFrame:
    return result.select(
        *keys,
        F.col("n_a").alias("n_control"),
        F.col("n_b").alias("n_treatment"),
        F.col("mean_a").alias("mean_control"),
        F.col("mean_b").alias("mean_treatment"),
        "t",
        "df",
        "p_value",
        "reject",
    )


def _rank_test(units: DataFrame, reg: DataFrame, alpha: float) -> DataFrame:
    """Rank-sum test of one experiment's CTRs; keyed by experiment, so that the log is read once."""
    result = _with_every_row(reg.select("exp_id"), inf.mann_whitney(units, "ctr", by=["exp_id"], alpha=alpha))
    return result.select(
        F.col("n_a").alias("n_control"),
        F.col("n_b").alias("n_treatment"),
        F.coalesce("u", F.lit(0.0)).alias("u"),
        "z",
        "p_value",
        "reject",
    )


def welch_ttest_ctr(spark: SparkSession, data_dir: str, exp_id: int = 2, alpha: float = 0.05) -> DataFrame:
    """Welch t-test of user CTR, treatment minus control."""
    units, _, _ = units_of(spark, data_dir, exp_id)
    return _welch_row(inf.welch_ttest(units, "ctr", alpha=alpha))


def mann_whitney_ctr(spark: SparkSession, data_dir: str, exp_id: int = 2, alpha: float = 0.05) -> DataFrame:
    """Rank-sum test of user CTR between treatment and control."""
    units, reg, _ = units_of(spark, data_dir, exp_id)
    return _rank_test(units, reg, alpha)


def _bucket_units(units: DataFrame, buckets: int) -> DataFrame:
    return exp.bucket_ctr(units, buckets, by=("exp_id", "exp_group", "role"))


def welch_ttest_buckets(spark: SparkSession, data_dir: str, exp_id: int = 2, buckets: int = 50, alpha: float = 0.05) -> DataFrame:
    """Welch t-test on bucket CTRs."""
    units, _, _ = units_of(spark, data_dir, exp_id)
    return _welch_row(inf.welch_ttest(_bucket_units(units, buckets), "ctr", alpha=alpha))


def mann_whitney_buckets(spark: SparkSession, data_dir: str, exp_id: int = 2, buckets: int = 50, alpha: float = 0.05) -> DataFrame:
    """Rank-sum test on bucket CTRs."""
    units, reg, _ = units_of(spark, data_dir, exp_id)
    return _rank_test(_bucket_units(units, buckets), reg, alpha)


def smoothed_ctr_ttest(spark: SparkSession, data_dir: str, exp_id: int = 2, alpha: float = 5.0, prior: str = "pooled") -> DataFrame:
    """Welch t-test of smoothed user CTR."""
    units, _, _ = units_of(spark, data_dir, exp_id)
    smoothed = exp.smoothed_ctr(units, alpha, prior, by=("exp_id", "exp_group"))
    return _welch_row(inf.welch_ttest(smoothed, "smoothed_ctr"))


def linearized_ttest(spark: SparkSession, data_dir: str, exp_id: int = 2, alpha: float = 0.05) -> DataFrame:
    """Welch t-test of linearized likes over all users of both groups."""
    units, _, _ = units_of(spark, data_dir, exp_id)
    return _welch_row(inf.welch_ttest(exp.linearized_likes(units), "linearized_likes", alpha=alpha))


def poisson_bootstrap_ctr(spark: SparkSession, data_dir: str, exp_id: int = 2, replicates: int = 2000, seed: int = SEED) -> DataFrame:
    """Poisson(1)-weighted replicates of each group's pooled CTR."""
    units, _, _ = units_of(spark, data_dir, exp_id)
    return rs.poisson_bootstrap(units, replicates, seed).select("exp_group", F.col("replicate").cast("int"), "ctr")


def bootstrap_ctr_comparison(spark: SparkSession, data_dir: str, exp_id: int = 2, replicates: int = 2000, seed: int = SEED) -> DataFrame:
    """Mean, percentile interval and range of both groups' and the difference's replicates."""
    units, _, spec = units_of(spark, data_dir, exp_id)
    boot = rs.poisson_bootstrap(units, replicates, seed)
    out = rs.bootstrap_compare(boot, spec["control_group"], spec["treatment_group"])
    return out.select("series", "mean", "lower", "upper", "min", "max", "overlap")


def ab_test_report(spark: SparkSession, data_dir: str, exp_id: int = 2, buckets: int = 50, replicates: int = 2000, seed: int = SEED, alpha: float = 0.05) -> DataFrame:
    """One row per method comparing control (a) and treatment (b) CTR.

    The unit table is materialized once and shared by all methods.
    """
    units, _, spec = units_of(spark, data_dir, exp_id)
    units = inputs.materialize(units)
    bucket_units = _bucket_units(units, buckets)

    def welch(df, value, name):
        r = inf.welch_ttest(df, value, alpha=alpha)
        return r.select(F.lit(name).alias("method"), "n_a", "n_b", F.col("t").alias("statistic"), "p_value", "reject")

    def rank(df, value, name):
        r = inf.mann_whitney(df, value, alpha=alpha)
        return r.select(F.lit(name).alias("method"), "n_a", "n_b", F.col("u").alias("statistic"), "p_value", "reject")

    boot = rs.poisson_bootstrap(units, replicates, seed)
    comp = rs.bootstrap_compare(boot, spec["control_group"], spec["treatment_group"])
    diff = comp.where(F.col("series") == "difference")
    sizes = units.agg(
        F.count_if(F.col("role") == "control").alias("n_a"), F.count_if(F.col("role") == "treatment").alias("n_b")
    ).first()
    boot_row = diff.select(
        F.lit("poisson_bootstrap").alias("method"),
        F.lit(sizes["n_a"]).cast("long").alias("n_a"),
        F.lit(sizes["n_b"]).cast("long").alias("n_b"),
        F.col("mean").alias("statistic"),
        F.lit(None).cast("double").alias("p_value"),
        F.coalesce(((F.col("lower") > 0) & (F.col("upper") > 0)) | ((F.col("lower") < 0) & (F.col("upper") < 0)), F.lit(False)).alias("reject"),
    )
    parts = [
        welch(units, "ctr", "ttest_ctr"),
        rank(units, "ctr", "mannwhitney_ctr"),
        welch(exp.smoothed_ctr(units, by=("exp_id", "exp_group")), "smoothed_ctr", "ttest_smoothed_ctr"),
        welch(bucket_units, "ctr", "ttest_buckets"),
        rank(bucket_units, "ctr", "mannwhitney_buckets"),
        boot_row,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*REPORT_COLUMNS)


def experiment_report_all(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """User-level CTR t-test and rank test of every registered experiment, in one job."""
    units, reg, _ = units_of(spark, data_dir, None)
    units = inputs.materialize(units)
    t = inf.welch_ttest(units, "ctr", by=["exp_id"], alpha=alpha).select(
        "exp_id", F.lit("ttest_ctr").alias("method"), "n_a", "n_b", F.col("t").alias("statistic"), "p_value", "reject"
    )
    u = inf.mann_whitney(units, "ctr", by=["exp_id"], alpha=alpha).select(
        "exp_id", F.lit("mannwhitney_ctr").alias("method"), "n_a", "n_b", F.col("u").alias("statistic"), "p_value", "reject"
    )
    results = t.unionByName(u)
    methods = reg.select("exp_id").withColumn("method", F.explode(F.array(F.lit("ttest_ctr"), F.lit("mannwhitney_ctr"))))
    out = methods.join(results, ["exp_id", "method"], "left")
    return out.select(
        "exp_id",
        "method",
        F.coalesce("n_a", F.lit(0)).cast("long").alias("n_a"),
        F.coalesce("n_b", F.lit(0)).cast("long").alias("n_b"),
        F.when(F.coalesce("n_a", F.lit(0)) + F.coalesce("n_b", F.lit(0)) > 0, F.col("statistic")).alias("statistic"),
        "p_value",
        F.coalesce("reject", F.lit(False)).alias("reject"),
    )


def experiment_report_per_day(spark: SparkSession, data_dir: str, exp_id: int = 2, alpha: float = 0.05) -> DataFrame:
    """User-level CTR t-test and rank test for each day of the window: is the effect stable or a novelty?"""
    units, reg, _ = units_of(spark, data_dir, exp_id, by=["date"])
    units = inputs.materialize(units.where("ctr is not null"))
    means = ("n_a", "n_b", "mean_a", "mean_b")
    t = inf.welch_ttest(units, "ctr", by=["date"], alpha=alpha)
    u = inf.mann_whitney(units, "ctr", by=["date"], alpha=alpha)
    u = u.select("date", F.when((F.col("n_a") > 0) & (F.col("n_b") > 0), F.col("u")).alias("u"), F.struct("p_value", "reject").alias("rank"))
    tests = t.join(u, "date").select(
        "date",
        *means,
        F.inline(
            F.array(
                F.struct(F.lit("ttest_ctr").alias("method"), F.col("t").alias("statistic"), "p_value", "reject"),
                F.struct(F.lit("mannwhitney_ctr").alias("method"), F.col("u").alias("statistic"), "rank.p_value", "rank.reject"),
            )
        ),
    )
    days = reg.select(F.explode(F.sequence("start_date", "end_date")).alias("date"))
    methods = F.explode(F.array(F.lit("ttest_ctr"), F.lit("mannwhitney_ctr"))).alias("method")
    return _with_every_row(days.select("date", methods), tests).select(
        "date", "method", *means, "statistic", "p_value", "reject"
    )


def experiment_segment_report(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """CTR t-test of every experiment within each gender, system and channel: who gains, who loses?"""
    dimensions = ["gender", "os", "source"]
    reg = inputs.experiments(spark, data_dir)
    units = exp.experiment_units(inputs.feed(spark, data_dir), reg, by=dimensions)
    segments = exp.with_roles(exp.segment_units(units, dimensions), reg)
    keys = ["exp_id", "dimension", "dimension_value"]
    tests = _welch_row(inf.welch_ttest(segments, "ctr", by=keys, alpha=alpha), *keys)
    return tests.drop("df")


def experiment_report_prior_adjusted(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Every experiment's CTR t-test before and after removing what each user's earlier CTR explains."""
    units, reg, _ = units_of(spark, data_dir, None)
    prior = exp.prior_ctr(inputs.feed(spark, data_dir), reg)
    units = inputs.materialize(units.where("ctr is not null").join(prior, ["exp_id", "user_id"], "left"))
    units = exp.prior_adjusted(units)
    raw = inf.welch_ttest(units, "ctr", by=["exp_id"]).select("exp_id", F.col("t").alias("t_raw"), F.col("p_value").alias("p_raw"))
    fit = units.groupBy("exp_id").agg(
        F.count("prior_ctr").alias("covered"),
        F.max("theta").alias("theta"),
        F.try_divide(F.var_samp("adjusted"), F.var_samp("ctr")).alias("variance_kept"),
    )
    tests = inf.welch_ttest(units, "adjusted", by=["exp_id"], alpha=alpha).join(raw, "exp_id").join(fit, "exp_id")
    return _with_every_row(reg.select("exp_id"), tests).select(
        "exp_id",
        F.col("n_a").alias("n_control"),
        F.col("n_b").alias("n_treatment"),
        F.coalesce("covered", F.lit(0)).cast("long").alias("covered"),
        F.coalesce("theta", F.lit(0.0)).alias("theta"),
        "variance_kept", "t_raw", "p_raw", "t", "p_value", "reject",
    )


def linearization_report(spark: SparkSession, data_dir: str, window_id: int = 2, alpha: float = 0.05) -> DataFrame:
    """Per compared pair of the window: t-test on user CTR beside one on linearized likes."""
    reg_all = inputs.experiments(spark, data_dir)
    anchor = reg_all.where(F.col("exp_id") == F.lit(int(window_id))).select("start_date", "end_date")
    reg = reg_all.join(F.broadcast(anchor), ["start_date", "end_date"])
    units = exp.with_roles(exp.experiment_units(inputs.feed(spark, data_dir), reg), reg)
    lin = exp.linearized_likes(units)
    long = lin.select("exp_id", "role", F.lit("ctr").alias("metric"), F.col("ctr").alias("value")).unionByName(
        lin.select("exp_id", "role", F.lit("linearized_likes").alias("metric"), F.col("linearized_likes").alias("value"))
    )
    r = inf.welch_ttest(long, "value", by=["exp_id", "metric"], alpha=alpha)
    metrics = F.explode(F.array(F.lit("ctr"), F.lit("linearized_likes"))).alias("metric")
    return _with_every_row(reg.select("exp_id", metrics), r).select(
        "exp_id", "metric", "n_a", "n_b", "t", "df", "p_value", "reject"
    )


def _with_every_row(keys: DataFrame, results: DataFrame) -> DataFrame:
    """Test results for all ``keys``; a test without any value has counts of 0 and rejects nothing."""
    out = keys.join(results, keys.columns, "left")
    counts = {n: F.coalesce(n, F.lit(0)).cast("long") for n in ("n_a", "n_b")}
    return out.withColumns(counts | {"reject": F.coalesce("reject", F.lit(False))})


def sample_ratio_check(
    spark: SparkSession, data_dir: str, control_share: float = 0.5, treatment_share: float = 0.5, alpha: float = 0.05
) -> DataFrame:
    """Chi-square test of every experiment's group sizes against the planned split.

    All users of the window count, with or without a CTR.  ``reject`` says
    that the split is off, and results of the experiment should not be read.
    """
    units, reg, _ = units_of(spark, data_dir, None)
    sizes = units.groupBy("exp_id").agg(
        F.count_if(F.col("role") == "control").alias("n_control"),
        F.count_if(F.col("role") == "treatment").alias("n_treatment"),
    )
    n = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_control", "n_treatment")}
    out = reg.select("exp_id").join(sizes, "exp_id", "left").withColumns(n)
    users = F.col("n_control") + F.col("n_treatment")
    out = out.withColumns({"expected_control": users * control_share, "expected_treatment": users * treatment_share})
    off = [
        F.try_divide(F.pow(F.col(f"n_{g}") - F.col(f"expected_{g}"), 2), F.col(f"expected_{g}"))
        for g in ("control", "treatment")
    ]
    out = out.withColumn("chi2", off[0] + off[1])
    # With one degree of freedom, chi2 is the square of a standard normal variable.
    out = out.withColumn("p_value", normal_two_sided_p(F.sqrt("chi2")))
    return out.withColumn("reject", F.coalesce(F.col("p_value") < alpha, F.lit(False)))


def all_pairs_group_tests(spark: SparkSession, data_dir: str, exp_id: int = 2, alpha: float = 0.05) -> DataFrame:
    """User-CTR t-test and rank test for every pair of groups in the window, in one job.

    Units are summed up once: by group for the t-test, and by group and CTR for
    the rank test.  Only these sums are copied into the pairs.
    """
    window = _registry(spark, data_dir, exp_id).select("start_date", "end_date").first()
    if window is None:
        raise ValueError("experiment not found in the registry")
    rows = day_range(inputs.feed(spark, data_dir), window["start_date"], window["end_date"])
    rows = rows.where(F.col("exp_group").isNotNull())
    units = rows.groupBy("exp_group", "user_id").agg(
        F.count_if(F.col("action") == "like").alias("likes"),
        F.count_if(F.col("action") == "view").alias("views"),
    ).withColumn("ctr", ratio("likes", "views"))
    units = inputs.materialize(units)
    present = sorted(r["exp_group"] for r in units.select("exp_group").distinct().collect())
    pairs = spark.createDataFrame(
        [(a, b) for i, a in enumerate(present) for b in present[i + 1 :]], "group_a INT, group_b INT"
    )
    keys = ["group_a", "group_b"]
    moments = pairs
    for side in ("a", "b"):
        of_group = units.groupBy(F.col("exp_group").alias(f"group_{side}")).agg(
            F.count("ctr").alias(f"n_{side}"), F.avg("ctr").alias(f"mean_{side}"), F.var_samp("ctr").alias(f"_var_{side}")
        )
        moments = moments.join(of_group, f"group_{side}")
    t = inf.welch_from_moments(moments, alpha).select(
        *keys, F.lit("ttest_ctr").alias("method"), "n_a", "n_b", F.col("t").alias("statistic"), "p_value", "reject"
    )
    values = _usable(units).groupBy("exp_group", "ctr").agg(F.count("*").alias("units"))
    as_a = values.join(F.broadcast(pairs), values.exp_group == pairs.group_a).withColumn("role", F.lit("control"))
    as_b = values.join(F.broadcast(pairs), values.exp_group == pairs.group_b).withColumn("role", F.lit("treatment"))
    u = inf.mann_whitney(as_a.unionByName(as_b), "ctr", by=keys, alpha=alpha, count="units").select(
        *keys, F.lit("mannwhitney_ctr").alias("method"), "n_a", "n_b", F.col("u").alias("statistic"), "p_value", "reject"
    )
    methods = F.explode(F.array(F.lit("ttest_ctr"), F.lit("mannwhitney_ctr"))).alias("method")
    return _with_every_row(pairs.select(*keys, methods), t.unionByName(u)).select(
        F.col("group_a").cast("int"), F.col("group_b").cast("int"), "method", "n_a", "n_b", "statistic", "p_value", "reject"
    )


def _usable(units: DataFrame) -> DataFrame:
    return units.where(F.col("ctr").isNotNull())


def _aa_size(units: DataFrame, spec, size: int) -> tuple[int, dict]:
    counts = {
        r["exp_group"]: r["n"]
        for r in units.groupBy("exp_group").agg(F.count("*").alias("n")).collect()
    }
    groups = [spec["control_group"], spec["treatment_group"]]
    smallest = min(counts.get(g, 0) for g in groups)
    if smallest < 2:
        raise ValueError("each group needs at least two users with a CTR for an A/A check")
    return min(size, smallest // 2), {g: counts.get(g, 0) for g in groups}


def aa_subsample_table(spark: SparkSession, data_dir: str, exp_id: int, replicates: int, size: int, seed: int):
    """(subsamples, size used, registry row) of an A/A check."""
    units, _, spec = units_of(spark, data_dir, exp_id)
    usable = inputs.materialize(_usable(units).select("exp_group", "user_id", "ctr", "role"))
    s, sizes = _aa_size(usable, spec, size)
    sub = rs.subsample(usable, s, replicates, seed, group_sizes=sizes)
    return sub, s, spec


def aa_subsamples(spark: SparkSession, data_dir: str, exp_id: int = 1, replicates: int = 10000, size: int = 500, seed: int = SEED) -> DataFrame:
    """Per A/A replicate, equal-size subsamples of both groups without replacement."""
    sub, _, _ = aa_subsample_table(spark, data_dir, exp_id, replicates, size, seed)
    return sub.select(F.col("replicate").cast("int"), "exp_group", "user_id", "ctr")


def _aa_tests(sub: DataFrame) -> DataFrame:
    return inf.welch_ttest(sub, "ctr", by=["replicate"]).select(F.col("replicate").cast("int"), "t", "p_value")


def aa_pvalues(spark: SparkSession, data_dir: str, exp_id: int = 1, replicates: int = 10000, size: int = 500, seed: int = SEED) -> DataFrame:
    """The Welch p-value of every A/A replicate."""
    sub, _, _ = aa_subsample_table(spark, data_dir, exp_id, replicates, size, seed)
    return _aa_tests(sub)


def aa_split_check(spark: SparkSession, data_dir: str, exp_id: int = 1, replicates: int = 10000, size: int = 500, alpha: float = 0.05, seed: int = SEED) -> DataFrame:
    """One row: replicates, size, rejected, false positive rate and KS distance to uniform."""
    sub, s, _ = aa_subsample_table(spark, data_dir, exp_id, replicates, size, seed)
    # The summary reads the p-values more than once; compute them once.
    summary = inf.pvalue_summary(inputs.materialize(_aa_tests(sub)), alpha=alpha)
    return summary.select(
        F.lit(int(replicates)).cast("long").alias("replicates"),
        F.lit(int(s)).cast("long").alias("size"),
        F.col("rejected").cast("long").alias("rejected"),
        (F.col("rejected") / F.lit(float(replicates))).alias("fpr"),
        "ks_uniform",
    )


def aa_pvalue_histogram(spark: SparkSession, data_dir: str, exp_id: int = 1, replicates: int = 10000, size: int = 500, seed: int = SEED, bins: int = 20) -> DataFrame:
    """A/A p-values in equal bins on [0, 1], the last closed on the right."""
    sub, _, _ = aa_subsample_table(spark, data_dir, exp_id, replicates, size, seed)
    tests = _aa_tests(sub).where(F.col("p_value").isNotNull())
    b = F.least(F.floor(F.col("p_value") * bins).cast("int") + 1, F.lit(bins))
    counts = tests.groupBy(b.alias("bin")).agg(F.count("*").alias("replicates"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(F.broadcast(counts), "bin", "left")
    return out.select(
        "bin",
        ((F.col("bin") - 1) / F.lit(float(bins))).alias("lower"),
        (F.col("bin") / F.lit(float(bins))).alias("upper"),
        F.coalesce("replicates", F.lit(0)).cast("long").alias("replicates"),
        (F.coalesce("replicates", F.lit(0)) / F.lit(float(replicates))).alias("share"),
    )


def aa_pvalue_qq(spark: SparkSession, data_dir: str, exp_id: int = 1, replicates: int = 10000, size: int = 500, seed: int = SEED) -> DataFrame:
    """Uniform QQ table of the A/A p-values with its fitted line."""
    tests = inputs.materialize(aa_pvalues(spark, data_dir, exp_id, replicates, size, seed))
    return diag.qq_table(tests, "p_value", by=(), dist="uniform")


def _group_values(spark: SparkSession, data_dir: str, exp_id: int, group: int) -> DataFrame:
    units, _, _ = units_of(spark, data_dir, exp_id)
    return _usable(units).where(F.col("exp_group") == F.lit(int(group)))


def bootstrap_mean_ctr(spark: SparkSession, data_dir: str, exp_id: int = 1, group: int = 2, replicates: int = 10000, seed: int = SEED) -> DataFrame:
    """Means of full-size resamples with replacement of one group's user CTRs."""
    values = inputs.materialize(_group_values(spark, data_dir, exp_id, group).select("user_id", "ctr"))
    out = rs.bootstrap_means(spark, values, "ctr", replicates, seed)
    return out.select(F.col("replicate").cast("int"), "mean_ctr")


def bootstrap_mean_qq(spark: SparkSession, data_dir: str, exp_id: int = 1, group: int = 2, replicates: int = 10000, seed: int = SEED) -> DataFrame:
    """Normal QQ table of the resampled means of user CTR."""
    means = inputs.materialize(bootstrap_mean_ctr(spark, data_dir, exp_id, group, replicates, seed))
    return diag.qq_table(means, "mean_ctr", by=())


def bootstrap_mean_density(spark: SparkSession, data_dir: str, exp_id: int = 1, group: int = 2, replicates: int = 10000, seed: int = SEED, points: int = 200) -> DataFrame:
    """Gaussian kernel density of the resampled means of user CTR."""
    means = bootstrap_mean_ctr(spark, data_dir, exp_id, group, replicates, seed)
    one_series = inputs.materialize(means.withColumn("exp_group", F.lit(int(group))))
    return diag.density(one_series, "mean_ctr", points=points).select("point", "x", "density")


def bootstrap_ctr_histogram(spark: SparkSession, data_dir: str, exp_id: int = 2, replicates: int = 2000, seed: int = SEED) -> DataFrame:
    """Histogram of each group's bootstrapped pooled CTR, with the group's own bins."""
    units, _, spec = units_of(spark, data_dir, exp_id)
    boot = inputs.materialize(rs.poisson_bootstrap(units, replicates, seed))
    groups = [boot.where(F.col("exp_group") == spec[g]) for g in ("control_group", "treatment_group")]
    return diag.histogram(groups[0], "ctr").unionByName(diag.histogram(groups[1], "ctr"))


def experiment_metric_histograms(spark: SparkSession, data_dir: str, exp_id: int = 2, buckets: int = 50, alpha: float = 5.0) -> DataFrame:
    """Histograms of smoothed CTR, bucket CTR and linearized likes, with edges shared by both groups.

    Bins without a value have no row.
    """
    units = inputs.materialize(units_of(spark, data_dir, exp_id)[0])
    metrics = {
        "smoothed_ctr": exp.smoothed_ctr(units, alpha).select("exp_group", F.col("smoothed_ctr").alias("value")),
        "bucket_ctr": exp.bucket_ctr(units, buckets).select("exp_group", F.col("ctr").alias("value")),
        "linearized_likes": exp.linearized_likes(units).select("exp_group", F.col("linearized_likes").alias("value")),
    }
    parts = [diag.histogram(v, "value").select(F.lit(m).alias("metric"), "*") for m, v in metrics.items()]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.where(F.col("count") > 0).withColumn("bin", F.col("bin").cast("long"))


def experiment_units_profile(spark: SparkSession, data_dir: str, exp_id: int = 1) -> DataFrame:
    """Column profile of the experiment's unit table before testing."""
    units, _, _ = units_of(spark, data_dir, exp_id)
    return diag.profile(units.select(*UNIT_COLUMNS), mean_of="numeric")


def ctr_histogram(spark: SparkSession, data_dir: str, exp_id: int = 2) -> DataFrame:
    """Histogram of user CTR of both groups with shared bin edges."""
    units, _, _ = units_of(spark, data_dir, exp_id)
    # Edges need a few passes over the values; the unit table is computed once.
    return diag.histogram(inputs.materialize(units.select("exp_group", "ctr")), "ctr")


def ctr_density(spark: SparkSession, data_dir: str, exp_id: int = 2, points: int = 200) -> DataFrame:
    """Gaussian kernel density of user CTR per group."""
    units, _, _ = units_of(spark, data_dir, exp_id)
    return diag.density(units, "ctr", points=points)


def ctr_qq_table(spark: SparkSession, data_dir: str, exp_id: int = 2) -> DataFrame:
    """Normal QQ table of user CTR per group with the fitted line."""
    units, _, _ = units_of(spark, data_dir, exp_id)
    return diag.qq_table(units, "ctr")


def experiment_duration_plan(
    spark: SparkSession, data_dir: str, as_of="2025-05-05", alpha: float = 0.05, power: float = 0.8
) -> DataFrame:
    """The smallest CTR effect that an experiment of 1 to 28 days could detect in each group."""
    return planning.detectable_effects(inputs.feed(spark, data_dir), as_of, alpha=alpha, power=power)


def experiment_quantile_effects(
    spark: SparkSession, data_dir: str, replicates: int = 2000, seed: int = SEED
) -> DataFrame:
    """Every experiment's user CTR decile by decile, to see who gains and who loses from a treatment."""
    units, reg, _ = units_of(spark, data_dir, None)
    effects = qe.quantile_effects(inputs.materialize(units), reg, replicates=replicates, seed=seed)
    return effects.withColumnRenamed("part", "decile")


def experiment_guardrail_report(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Every experiment tested on six habits in feed and messenger."""
    reg = inputs.experiments(spark, data_dir)
    units = guardrails.habit_units(inputs.feed(spark, data_dir), inputs.messages(spark, data_dir), reg)
    return guardrails.guardrail_tests(units, reg, alpha)


def experiment_post_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every experiment's difference in CTR broken down by post, and by being shown or being liked more."""
    reg = inputs.experiments(spark, data_dir)
    rows = exp.experiment_rows(inputs.feed(spark, data_dir), reg)
    effects = pe.post_effects(inputs.materialize(pe.post_counts(rows, reg)))
    return effects.select(
        "exp_id", "post_id", "views_control", "views_treatment", "likes_control", "likes_treatment",
        "contribution", "exposure_effect", "liking_effect",
    )
