"""Statistical validation jobs: permutation tests, bootstraps and sequential intervals.

The accounts are reduced once to count cells per group (and per fold); all
replicates are drawn from those cells on executors, so after one scan the
cost does not depend on the number of accounts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import features as FE
from churnlens.operators import metrics as M
from churnlens.operators import reports as R
from churnlens.operators import resample as RS
from churnlens.plans.accounts import stored_accounts, table_path
from churnlens.plans.reports import RULE_COLUMNS
from churnlens.schema import REPORT_RULES
from churnlens.session import cut_lineage
from churnlens.sources.commits import CommitLog, lasting_dir

RULES = REPORT_RULES
FALLBACK_GAP = {"auc_hanley_mcneil": 1.3, "proportion_wilson": 1.1}


@dataclass(frozen=True)
class GapSettings:
    """How a sequential bootstrap gets the gap between interval widths and theory, and what it leaves for later runs.

    The gap is ``given`` or follows from the logged ones: those of the calibration log that came with the data and
    those of earlier runs. The run's own gap is logged in ``log_dir``, by default a lasting place in the shared
    folder, unless ``log`` is off.
    """
    given: float | None = None
    log: bool = True
    log_dir: str | None = None

    def commits(self, spark: SparkSession, data_dir: str) -> CommitLog:
        return CommitLog(spark, self.log_dir or lasting_dir(spark, "calibration_log", data_dir))


def calibration_log(spark: SparkSession, data_dir: str, gaps: GapSettings = GapSettings()) -> DataFrame:
    """The given log with the gaps of all runs so far."""
    given = spark.read.parquet(table_path(data_dir, "calibration_log"))
    logged = gaps.commits(spark, data_dir).read()
    return given if logged is None else given.unionByName(logged)


def logged(spark: SparkSession, data_dir: str, result: DataFrame, gaps: GapSettings) -> DataFrame:
    """The intervals of a sequential bootstrap, after their gaps went into the log as one commit."""
    if not gaps.log:
        return result
    result = cut_lineage(result)
    rows = RS.log_rows(calibration_log(spark, data_dir, gaps), RS.gap_observations(result, F.col("statistic_type")))
    gaps.commits(spark, data_dir).append(rows.coalesce(1))
    return result


def _accounts(spark, data_dir) -> DataFrame:
    return R.with_segments(stored_accounts(spark, data_dir, RULE_COLUMNS), RULES)


def group_cells(acc: DataFrame, grouping: str) -> DataFrame:
    """(test, group, n, pos, neg) for one grouping column."""
    return (acc.groupBy(F.col(grouping).alias("group"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("label").cast("long").alias("pos"))
            .withColumn("neg", F.col("n") - F.col("pos"))
            .withColumn("test", F.lit(grouping)))


def fold_cells(acc: DataFrame, grouping: str) -> DataFrame:
    folded = FE.stratified_folds(acc)
    return (folded.groupBy("fold", F.col(grouping).alias("group"))
            .agg(F.sum("label").cast("long").alias("pos"), F.sum(1 - F.col("label")).cast("long").alias("neg"))
            .withColumn("test", F.lit(grouping)))


def observed_rate_variance(cells: DataFrame) -> DataFrame:
    g = cells.filter(F.col("n") > 0).groupBy("test").agg(
        F.count(F.lit(1)).alias("_k"), F.var_samp(F.col("pos") / F.col("n")).alias("observed"))
    return g.select("test", F.when(F.col("_k") >= 2, F.col("observed")).alias("observed"))


def rate_variance_test(acc: DataFrame, grouping: str = "risk_count") -> DataFrame:
    cells = group_cells(acc, grouping).persist()
    observed = observed_rate_variance(cells)
    permuted = cut_lineage(RS.permutation_statistics(cells, ["test"], "rate_variance"))
    return RS.permutation_test(observed, permuted, ["test"])


def group_auc_test(acc: DataFrame, grouping: str = "segment") -> DataFrame:
    observed = cut_lineage(RS.observed_fold_statistic(fold_cells(acc, grouping), ["test"]))
    cells = group_cells(acc, grouping)
    permuted = cut_lineage(RS.permutation_statistics(cells, ["test"], "group_cv_auc"))
    return RS.permutation_test(observed, permuted, ["test"])


def risk_count_permutation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permutation test of the variance of churn rates across signal counts."""
    res = rate_variance_test(_accounts(spark, data_dir), "risk_count")
    return res.select("observed", "n_permutations", "n_exceed", "p_value")


def segment_permutation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permutation test of the segment-only cross-validated AUC."""
    res = group_auc_test(_accounts(spark, data_dir), "segment")
    return res.select("observed", "n_permutations", "n_exceed", "p_value")


def sequential_p_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequential stopping rule applied to both permutation replicate tables."""
    acc = _accounts(spark, data_dir)
    seg = group_auc_test(acc, "segment")
    rc = rate_variance_test(acc, "risk_count")
    return seg.unionByName(rc).select("test", "observed", "n_permutations", "n_exceed", "p_value")


def group_only_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean five-fold AUC of a classifier on segment alone and on signal count alone."""
    acc = _accounts(spark, data_dir)
    parts = [RS.observed_fold_statistic(fold_cells(acc, g), ["test"]) for g in ("segment", "risk_count")]
    return parts[0].unionByName(parts[1]).select(F.col("test").alias("grouping"), F.col("observed").alias("auc"))


def _top_group(acc: DataFrame) -> DataFrame:
    top = acc.agg(F.max("risk_count").alias("top")).first()["top"]
    g = acc.filter(F.col("risk_count") == F.lit(top)).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").cast("long").alias("pos"))
    return g.select(F.lit(top).cast("int").alias("top_risk_count"), "n", "pos",
                    (F.col("pos") / F.col("n")).alias("rate"), F.lit("top_group").alias("test"))


def top_group_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap interval (300 draws) of the churn rate of the top signal-count group."""
    grp = _top_group(_accounts(spark, data_dir)).persist()
    reps = RS.proportion_bootstrap(grp.select("test", "n", "pos"), ["test"], n_reps=300)
    ci = RS.percentile_interval(reps, ["test"])
    return grp.join(ci, "test").select("top_risk_count", "n", "rate", "mean", "ci_low", "ci_high")


def _segment_point_auc(acc: DataFrame) -> DataFrame:
    return RS.observed_fold_statistic(fold_cells(acc, "segment"), ["test"])


def segment_auc_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-bag bootstrap interval (300 draws) of the segment-only AUC."""
    acc = _accounts(spark, data_dir)
    cells = group_cells(acc, "segment")
    reps = RS.group_auc_bootstrap(cells.select("test", "group", "pos", "neg"), ["test"], n_reps=300)
    ci = RS.percentile_interval(reps, ["test"])
    return _segment_point_auc(acc).join(ci, "test").select(
        F.col("observed").alias("point_auc"), "n_valid", "mean", "ci_low", "ci_high")


def gaps_for(spark: SparkSession, data_dir: str, requests: DataFrame, gaps: GapSettings) -> DataFrame:
    """(statistic_type, n, gap, source) of the requested sample sizes."""
    if gaps.given is not None:
        return requests.select("statistic_type", "n", F.lit(float(gaps.given)).alias("gap"), F.lit("given").alias("source"))
    return RS.adaptive_gap(calibration_log(spark, data_dir, gaps), requests)


def top_group_sequential(spark: SparkSession, data_dir: str, acc: DataFrame | None = None,
                         gaps: GapSettings = GapSettings()) -> DataFrame:
    acc = acc if acc is not None else _accounts(spark, data_dir)
    grp = cut_lineage(_top_group(acc))
    theory = 3.92 * M.wald_se(F.col("rate"), F.col("n"))
    req = grp.select("test", F.lit("proportion_wilson").alias("statistic_type"), F.col("n").cast("long").alias("n"),
                     F.lit(FALLBACK_GAP["proportion_wilson"]).alias("fallback"), theory.alias("theory_width"),
                     F.col("rate").alias("point_estimate"), "top_risk_count")
    found = gaps_for(spark, data_dir, req.select("statistic_type", "n", "fallback"), gaps)
    req = cut_lineage(req.join(found, ["statistic_type", "n"], "left").withColumn("ceiling", F.col("theory_width") * F.col("gap")))
    reps = cut_lineage(RS.proportion_bootstrap(grp.select("test", "n", "pos"), ["test"], n_reps=RS.MAX_BOOTSTRAP))
    seq = RS.sequential_bootstrap(reps, req.select("test", "ceiling"), ["test"])
    return logged(spark, data_dir, req.drop("ceiling").join(seq, "test"), gaps)


def segment_auc_sequential(spark: SparkSession, data_dir: str, acc: DataFrame | None = None,
                           gaps: GapSettings = GapSettings()) -> DataFrame:
    acc = acc if acc is not None else _accounts(spark, data_dir)
    # These tables have a few rows. Without a cut, each of the many joins below would go back to the accounts.
    cells = cut_lineage(group_cells(acc, "segment"))
    point = _segment_point_auc(acc)
    sizes = cells.groupBy("test").agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), F.sum("n").alias("n"))
    base = cut_lineage(point.join(sizes, "test"))
    theory = 3.92 * M.hanley_mcneil_se(F.col("observed"), F.col("n_pos"), F.col("n_neg"))
    req = base.select("test", F.lit("auc_hanley_mcneil").alias("statistic_type"), F.col("n").cast("long").alias("n"),
                      F.lit(FALLBACK_GAP["auc_hanley_mcneil"]).alias("fallback"), theory.alias("theory_width"),
                      F.col("observed").alias("point_estimate"))
    found = gaps_for(spark, data_dir, req.select("statistic_type", "n", "fallback"), gaps)
    req = cut_lineage(req.join(found, ["statistic_type", "n"], "left").withColumn("ceiling", F.col("theory_width") * F.col("gap")))
    reps = cut_lineage(RS.group_auc_bootstrap(cells.select("test", "group", "pos", "neg"), ["test"], n_reps=RS.MAX_BOOTSTRAP))
    seq = RS.sequential_bootstrap(reps, req.select("test", "ceiling"), ["test"])
    return logged(spark, data_dir, req.drop("ceiling").join(seq, "test"), gaps)


SEQ_COLUMNS = ["n", "point_estimate", "theory_width", "gap", "source", "ceiling", "n_used", "ci_low", "ci_high",
               "ci_width", "reason", "history"]


def top_group_sequential_ci(spark: SparkSession, data_dir: str, gaps: GapSettings = GapSettings()) -> DataFrame:
    """Top-group rate bootstrap under the sequential rule (ceiling 3.92 x Wald SE x gap); logs its gap."""
    return top_group_sequential(spark, data_dir, gaps=gaps).select("top_risk_count", *SEQ_COLUMNS)


def segment_auc_sequential_ci(spark: SparkSession, data_dir: str, gaps: GapSettings = GapSettings()) -> DataFrame:
    """Segment-AUC bootstrap under the sequential rule, ceiling from the adaptive gap; logs its gap."""
    return segment_auc_sequential(spark, data_dir, gaps=gaps).select(*SEQ_COLUMNS)


def sequential_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequential bootstrap rule on both the segment-AUC and top-group replicate tables."""
    acc = _accounts(spark, data_dir)
    a = segment_auc_sequential(spark, data_dir, acc).select("test", *SEQ_COLUMNS)
    b = top_group_sequential(spark, data_dir, acc).select("test", *SEQ_COLUMNS)
    return a.unionByName(b)


def gap_observations(spark: SparkSession, data_dir: str, gaps: GapSettings = GapSettings()) -> DataFrame:
    """Run both sequential bootstraps, log their gaps and return the whole log."""
    acc = _accounts(spark, data_dir)
    segment_auc_sequential(spark, data_dir, acc, gaps)
    top_group_sequential(spark, data_dir, acc, gaps)
    return calibration_log(spark, data_dir, gaps)


def observed_fold_auc(acc: DataFrame, grouping: str) -> float:
    """Five-fold AUC of the classifier whose only input is ``grouping``."""
    return RS.observed_fold_statistic(fold_cells(acc, grouping), ["test"]).first()["observed"]
