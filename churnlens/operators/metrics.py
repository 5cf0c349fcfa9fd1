"""Exact ranking and classification metrics on score histograms.

Scores are first reduced to a histogram of (score, positives, negatives)
per group with a partial aggregation, so the ordered work is over distinct
scores, not rows; the global order comes from ``ordered_cumulative``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.operators.ordering import ordered_cumulative, shifted


def score_histogram(df: DataFrame, score: str = "churn_prob", label: str = "label",
                    by: Sequence[str] = ()) -> DataFrame:
    """(by, score, pos, neg) over rows with a non-null score."""
    return (df.filter(F.col(score).isNotNull())
            .groupBy(*by, F.col(score).alias("score"))
            .agg(F.sum(F.col(label)).cast("long").alias("pos"),
                 F.sum(1 - F.col(label)).cast("long").alias("neg")))


def roc_auc_from_histogram(hist: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC per group; ties count one half.

    AUC = sum_s pos_s * (negatives below s + neg_s / 2) / (P * N), null when
    a class is absent. Returns by + n_pos, n_neg, auc.
    """
    cum = ordered_cumulative(hist, "score", ["neg"], by=by)
    term = F.col("pos") * (F.col("cum_neg") - F.col("neg") / 2.0)
    agg = [F.sum("pos").cast("long").alias("n_pos"), F.sum("neg").cast("long").alias("n_neg"),
           F.sum(term).alias("_num")]
    g = cum.groupBy(*by).agg(*agg) if by else cum.agg(*agg)
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return g.select(*by, "n_pos", "n_neg", auc.alias("auc"))


def roc_auc(df: DataFrame, score: str = "churn_prob", label: str = "label",
            by: Sequence[str] = ()) -> DataFrame:
    return roc_auc_from_histogram(score_histogram(df, score, label, by), by)


def roc_auc_overall_and_by(df: DataFrame, group: str, score: str = "churn_prob",
                           label: str = "label") -> DataFrame:
    """AUC per value of ``group`` plus one row with ``group`` null for all rows."""
    per = roc_auc(df, score, label, by=[group])
    overall = roc_auc(df, score, label).withColumn(group, F.lit(None).cast(df.schema[group].dataType))
    return per.unionByName(overall.select(*per.columns))


def pr_curve(df: DataFrame, score: str = "churn_prob", label: str = "label",
             by: Sequence[str] = ()) -> DataFrame:
    """Precision and recall at every distinct threshold (score >= t), plus the
    end point (threshold null, precision 1, recall 0). Adds ``_pos``: the
    point's position in descending threshold order, the end point at -1."""
    hist = score_histogram(df, score, label, by).withColumn("n", F.col("pos") + F.col("neg"))
    cum = ordered_cumulative(hist, "score", ["pos", "n"], by=by, descending=True)
    pts = cum.select(*by, F.col("score").alias("threshold"), (F.col("cum_pos") / F.col("cum_n")).alias("precision"),
                     _recall().alias("recall"), "_pos")
    end = [F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"),
           F.lit(-1).cast("long").alias("_pos")]
    groups = hist.select(*by).distinct() if by else df.sparkSession.range(1)
    return pts.unionByName(groups.select(*by, *end))


def _recall() -> Column:
    return F.when(F.col("total_pos") > 0, F.col("cum_pos") / F.col("total_pos")).otherwise(F.lit(0.0))


def pr_auc(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trapezoid area under the PR curve (not average precision).

    Points are taken in descending threshold order from the end point, which
    is recall order with equal recalls in threshold order.
    """
    j = shifted(curve, "_pos", by, -1, ["precision", "recall"], "last_")
    area = (F.col("recall") - F.col("last_recall")) * (F.col("precision") + F.col("last_precision")) / 2.0
    return j.groupBy(*by).agg(F.coalesce(F.sum(area), F.lit(0.0)).alias("pr_auc"))


def recall_drop_threshold(df: DataFrame, score: str = "churn_prob", label: str = "label",
                          by: Sequence[str] = (), min_recall: float = 0.5,
                          window: int = 20, default: float = 0.5) -> DataFrame:
    """Threshold just before recall falls fastest, keeping recall >= min_recall.

    Distinct scores ascending t[i] with recall r[i], a final r = 0 appended;
    m = number of i with r[i] >= min_recall. If m < window + 1 the default is
    returned; else t[i] for the first i in 0..m-window minimising
    (r[i+window] - r[i]) / window. Returns by + threshold, n_thresholds.
    """
    hist = score_histogram(df, score, label, by)
    cum = ordered_cumulative(hist, "score", ["pos"], by=by, descending=True, pos_col="_from_top")
    # Recall falls with the threshold, so m rows from the first on reach min_recall: i + window <= m says that
    # the recall window - 1 places later does. The appended recall of 0 stands behind the last place.
    points = cum.select(*by, (F.col("total_rows") - 1 - F.col("_from_top")).alias("_i"), F.col("score").alias("t"),
                        _recall().alias("r"), "total_rows")
    later = shifted(shifted(points, "_i", by, window, ["r"], "next_"), "_i", by, window - 1, ["r"], "kept_")
    next_r = F.when(F.col("_i") + window == F.col("total_rows"), F.lit(0.0)).otherwise(F.col("next_r"))
    slope = F.when(F.col("kept_r") >= min_recall, (next_r - F.col("r")) / float(window))
    best = F.min(F.when(slope.isNotNull(), F.struct(slope.alias("s"), F.col("_i").alias("i"), F.col("t").alias("t"))))
    m = F.count_if(F.col("r") >= min_recall) + F.lit(int(min_recall <= 0))
    out = later.groupBy(*by).agg(F.when(m > window, best)["t"].alias("t"), F.count("*").alias("n_thresholds"))
    return out.select(*by, F.coalesce("t", F.lit(default)).alias("threshold"), "n_thresholds")


def confusion_metrics(df: DataFrame, threshold: Column | float, score: str = "churn_prob",
                      label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """Accuracy, precision, recall, F1 and F2 at score >= threshold (0 on a zero denominator)."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    pred = (F.col(score) >= t).cast("int")
    y = F.col(label)
    aggs = [F.sum(pred * y).alias("tp"), F.sum(pred * (1 - y)).alias("fp"),
            F.sum((1 - pred) * y).alias("fn"), F.sum((1 - pred) * (1 - y)).alias("tn")]
    g = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)

    def ratio(num, den):
        return F.when(den > 0, num / den.cast("double")).otherwise(F.lit(0.0))

    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    return g.select(*by,
                    ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
                    precision.alias("precision"), recall.alias("recall"),
                    ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
                    ratio(5 * tp, 5 * tp + 4 * fn + fp).alias("f2"))


def hanley_mcneil_se(auc: Column, n_pos: Column, n_neg: Column) -> Column:
    """Hanley-McNeil standard error of an AUC."""
    a = auc
    q1 = a / (2 - a)
    q2 = 2 * a * a / (1 + a)
    num = a * (1 - a) + (n_pos - 1) * (q1 - a * a) + (n_neg - 1) * (q2 - a * a)
    return F.sqrt(num / (n_pos.cast("double") * n_neg))


def wald_se(rate: Column, n: Column) -> Column:
    """Wald standard error sqrt(p (1 - p) / n) of a rate."""
    return F.sqrt(rate * (1 - rate) / n)
