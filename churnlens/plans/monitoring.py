"""Quality of the served model and drift of its inputs, month by month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import metrics as M
from churnlens.operators.ordering import ordered_cumulative
from churnlens.operators import trees as TR
from churnlens.plans.accounts import CLEAN_SNAPSHOTS_SQL, table_path
from churnlens.plans.models import RULES, served_model
from churnlens.schema import CATEGORICAL_COLUMNS, NUMERIC_FEATURES
from churnlens.session import cut_lineage
from churnlens.sources import snapshots as snap

DRIFT = "as_of date, attribute string, n long, null_share double, drift double, new_values array<string>"


def monthly_quality(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Counts, churn rate, mean score, ROC AUC and F2 for each ``as_of`` of scored rows. All but ``n_rows`` are
    about rows whose ``Churn`` is known.

    The rows are counted once by month and score; everything else is computed from these counts.
    """
    known = F.col("Churn").isin("Yes", "No")
    cells = cut_lineage(scored.groupBy("as_of", "churn_prob").agg(
        F.count("*").alias("n"), F.count_if(known).alias("known"), F.count_if(F.col("Churn") == "Yes").alias("pos")))
    hist = cells.filter("known > 0").select("as_of", F.col("churn_prob").alias("score"), "pos", (F.col("known") - F.col("pos")).alias("neg"))
    auc = M.roc_auc_from_histogram(hist, by=["as_of"]).select("as_of", F.col("auc").alias("model_auc"))
    high = F.col("churn_prob") >= threshold
    tp, fp = F.sum(F.when(high, F.col("pos")).otherwise(0)), F.sum(F.when(high, F.col("known") - F.col("pos")).otherwise(0))
    # 5 TP + 4 FN + FP, where TP and FN are all churners.
    f2 = F.coalesce(F.try_divide(5 * tp, tp + 4 * F.sum("pos") + fp), F.lit(0.0))
    months = cells.groupBy("as_of").agg(
        F.sum("n").alias("n_rows"), F.sum("known").alias("n_labelled"), F.try_divide(F.sum("pos"), F.sum("known")).alias("churn_rate"),
        F.try_divide(F.sum(F.col("churn_prob") * F.col("known")), F.sum("known")).alias("mean_prob"), f2.alias("f2"))
    return months.join(auc, "as_of", "left").select(
        "as_of", "n_rows", "n_labelled", "churn_rate", "mean_prob", "model_auc", "f2")


def monthly_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the served model's scores fit what accounts did, for every export month: a falling AUC or a mean
    score that leaves the churn rate says that it is time to retrain. Late rows count in the month they describe."""
    rows = snap.latest_loads(snap.read_snapshots(spark, table_path(data_dir, "account_snapshots")))
    return monthly_quality(TR.score_with_model(rows, served_model(spark, data_dir), RULES.boundaries))


def monthly_drift(rows: DataFrame, texts: Sequence[str] = CATEGORICAL_COLUMNS, numbers: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """How far each attribute of each month (``as_of``) has moved from all earlier months together; the first month
    has nothing to be compared with and gets no row.

    For texts the drift is the total variation distance of the values, null among them. For numbers it is the largest
    distance between the two distribution functions, without nulls. All months are compared in one pass: each value
    is counted once with a column for every month, which holds its rows up to that month.
    """
    def value(c: str, text: Column, number: Column) -> Column:
        return F.struct(F.lit(c).alias("attribute"), text.cast("string").alias("text"), number.cast("double").alias("number"))

    none = F.lit(None)
    values = F.array(*[value(c, F.col(c), none) for c in texts], *[value(c, none, F.col(c)) for c in numbers])
    counts = cut_lineage(rows.select("as_of", F.inline(values)).groupBy("as_of", "attribute", "text", "number").agg(F.count("*").alias("n")))
    months = [r["as_of"] for r in counts.select("as_of").distinct().orderBy("as_of").collect()]
    if len(months) < 2:
        return rows.sparkSession.createDataFrame([], DRIFT)
    upto = [f"upto_{i}" for i in range(len(months))]
    cells = counts.groupBy("attribute", "text", "number").agg(
        *[F.sum(F.when(F.col("as_of") <= m, F.col("n")).otherwise(0)).alias(c) for c, m in zip(upto, months)])
    is_text = F.col("attribute").isin(*texts)
    is_null = F.col("text").isNull() & F.col("number").isNull()
    pairs = list(zip(months[1:], upto[1:], upto))

    def by_month(counts: DataFrame, **columns) -> DataFrame:
        """Aggregates of each attribute for every month: functions of the columns up to the month and up to the last one."""
        found = [F.struct(F.lit(m).alias("as_of"), *[f(now, last).alias(name) for name, f in columns.items()]) for m, now, last in pairs]
        return counts.groupBy("attribute").agg(F.array(*found).alias("months")).select("attribute", F.inline("months"))

    def distance(now: str, last: str, part: str, whole: str) -> Column:
        """Between the share of a part in the month and that in all earlier ones; null if either has no rows."""
        new, all_new = F.col(part + now) - F.col(part + last), F.col(whole + now) - F.col(whole + last)
        return F.abs(F.try_divide(new, all_new) - F.try_divide(F.col(part + last), F.col(whole + last)))

    sizes = by_month(cells, n=lambda now, last: F.sum(F.col(now) - F.col(last)),
                     nulls=lambda now, last: F.sum(F.when(is_null, F.col(now) - F.col(last)).otherwise(0)),
                     new_values=lambda now, last: F.array_sort(F.collect_set(F.when((F.col(now) > 0) & (F.col(last) == 0), F.col("text")))))
    totals = cells.filter(is_text).groupBy("attribute").agg(*[F.sum(c).alias(f"total_{c}") for c in upto])
    moved = by_month(cells.filter(is_text).join(totals, "attribute"),
                     drift=lambda now, last: F.sum(distance(now, last, "", "total_")) / 2)
    ordered = ordered_cumulative(cells.filter(~is_text & ~is_null), "number", upto, by=["attribute"])
    shifted = by_month(ordered, drift=lambda now, last: F.max(distance(now, last, "cum_", "total_")))
    return sizes.join(moved.unionByName(shifted), ["as_of", "attribute"], "left").select(
        "as_of", "attribute", "n", (F.col("nulls") / F.col("n")).alias("null_share"), "drift", "new_values")


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which attributes of the exports have moved away from what a model could have learnt from, month by month.
    It needs no labels, so it warns before the churn of a month is known."""
    return monthly_drift(snap.latest_loads(snap.read_snapshots(spark, table_path(data_dir, "account_snapshots")),
                                           ["as_of", *CATEGORICAL_COLUMNS, *NUMERIC_FEATURES]))


# Each month against its earlier ones, by a pass over all values for every month.
ATTRIBUTE_DRIFT_SQL = f"""
WITH r AS (SELECT * FROM ({CLEAN_SNAPSHOTS_SQL}) QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY customerID, as_of))
, l AS ({" UNION ALL ".join(
    [f"SELECT as_of, '{c}' AS attribute, {c} AS text, CAST(NULL AS DOUBLE) AS number, true AS is_text FROM r" for c in CATEGORICAL_COLUMNS]
    + [f"SELECT as_of, '{c}', NULL, CAST({c} AS DOUBLE), false FROM r" for c in NUMERIC_FEATURES])})
, m AS (SELECT DISTINCT as_of FROM r WHERE as_of > (SELECT min(as_of) FROM r))
, c AS (SELECT m.as_of, attribute, is_text, text, number, count(*) FILTER (WHERE l.as_of = m.as_of) AS new,
               count(*) FILTER (WHERE l.as_of < m.as_of) AS old FROM m JOIN l ON l.as_of <= m.as_of GROUP BY ALL)
, t AS (SELECT as_of, attribute, sum(abs(new / all_new - old / all_old)) / 2 AS drift FROM
        (SELECT *, sum(new) OVER w AS all_new, sum(old) OVER w AS all_old FROM c WHERE is_text WINDOW w AS (PARTITION BY as_of, attribute))
        GROUP BY ALL)
, x AS (SELECT as_of, attribute, CASE WHEN min(all_new) > 0 AND min(all_old) > 0 THEN max(abs(new / all_new - old / all_old)) END AS drift FROM
        (SELECT as_of, attribute, sum(new) OVER o AS new, sum(old) OVER o AS old, sum(new) OVER w AS all_new, sum(old) OVER w AS all_old
         FROM c WHERE number IS NOT NULL WINDOW w AS (PARTITION BY as_of, attribute), o AS (PARTITION BY as_of, attribute ORDER BY number))
        GROUP BY ALL)
SELECT as_of, attribute, CAST(sum(new) AS BIGINT) AS n,
       coalesce(sum(new) FILTER (WHERE text IS NULL AND number IS NULL), 0) / sum(new) AS null_share, any_value(d.drift) AS drift,
       coalesce(list(DISTINCT text ORDER BY text) FILTER (WHERE new > 0 AND old = 0 AND text IS NOT NULL), []) AS new_values
FROM c LEFT JOIN (FROM t UNION ALL FROM x) d USING (as_of, attribute) GROUP BY as_of, attribute
"""
