"""Jobs on features, saved tree models, uploads and the calibration log."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import risk_count, segment_of
from churnlens.operators import features as FE
from churnlens.operators import metrics as M
from churnlens.operators import reports as R
from churnlens.operators import resample as RS
from churnlens.operators import trees as TR
from churnlens.plans.accounts import current_accounts, stored_accounts, stored_columns, table_path, with_current
from churnlens.plans.reports import WITH_SEGMENTS_SQL
from churnlens.schema import CLEAN_COLUMNS, REPORT_RULES, SCALED_COLUMNS
from churnlens.session import cut_lineage, run_dir
from churnlens.sources import uploads as UP

RULES = REPORT_RULES
WHATIF_COLUMNS = ["Contract", "OnlineSecurity", "TechSupport", "PaymentMethod", "InternetService",
                  "PaperlessBilling", "MonthlyCharges"]
MAX_SCENARIOS = 10_000


def _nodes(spark, data_dir):
    return spark.read.parquet(table_path(data_dir, "model_nodes"))


def served_model(spark: SparkSession, data_dir: str) -> TR.TreeModel:
    """The model with the larger id (base plus segment features)."""
    nodes = _nodes(spark, data_dir)
    return TR.load_model(nodes, TR.model_ids(nodes)[-1])


def split_accounts(spark: SparkSession, data_dir: str, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    return FE.stratified_split(stored_columns(spark, data_dir, columns))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 70/30 class-balanced split of the current accounts."""
    accounts = stored_accounts(spark, data_dir, ["customerID", "label"])
    return FE.stratified_split(accounts).select("customerID", "label", "part")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five class-balanced folds of the current accounts."""
    return FE.stratified_folds(stored_accounts(spark, data_dir, ["customerID", "label"])).select("customerID", "label", "fold")


def fitted_encoding(spark: SparkSession, data_dir: str, split: DataFrame | None = None) -> FE.FeatureEncoding:
    split = split if split is not None else split_accounts(spark, data_dir)
    return FE.fit_encoding(split.filter(F.col("part") == "train"), RULES.boundaries)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the encoding on the training part, save it, reload it and apply it
    to every current account (long format: one row per account and feature)."""
    split = split_accounts(spark, data_dir)
    enc = fitted_encoding(spark, data_dir, split)
    path = os.path.join(run_dir(spark, "feature_encoding"), "encoding")
    enc.save(spark, path)
    return FE.FeatureEncoding.load(spark, path).transform_long(split)


def standardize_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of tenure, MonthlyCharges and TotalCharges with training statistics."""
    split = split_accounts(spark, data_dir, ["customerID", *SCALED_COLUMNS, "label"])
    scale = FE.scaler(split.filter(F.col("part") == "train"))
    return FE.standardize(split, scale)


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-segment ordinal codes of the 15 categorical attributes."""
    acc = current_accounts(spark, data_dir).withColumn("segment", segment_of("tenure", RULES.boundaries))
    return FE.ordinal_encode(acc, "segment")


def extract_risk_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered risk signals derived from the segment drivers."""
    signals = FE.extract_risk_values(current_accounts(spark, data_dir), RULES)
    return spark.createDataFrame([(i + 1, s.attribute, s.value) for i, s in enumerate(signals)],
                                 "priority int, attribute string, value string")


def score_accounts_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score current accounts with the served tree model and write the predictions."""
    acc = current_accounts(spark, data_dir)
    scored = TR.score_with_model(acc, served_model(spark, data_dir), RULES.boundaries)
    out = scored.select("customerID", segment_of("tenure", RULES.boundaries).alias("segment"),
                        risk_count(RULES.signals).alias("risk_count"), "churn_prob")
    path = os.path.join(run_dir(spark, "predictions"), "predictions")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 features of each saved model by mean split gain."""
    return TR.gain_importance(_nodes(spark, data_dir))


def root_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trees of each saved model by root feature, and the segment-feature total."""
    return TR.root_split_counts(_nodes(spark, data_dir))


def counterfactual_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore every account under each what-if scenario."""
    scen = spark.read.parquet(table_path(data_dir, "whatif_scenarios"))
    return counterfactuals(current_accounts(spark, data_dir), scen, served_model(spark, data_dir))


def counterfactuals(accounts: DataFrame, scenarios: DataFrame, model: TR.TreeModel,
                    same_band: float = 1.0) -> DataFrame:
    """One row per account and scenario: old and new score, change and tier.

    The scenario list is small and bounded; it is attached to every account
    as a literal array, so the pairs are produced in the scan with no join.
    Only overridden columns change; tenure, TotalCharges and segment stay.
    """
    n = scenarios.count()
    if n > MAX_SCENARIOS:
        raise ValueError(f"{n} scenarios, above the limit of {MAX_SCENARIOS}")
    rows = scenarios.select("scenario_id", *WHATIF_COLUMNS).collect()
    types = dict(scenarios.dtypes)
    structs = [F.struct(F.lit(r["scenario_id"]).cast("long").alias("scenario_id"),
                        *[F.lit(r[c]).cast(types[c]).alias(c) for c in WHATIF_COLUMNS]) for r in rows]
    base = TR.score_with_model(accounts, model, RULES.boundaries, prob_col="old_prob")
    pairs = base.withColumn("_s", F.explode(F.array(*structs)))
    over = {c: F.coalesce(F.col(f"_s.{c}"), F.col(c)) for c in WHATIF_COLUMNS}
    changed = F.filter(F.array(*[F.when(F.col(f"_s.{c}").isNotNull() & ~F.col(f"_s.{c}").eqNullSafe(F.col(c)),
                                        F.lit(c)) for c in WHATIF_COLUMNS]), lambda x: x.isNotNull())
    swapped = pairs.withColumns({**over, "changed": changed, "scenario_id": F.col("_s.scenario_id")})
    scored = TR.score_with_model(swapped, model, RULES.boundaries, prob_col="new_prob")
    delta = 100.0 * (F.col("new_prob") - F.col("old_prob"))
    direction = F.when(delta < -same_band, "down").when(delta > same_band, "up").otherwise("same")
    tier = F.when(F.col("new_prob") >= 0.5, "high").when(F.col("new_prob") >= 0.3, "medium").otherwise("low")
    return scored.select("customerID", "scenario_id", "old_prob", "new_prob", delta.alias("delta_points"),
                         direction.alias("direction"), tier.alias("tier"), "changed")


def stage_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-part scores of both saved models as (stage, customerID, label, churn_prob)."""
    nodes = _nodes(spark, data_dir)
    ids = TR.model_ids(nodes)
    test = split_accounts(spark, data_dir).filter(F.col("part") == "test")
    stages = []
    for stage, mid in (("base", ids[0]), ("full", ids[-1])):
        m = TR.load_model(nodes, mid)
        stages.append(TR.score_with_model(test, m, RULES.boundaries)
                      .select(F.lit(stage).alias("stage"), "customerID", "label", "churn_prob"))
    return stages[0].unionByName(stages[1])


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of both saved models on the test part at their own recall-drop thresholds."""
    return stage_metrics(cut_lineage(stage_scores(spark, data_dir)))


def stage_metrics(scores: DataFrame) -> DataFrame:
    by = ["stage"]
    thr = M.recall_drop_threshold(scores, by=by).select("stage", "threshold")
    with_t = scores.join(F.broadcast(thr), "stage")
    conf = M.confusion_metrics(with_t, F.col("threshold"), by=by + ["threshold"])
    auc = M.roc_auc(scores, by=by).select("stage", F.col("auc").alias("model_auc"))
    pra = M.pr_auc(M.pr_curve(scores, by=by), by=by)
    return (conf.join(auc, "stage").join(pra, "stage")
            .select("stage", "threshold", "accuracy", "precision", "recall", "f1", "f2", "model_auc", "pr_auc"))


def segment_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-model minus base-model F1 and ROC AUC on the test part."""
    m = compare_models(spark, data_dir)
    return m.agg(
        (F.max(F.when(F.col("stage") == "full", F.col("f1"))) - F.max(F.when(F.col("stage") == "base", F.col("f1"))))
        .alias("f1_increment"),
        (F.max(F.when(F.col("stage") == "full", F.col("model_auc")))
         - F.max(F.when(F.col("stage") == "base", F.col("model_auc")))).alias("auc_increment"))


def _uploads(spark, data_dir):
    return spark.read.parquet(table_path(data_dir, "csv_uploads"))


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each upload by its header; rejected ones are recorded."""
    checked = UP.validate_uploads(_uploads(spark, data_dir))
    path = os.path.join(run_dir(spark, "upload_checks"), "rejected")
    checked.filter(~F.col("accepted")).write.mode("overwrite").parquet(path)
    return checked


def parse_uploaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned account rows of the accepted uploads, columns read by header name."""
    return UP.parse_uploaded_rows(_uploads(spark, data_dir)).select(*UP.UPLOAD_ROW_COLUMNS)


def score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, clean and score uploaded files with the served model."""
    ups = _uploads(spark, data_dir)
    rejected = os.path.join(run_dir(spark, "upload_checks"), "rejected")
    UP.validate_uploads(ups).filter(~F.col("accepted")).write.mode("overwrite").parquet(rejected)
    rows = UP.parse_uploaded_rows(ups)
    scored = TR.score_with_model(rows, served_model(spark, data_dir), RULES.boundaries,
                                 missing_binary_as_zero=True)
    scored = R.with_segments(scored, RULES).withColumn("expected_loss", F.col("MonthlyCharges") * F.col("churn_prob"))
    hist = (scored.filter(F.col("MonthlyCharges").isNotNull()).groupBy("upload_id", "MonthlyCharges").count()
            .groupBy("upload_id").agg(F.percentile("MonthlyCharges", F.lit(0.7), F.col("count")).alias("_thr")))
    j = scored.join(hist, "upload_id", "left")
    high = F.when(F.col("MonthlyCharges") >= F.col("_thr"), "High").otherwise("Low")
    return j.select("upload_id", "line_no", "customerID", "segment", "risk_count", "churn_prob",
                    "expected_loss", high.alias("high_charge"))


def adaptive_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structural gap per statistic type and requested sample size from the calibration log."""
    log = spark.read.parquet(table_path(data_dir, "calibration_log"))
    reqs = [(t, n, fb) for t, fb in (("auc_hanley_mcneil", 1.3), ("proportion_wilson", 1.1))
            for n in (100, 1000, 10000, 100000, 1000000)]
    requests = spark.createDataFrame(reqs, "statistic_type string, n long, fallback double")
    return RS.adaptive_gap(log, requests)


# --- reference SQL (DuckDB) -------------------------------------------------

GAIN_IMPORTANCE_SQL = """
WITH n AS (SELECT DISTINCT ON (model_id, tree_id, node_id) * FROM model_nodes)
, m AS (SELECT model_id, feature, avg(gain) AS g FROM n WHERE feature IS NOT NULL AND gain IS NOT NULL GROUP BY ALL)
, i AS (SELECT model_id, feature, g / sum(g) OVER (PARTITION BY model_id) AS importance FROM m)
, r AS (SELECT model_id, CAST(row_number() OVER (PARTITION BY model_id ORDER BY importance DESC, feature) AS INT) AS rank,
               feature, importance FROM i)
SELECT * FROM r WHERE rank <= 15
"""

ROOT_SPLIT_COUNTS_SQL = """
WITH n AS (SELECT DISTINCT ON (model_id, tree_id, node_id) * FROM model_nodes)
, r AS (SELECT * FROM n WHERE node_id = 0 AND feature IS NOT NULL)
SELECT model_id, feature, count(*) AS n_trees FROM r GROUP BY ALL
UNION ALL SELECT model_id, 'segment_*', count(*) FILTER (WHERE starts_with(feature, 'segment_')) FROM r GROUP BY model_id
"""

ADAPTIVE_GAP_SQL = """
WITH req AS (SELECT * FROM (VALUES ('auc_hanley_mcneil', 1.3), ('proportion_wilson', 1.1)) t(statistic_type, fallback),
             (SELECT unnest([100, 1000, 10000, 100000, 1000000]) AS n))
, usable AS (SELECT * FROM calibration_log WHERE observed_gap IS NOT NULL)
, cnt AS (SELECT r.statistic_type, count(u.seq) AS k FROM (SELECT DISTINCT statistic_type FROM req) r
          LEFT JOIN usable u ON u.statistic_type = r.statistic_type GROUP BY r.statistic_type)
, near AS (SELECT r.statistic_type, r.n, u.observed_gap,
                  row_number() OVER (PARTITION BY r.statistic_type, r.n ORDER BY abs(u.n - r.n), u.seq) AS rk
           FROM req r JOIN usable u ON u.statistic_type = r.statistic_type)
, obs AS (SELECT statistic_type, n, quantile_cont(observed_gap, 0.9) AS gap FROM near WHERE rk <= 6 GROUP BY ALL)
SELECT r.statistic_type, CAST(r.n AS BIGINT) AS n,
       CASE WHEN c.k < 8 THEN r.fallback ELSE o.gap END AS gap,
       CASE WHEN c.k < 8 THEN 'fallback' ELSE 'observed' END AS source
FROM req r JOIN cnt c USING (statistic_type) LEFT JOIN obs o ON o.statistic_type = r.statistic_type AND o.n = r.n
"""

VALIDATE_UPLOADS_SQL = """
WITH u AS (SELECT upload_id, file_name, string_split_regex(CASE WHEN starts_with(content, chr(65279)) THEN content[2:] ELSE content END,
                                                      '\\r?\\n') AS lines FROM csv_uploads)
, h AS (SELECT *, string_split(lines[1], ',') AS header FROM u)
, req AS (SELECT ['customerID', 'gender', 'SeniorCitizen', 'Partner', 'Dependents', 'tenure', 'PhoneService', 'MultipleLines',
                  'InternetService', 'OnlineSecurity', 'OnlineBackup', 'DeviceProtection', 'TechSupport', 'StreamingTV',
                  'StreamingMovies', 'Contract', 'PaperlessBilling', 'PaymentMethod', 'MonthlyCharges', 'TotalCharges', 'Churn'] AS r)
SELECT upload_id, file_name, len(list_filter(r, lambda c: NOT list_contains(header, c))) = 0 AS accepted,
       list_filter(r, lambda c: NOT list_contains(header, c)) AS missing_columns,
       CAST(len(list_filter(lines[2:], lambda l: l <> '')) AS BIGINT) AS n_rows
FROM h, req
"""

_MODEL_FEATURES_SQL = """
, nodes AS (SELECT DISTINCT ON (tree_id, node_id) * FROM model_nodes WHERE model_id = (SELECT max(model_id) FROM model_nodes))
, feats AS (SELECT DISTINCT feature FROM nodes WHERE feature IS NOT NULL)
, cat AS (UNPIVOT (SELECT customerID, gender, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection,
                          TechSupport, StreamingTV, StreamingMovies, Contract, PaymentMethod FROM seg)
          ON COLUMNS(* EXCLUDE customerID) INTO NAME col VALUE val)
, dummies AS (SELECT feature, split_part(feature, '_', 1) AS col, substr(feature, strpos(feature, '_') + 1) AS v
              FROM feats WHERE strpos(feature, '_') > 0 AND NOT starts_with(feature, 'segment_'))
, fv AS (
  SELECT customerID, 'SeniorCitizen' AS feature, CAST(SeniorCitizen AS DOUBLE) AS value FROM seg
  UNION ALL SELECT customerID, 'tenure', CAST(tenure AS DOUBLE) FROM seg
  UNION ALL SELECT customerID, 'MonthlyCharges', CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END FROM seg
  UNION ALL SELECT customerID, 'TotalCharges', TotalCharges FROM seg
  UNION ALL SELECT customerID, 'Partner', CASE Partner WHEN 'Yes' THEN 1.0 WHEN 'No' THEN 0.0 END FROM seg
  UNION ALL SELECT customerID, 'Dependents', CASE Dependents WHEN 'Yes' THEN 1.0 WHEN 'No' THEN 0.0 END FROM seg
  UNION ALL SELECT customerID, 'PhoneService', CASE PhoneService WHEN 'Yes' THEN 1.0 WHEN 'No' THEN 0.0 END FROM seg
  UNION ALL SELECT customerID, 'PaperlessBilling', CASE PaperlessBilling WHEN 'Yes' THEN 1.0 WHEN 'No' THEN 0.0 END FROM seg
  UNION ALL SELECT customerID, 'segment_' || CAST(k AS VARCHAR), CASE WHEN segment = k THEN 1.0 ELSE 0.0 END
            FROM seg, (SELECT unnest(range(4)) AS k)
  UNION ALL SELECT s.customerID, d.feature, CASE WHEN c.val IS NOT NULL THEN 1.0 ELSE 0.0 END
            FROM seg s CROSS JOIN dummies d LEFT JOIN cat c ON c.customerID = s.customerID AND c.col = d.col AND c.val = d.v)
, walk AS (
  SELECT s.customerID, t.tree_id, 0 AS node_id FROM seg s, (SELECT DISTINCT tree_id FROM nodes) t
  UNION ALL
  SELECT w.customerID, w.tree_id,
         CASE WHEN coalesce(fv.value < n.threshold, n.missing_left) THEN n.left_child ELSE n.right_child END
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id AND n.feature IS NOT NULL
  LEFT JOIN fv ON fv.customerID = w.customerID AND fv.feature = n.feature)
"""

SCORE_ACCOUNTS_WITH_MODEL_SQL = with_current(f", {WITH_SEGMENTS_SQL}" + _MODEL_FEATURES_SQL + """
SELECT s.customerID, s.segment, s.risk_count, 1 / (1 + exp(-sum(n.leaf_value))) AS churn_prob
FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id AND n.feature IS NULL
JOIN seg s ON s.customerID = w.customerID GROUP BY ALL
""").replace("WITH current AS", "WITH RECURSIVE current AS", 1)
