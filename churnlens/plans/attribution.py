"""Attribution jobs on the served boosted-tree model (the larger model id)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import features as FE
from churnlens.operators import shap as SH
from churnlens.operators import trees as TR
from churnlens.plans.accounts import stored_accounts, table_path
from churnlens.schema import REPORT_RULES

RULES = REPORT_RULES
SEGMENT_PREFIX = "segment_"


def _served(spark: SparkSession, data_dir: str) -> tuple[DataFrame, TR.TreeModel]:
    nodes = spark.read.parquet(table_path(data_dir, "model_nodes"))
    return nodes, TR.load_model(nodes, TR.model_ids(nodes)[-1])


def test_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    split = FE.stratified_split(stored_accounts(spark, data_dir))
    return split.filter(F.col("part") == "test")


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute TreeSHAP contribution per feature over the test accounts, ranked."""
    _, model = _served(spark, data_dir)
    return SH.mean_abs_shap(test_accounts(spark, data_dir), model, RULES.boundaries)


def feature_ranking(gain: DataFrame, shap: DataFrame, features: list[str], prefix: str = SEGMENT_PREFIX) -> DataFrame:
    """Value and 1-based rank of each ``prefix`` feature under gain and SHAP
    importance, ranked among all features; absent features get 0 and no rank."""
    spark = gain.sparkSession
    wanted = spark.createDataFrame([(f,) for f in features if f.startswith(prefix)], "feature string")
    g = gain.select("feature", F.col("importance").alias("gain_importance"), F.col("rank").alias("gain_rank"))
    s = shap.select("feature", "mean_abs_shap", F.col("rank").alias("shap_rank"))
    j = wanted.join(g, "feature", "left").join(s, "feature", "left")
    return j.select("feature", F.coalesce("gain_importance", F.lit(0.0)).alias("gain_importance"), "gain_rank",
                    F.coalesce("mean_abs_shap", F.lit(0.0)).alias("mean_abs_shap"), "shap_rank")


def segment_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the segment features stand among all features of the served model."""
    nodes, model = _served(spark, data_dir)
    served_nodes = nodes.filter(F.col("model_id") == model.model_id)
    gain = TR.gain_importance(served_nodes, top=None).select("feature", "importance", F.col("rank").cast("int"))
    shap = shap_importance(spark, data_dir)
    features = sorted(set(model.features) | {f"{SEGMENT_PREFIX}{k}" for k in range(len(RULES.boundaries) + 1)})
    return feature_ranking(gain, shap, features)
