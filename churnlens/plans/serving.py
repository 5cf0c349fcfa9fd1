"""Retraining the served model, keeping its versions, and scoring uploads with one of them."""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import risk_count, segment_of
from churnlens.operators import features as FE
from churnlens.operators import trees as TR
from churnlens.plans import training
from churnlens.plans.accounts import stored_accounts, table_path
from churnlens.plans.models import stage_metrics
from churnlens.plans.rules import published_docs
from churnlens.schema import Rules
from churnlens.session import cut_lineage, run_dir
from churnlens.sources import rules as RD
from churnlens.sources.commits import CommitLog, lasting_dir
from churnlens.sources.runs import RUN_SCHEMA, RunHistory, run_timestamp
from churnlens.sources.uploads import parse_uploaded_rows


@dataclass(frozen=True)
class ServedModel:
    """A model version with the encoding that it was trained with."""
    version: int
    trees: TR.TreeModel
    encoding: FE.FeatureEncoding

    def score(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """The columns ``keep`` and ``churn_prob``."""
        return training.boosted_scores(rows, self.trees, self.encoding.boundaries, keep)


class ModelStore:
    """Versions of a served model. Model and encoding are one commit, so a reader never sees one without the other."""

    def __init__(self, spark: SparkSession, path: str):
        self.log = CommitLog(spark, path)

    def publish(self, nodes: DataFrame, encoding: FE.FeatureEncoding) -> int:
        version = self.log.claim()
        rows = nodes.select(F.lit(version).cast("long").alias("model_id"), "*", F.lit(encoding.to_json()).alias("encoding"))
        return self.log.append(rows.coalesce(1), number=version)

    def load(self, version: int | None = None) -> ServedModel:
        """One version, by default the newest."""
        versions = [n for n, _ in self.log.commits()]
        if not versions or (version is not None and version not in versions):
            raise LookupError(f"no model version {version or ''} in {self.log.path}")
        version = version or versions[-1]
        nodes = self.log.read(version)
        encoding = FE.FeatureEncoding.from_json(nodes.select("encoding").first()[0])
        return ServedModel(version, TR.load_model(nodes, version), encoding)


def retrain(spark: SparkSession, data_dir: str, rules: Rules, models_dir: str, runs_dir: str,
            setting: tuple[int, int, float] | None = None) -> int:
    """Fit the served model on the training part, publish it as a new version and append the run, with its quality
    on the test part, to the run history. Without a ``setting`` (depth, trees, rate) the grid search picks one."""
    split = FE.stratified_split(stored_accounts(spark, data_dir))
    train, test = split.filter("part = 'train'"), split.filter("part = 'test'")
    encoding = FE.fit_encoding(train, rules.boundaries)
    if setting is None:
        best = training.tune(spark, split, encoding).filter("is_best").first()
        setting = best["max_depth"], best["n_trees"], best["learning_rate"]
    store = ModelStore(spark, models_dir)
    nodes = training.fit_boosted(train, encoding, {1: encoding.full_features}, *setting)
    version = store.publish(nodes.drop("model_id"), encoding)
    scores = store.load(version).score(test, ["label"]).withColumn("stage", F.lit("full"))
    quality = stage_metrics(cut_lineage(scores)).select(F.col("f2").alias("main_model_f2"), F.col("model_auc").alias("main_model_auc"))
    now = F.current_timestamp()
    run = quality.select("*", F.unix_micros(now).alias("run_id"), run_timestamp(now).alias("run_timestamp"),
                         F.lit(data_dir).alias("data_path"), F.lit(train.count()).alias("n_train"), F.lit(test.count()).alias("n_test"),
                         F.lit(None).cast("double").alias("f1_increment_vs_stage2"))
    RunHistory(spark, os.path.join(runs_dir, "history")).append(run.select(*RUN_SCHEMA.fieldNames()))
    return version


def score_uploaded_rows(uploads: DataFrame, model: ServedModel, rules: Rules) -> DataFrame:
    """Segment, held signals and churn probability of every data line of the accepted uploads."""
    rows = parse_uploaded_rows(uploads).withColumns(
        {"segment": segment_of("tenure", rules.boundaries), "risk_count": risk_count(rules.signals)})
    return model.score(rows, ["upload_id", "line_no", "customerID", "segment", "risk_count"])


def retrain_and_score_uploads(spark: SparkSession, data_dir: str, models_dir: str | None = None, runs_dir: str | None = None,
                              rules_dir: str | None = None, setting: tuple[int, int, float] | None = None) -> DataFrame:
    """Retrain the served model under the rules published last, then score all uploads with the version read back.

    Versions and run history are kept in the given folders, by default in the shared location. Without a usable
    rules document all accounts are one segment, and none holds a signal.
    """
    rules = next(iter(RD.usable_rules(published_docs(spark, data_dir, rules_dir), newest=1).values()), Rules((), ()))
    models_dir = models_dir or lasting_dir(spark, "served_models", data_dir)
    version = retrain(spark, data_dir, rules, models_dir, runs_dir or training.default_runs_dir(spark), setting)
    scored = score_uploaded_rows(spark.read.parquet(table_path(data_dir, "csv_uploads")),
                                 ModelStore(spark, models_dir).load(version), rules)
    path = os.path.join(run_dir(spark, "upload_scores"), "predictions")
    scored.write.parquet(path)
    return spark.read.parquet(path)
