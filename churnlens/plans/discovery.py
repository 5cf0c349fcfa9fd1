"""Discovery jobs: lifecycle segments, their drivers and risk signals, validated.

All jobs run on the training part of the class-balanced split of the
current accounts (the test part stays untouched for model evaluation).
Accounts are reduced to count tables by Spark; trees, forests and
replicates are fitted on those tables in grouped tasks.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import segment_of
from churnlens.operators import discovery as D
from churnlens.operators import features as FE
from churnlens.operators import metrics as M
from churnlens.operators import resample as RS
from churnlens.plans import validation as V
from churnlens.plans.accounts import current_accounts, stored_columns, table_path
from churnlens.plans.rules import compare_rules, default_rules_dir, publish_document
from churnlens.schema import CATEGORICAL_COLUMNS, CLEAN_COLUMNS, REPORT_RULES, SEED, Rules, Signal
from churnlens.session import cut_lineage, stored
from churnlens.sources.commits import CommitLog
from churnlens.sources.rules import usable_rules

P_THRESHOLD = 0.05
CI_WIDTH_THRESHOLD = 0.1
MAX_ROUNDS = 5
MIN_SEGMENT_ROWS = 50
KMEANS_K = 6
KMEANS_STARTS = 10
KMEANS_NUMERIC = ["SeniorCitizen", "MonthlyCharges", "tenure", "TotalCharges"]
PERMUTATION_BATCHES = (60, 200, 500)
BOOTSTRAP_BATCHES = (40, 100, 200, 500)


def training_accounts(spark: SparkSession, data_dir: str, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Current accounts in the training part of the split, with the named columns; the split needs the id and the label."""
    split = FE.stratified_split(stored_columns(spark, data_dir, columns))
    return stored(split.filter(F.col("part") == "train").drop("part"), "training_accounts")


# --- boundaries -----------------------------------------------------------------------

def _curve(spark, data_dir) -> DataFrame:
    return D.tenure_curve(training_accounts(spark, data_dir, ["customerID", "tenure", "label"])).persist()


def lifecycle_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure cut points of the pruned regression tree on the churn curve."""
    return D.lifecycle_boundaries(_curve(spark, data_dir))


def _ensemble(curve: DataFrame):
    """Forest split table for the stability seeds and the vote seed (500 trees each)."""
    seeds = list(D.ENSEMBLE_SEEDS) + [SEED]
    splits = cut_lineage(D.forest_splits(curve, seeds, max(D.ENSEMBLE_CANDIDATES)))
    stab = D.ensemble_stability(splits.filter(F.col("seed") != SEED))
    stable = D.stable_ensemble_size(stab)
    n = stable.first()["n_trees"]
    votes = D.boundary_votes(splits.filter(F.col("seed") == SEED), n)
    return stable, votes, n


def stable_ensemble_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest size where the top vote share stops getting steadier across eight seeds."""
    return _ensemble(_curve(spark, data_dir))[0]


def boundary_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent split points (rounded to 0.1) of the stable-size forest."""
    _, votes, n = _ensemble(_curve(spark, data_dir))
    return votes.withColumn("n_trees", F.lit(n))


def boundary_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every pruned-tree boundary lies within 2.0 of a voted split point."""
    curve = _curve(spark, data_dir)
    _, votes, _ = _ensemble(curve)
    bounds = D.lifecycle_boundaries(curve)
    return bounds.crossJoin(D.boundary_agreement(bounds, votes)).select(
        "boundaries", "agrees", "max_distance", "n_boundaries")


# --- drivers -----------------------------------------------------------------------

def _segmented(spark, data_dir, boundaries: Sequence[float] = REPORT_RULES.boundaries) -> DataFrame:
    return training_accounts(spark, data_dir).withColumn("segment", segment_of("tenure", boundaries))


def segment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers of each lifecycle segment from a depth-2 Gini tree."""
    return D.segment_drivers(_segmented(spark, data_dir))


def _driver_inputs(acc: DataFrame, drivers: DataFrame):
    eligible = cut_lineage(drivers.filter(F.size("drivers") > 0))
    folded = cut_lineage(FE.stratified_folds(acc))
    return cut_lineage(D.driver_values(folded, eligible))


def _attribute_point(values: DataFrame) -> DataFrame:
    return D.attribute_auc(D.driver_cells(values, fold="fold"))


def attribute_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean five-fold AUC of a 100-tree depth-4 forest on each segment's drivers."""
    acc = _segmented(spark, data_dir)
    drivers = cut_lineage(D.segment_drivers(acc))
    auc = _attribute_point(_driver_inputs(acc, drivers))
    return drivers.join(auc, "segment", "left").select("segment", "n", "drivers", "attribute_auc")


def _rep_table(spark, keys: DataFrame, start: int, end: int) -> DataFrame:
    reps = spark.range(start, end + 1).select(F.col("id").cast("int").alias("rep"))
    return keys.crossJoin(reps)


def sequential_permutation_test(spark: SparkSession, cells: DataFrame, observed: DataFrame,
                                key: str = "segment", batches: Sequence[int] = PERMUTATION_BATCHES) -> DataFrame:
    """Driver-forest permutation test per key, drawing replicates in batches
    and extending only the keys whose sequential test has not stopped. The
    stopping rule only looks at draws up to the stop, so batches never change
    the answer."""
    pending = observed.select(key)
    stats = None
    start = 1
    for end in batches:
        if pending.isEmpty():
            break
        new = D.attribute_permutations(cells.join(pending, key, "left_semi"), _rep_table(spark, pending, start, end))
        stats = cut_lineage(new if stats is None else stats.unionByName(new))
        res = _sequential_p(stats, observed, key)
        pending = res.filter(~F.col("stopped")).select(key)
        start = end + 1
    return observed.join(_sequential_p(stats, observed, key).drop("observed"), key, "left")


def _sequential_p(stats: DataFrame, observed: DataFrame, key: str) -> DataFrame:
    j = stats.join(observed, key).withColumn(
        "exceed", F.coalesce((F.col("statistic") >= F.col("observed")).cast("int"), F.lit(0)))
    return RS.sequential_p_value(j, [key])


def attribute_permutation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-segment permutation test of the driver-forest AUC (50-tree null forests)."""
    acc = _segmented(spark, data_dir)
    drivers = cut_lineage(D.segment_drivers(acc))
    values = _driver_inputs(acc, drivers)
    observed = _attribute_point(values).withColumnRenamed("attribute_auc", "observed")
    observed = cut_lineage(observed.filter(F.col("observed").isNotNull() & ~F.isnan("observed")))
    cells = cut_lineage(D.driver_cells(values, fold=None))
    res = sequential_permutation_test(spark, cells, observed)
    return res.select("segment", "observed", "n_permutations", "n_exceed", "p_value")


def attribute_auc_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-bag bootstrap interval (300 draws) of each segment's driver-forest AUC."""
    acc = _segmented(spark, data_dir)
    drivers = cut_lineage(D.segment_drivers(acc))
    values = _driver_inputs(acc, drivers)
    cells = cut_lineage(D.driver_cells(values, fold=None))
    keys = cells.select("segment").distinct()
    reps = D.attribute_bootstrap(cells, _rep_table(spark, keys, 1, 300))
    point = _attribute_point(values)
    return point.join(RS.percentile_interval(reps, ["segment"]), "segment").select(
        "segment", F.col("attribute_auc").alias("point_auc"), "n_valid", "mean", "ci_low", "ci_high")


def sequential_bootstrap_batches(spark: SparkSession, draw, ceilings: DataFrame, key: str = "segment",
                                 batches: Sequence[int] = BOOTSTRAP_BATCHES) -> DataFrame:
    """Sequential bootstrap per key with replicates drawn in batches by
    ``draw(keys, start, end)``; keys that stopped are not extended."""
    pending = ceilings.select(key)
    reps = None
    start = 1
    for end in batches:
        if pending.isEmpty():
            break
        new = draw(pending, start, end)
        reps = cut_lineage(new if reps is None else reps.unionByName(new))
        res = RS.sequential_bootstrap(reps, ceilings, [key], max_iter=end)
        pending = ceilings.select(key).join(res.filter(F.col("reason") != "max_iter"), key, "left_anti")
        start = end + 1
    return RS.sequential_bootstrap(reps, ceilings, [key], max_iter=start - 1)


def _attribute_sequential(spark, data_dir, acc: DataFrame, drivers: DataFrame, gaps: V.GapSettings) -> DataFrame:
    values = _driver_inputs(acc, drivers)
    cells = cut_lineage(D.driver_cells(values, fold=None))
    point = cut_lineage(_attribute_point(values).filter(F.col("attribute_auc").isNotNull()))
    sizes = cells.groupBy("segment").agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    base = point.join(sizes, "segment")
    theory = 3.92 * M.hanley_mcneil_se(F.col("attribute_auc"), F.col("n_pos"), F.col("n_neg"))
    req = base.select("segment", F.lit("auc_hanley_mcneil").alias("statistic_type"),
                      (F.col("n_pos") + F.col("n_neg")).cast("long").alias("n"),
                      F.lit(V.FALLBACK_GAP["auc_hanley_mcneil"]).alias("fallback"), theory.alias("theory_width"),
                      F.col("attribute_auc").alias("point_estimate"))
    found = V.gaps_for(spark, data_dir, req.select("statistic_type", "n", "fallback").distinct(), gaps)
    req = cut_lineage(req.join(found, ["statistic_type", "n"], "left")
                      .withColumn("ceiling", F.col("theory_width") * F.col("gap")))

    def draw(keys, start, end):
        return D.attribute_bootstrap(cells.join(keys, "segment", "left_semi"), _rep_table(spark, keys, start, end))

    seq = sequential_bootstrap_batches(spark, draw, req.select("segment", "ceiling"))
    return V.logged(spark, data_dir, req.drop("ceiling").join(seq, "segment"), gaps)


def attribute_auc_sequential_ci(spark: SparkSession, data_dir: str, gaps: V.GapSettings = V.GapSettings()) -> DataFrame:
    """Driver-forest AUC bootstrap per segment under the sequential stopping rule; logs the gap of each segment."""
    acc = _segmented(spark, data_dir)
    drivers = cut_lineage(D.segment_drivers(acc))
    return _attribute_sequential(spark, data_dir, acc, drivers, gaps).select("segment", *V.SEQ_COLUMNS)


# --- clusters ------------------------------------------------------------------------

def cluster_profile(spark: SparkSession, data_dir: str, k: int = KMEANS_K, starts: int = KMEANS_STARTS) -> DataFrame:
    """k-means on ordinal-coded, standardised attributes; count, churn rate and mean tenure per cluster."""
    return clusters(training_accounts(spark, data_dir), k, starts)


def clusters(acc: DataFrame, k: int = KMEANS_K, starts: int = KMEANS_STARTS, seed: int = SEED) -> DataFrame:
    """The best of ``starts`` MLlib k-means fits (least within-cluster cost).

    Categoricals become positions among their sorted values (missing last),
    numerics stay; every input is standardised with its population deviation
    (a zero deviation counts as one)."""
    idx_cols = [f"{c}_idx" for c in CATEGORICAL_COLUMNS]
    indexer = StringIndexer(inputCols=list(CATEGORICAL_COLUMNS), outputCols=idx_cols,
                            stringOrderType="alphabetAsc", handleInvalid="keep")
    base = acc.select("label", *CATEGORICAL_COLUMNS, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                                       for c in KMEANS_NUMERIC])
    coded = indexer.fit(base).transform(base)
    feats = idx_cols + KMEANS_NUMERIC
    stats = coded.agg(*[F.avg(c).alias(f"m_{c}") for c in feats],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in feats]).first()
    scaled = coded.select("label", "tenure", *[
        ((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"] or 1.0)).alias(f"z_{c}") for c in feats])
    data = VectorAssembler(inputCols=[f"z_{c}" for c in feats], outputCol="features").transform(scaled).persist()
    best = None
    for s in range(starts):
        model = KMeans(k=k, seed=seed + s, featuresCol="features").fit(data)
        if best is None or model.summary.trainingCost < best.summary.trainingCost:
            best = model
    out = best.transform(data)
    return (out.groupBy(F.col("prediction").alias("cluster"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("label").cast("double")).alias("churn_rate"),
                 F.avg("tenure").alias("avg_tenure")))


# --- validated reports ----------------------------------------------------------------

def _validate_boundaries(spark, data_dir, acc: DataFrame, boundaries: Sequence[float], gaps: V.GapSettings) -> dict:
    seg = acc.withColumn("segment", segment_of("tenure", boundaries)).persist()
    perm = V.group_auc_test(seg, "segment").first()
    ci = V.segment_auc_sequential(spark, data_dir, seg, gaps).first()
    return {"p_value": perm["p_value"], "n_permutations": perm["n_permutations"], "cv_auc": perm["observed"],
            "n_bootstrap": ci["n_used"], "ci_low": ci["ci_low"], "ci_high": ci["ci_high"],
            "ci_width": ci["ci_width"]}


def validate_segmentation(spark: SparkSession, data_dir: str, acc: DataFrame,
                          p_threshold: float = P_THRESHOLD, width_threshold: float = CI_WIDTH_THRESHOLD,
                          max_rounds: int = MAX_ROUNDS, gaps: V.GapSettings = V.GapSettings()) -> dict:
    """Boundaries that pass the permutation test and the interval width, with
    retries asking the pruned tree for fewer boundaries each round."""
    curve = D.tenure_curve(acc).persist()
    _, votes, n_trees = _ensemble(curve)
    votes = votes.persist()
    max_b = None
    rounds = 0
    result = {}
    while rounds < max_rounds:
        rounds += 1
        b_row = D.lifecycle_boundaries(curve, max_boundaries=max_b).first()
        boundaries = list(b_row["boundaries"])
        stats = _validate_boundaries(spark, data_dir, acc, boundaries, gaps)
        agree = D.boundary_agreement(spark.createDataFrame([(boundaries,)], "boundaries array<double>"), votes).first()
        p = stats["p_value"]
        passed = p is not None and p < p_threshold and stats["ci_width"] is not None \
            and stats["ci_width"] < width_threshold
        result = {"boundaries": boundaries, "alpha": b_row["alpha"], "rounds": rounds, "passed": bool(passed),
                  "agrees_with_votes": bool(agree["agrees"]), "vote_trees": int(n_trees), **stats}
        if passed or len(boundaries) <= 1:
            break
        max_b = len(boundaries) - 1
    result["votes"] = [(r["threshold"], r["votes"]) for r in votes.orderBy("rank").collect()]
    return result


SEGMENTATION_SCHEMA = ("boundaries array<double>, alpha double, rounds int, passed boolean, agrees_with_votes boolean, "
                       "vote_trees int, cv_auc double, p_value double, n_permutations int, n_bootstrap int, "
                       "ci_low double, ci_high double, ci_width double")


def _segmentation_frame(spark, r: dict) -> DataFrame:
    cols = [c.split()[0] for c in SEGMENTATION_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols)], SEGMENTATION_SCHEMA)


def validated_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundaries with permutation p-value and bootstrap interval, retried with fewer boundaries until they pass."""
    acc = training_accounts(spark, data_dir)
    return _segmentation_frame(spark, validate_segmentation(spark, data_dir, acc))


def validate_drivers(spark: SparkSession, data_dir: str, seg: DataFrame,
                     gaps: V.GapSettings = V.GapSettings()) -> DataFrame:
    """Per segment with at least 50 rows and both classes: drivers, forest AUC,
    permutation p-value and sequential bootstrap interval."""
    drivers = D.segment_drivers(seg).persist()
    classes = seg.groupBy("segment").agg(F.countDistinct("label").alias("_k"))
    eligible = cut_lineage(drivers.join(classes, "segment")
                           .filter((F.col("n") >= MIN_SEGMENT_ROWS) & (F.col("_k") == 2)).drop("_k"))
    values = _driver_inputs(seg, eligible)
    point = _attribute_point(values)
    observed = cut_lineage(point.withColumnRenamed("attribute_auc", "observed")
                           .filter(F.col("observed").isNotNull() & ~F.isnan("observed")))
    cells = cut_lineage(D.driver_cells(values, fold=None))
    perm = sequential_permutation_test(spark, cells, observed) if not observed.isEmpty() else None
    ci = _attribute_sequential(spark, data_dir, seg, eligible, gaps) if not observed.isEmpty() else None
    out = eligible.join(point, "segment", "left")
    if perm is not None:
        out = out.join(perm.select("segment", "p_value", "n_permutations"), "segment", "left")
        out = out.join(ci.select("segment", "ci_low", "ci_high", F.col("n_used").alias("n_bootstrap")),
                       "segment", "left")
    else:
        out = out.select("*", *[F.lit(None).cast(t).alias(c) for c, t in
                                (("p_value", "double"), ("n_permutations", "int"), ("ci_low", "double"),
                                 ("ci_high", "double"), ("n_bootstrap", "int"))])
    return out.select("segment", "n", "churn_rate", "drivers", "attribute_auc", "p_value", "n_permutations",
                      "ci_low", "ci_high", "n_bootstrap")


def validated_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated drivers of the lifecycle segments."""
    return validate_drivers(spark, data_dir, _segmented(spark, data_dir))


def validate_risk_count(spark: SparkSession, data_dir: str, acc: DataFrame, rules: Rules,
                        gaps: V.GapSettings = V.GapSettings()) -> dict:
    """Signal-count AUC, permutation p-value of the rate variance, top-group interval and clusters."""
    from churnlens.operators import reports as R
    scored = R.with_segments(acc, rules).persist()
    auc = V.observed_fold_auc(scored, "risk_count")
    perm = V.rate_variance_test(scored, "risk_count").first()
    top = V.top_group_sequential(spark, data_dir, scored, gaps).first()
    return {"risk_count_auc": auc, "observed_variance": perm["observed"], "p_value": perm["p_value"],
            "n_permutations": perm["n_permutations"], "top_risk_count": top["top_risk_count"],
            "top_n": top["n"], "top_rate": top["point_estimate"], "ci_low": top["ci_low"],
            "ci_high": top["ci_high"], "n_bootstrap": top["n_used"]}


RISK_COUNT_SCHEMA = ("risk_count_auc double, observed_variance double, p_value double, n_permutations int, "
                     "top_risk_count int, top_n long, top_rate double, ci_low double, ci_high double, n_bootstrap int")


def validated_risk_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk-count report with its clusters (one row per cluster, report repeated)."""
    acc = training_accounts(spark, data_dir)
    r = validate_risk_count(spark, data_dir, acc, REPORT_RULES)
    cols = [c.split()[0] for c in RISK_COUNT_SCHEMA.split(", ")]
    report = spark.createDataFrame([tuple(r[c] for c in cols)], RISK_COUNT_SCHEMA)
    return report.crossJoin(clusters(acc))


# --- full discovery ----------------------------------------------------------------------

def risk_signals(seg: DataFrame, drivers: DataFrame, boundaries: Sequence[float]) -> list[Signal]:
    """Ordered risk signals from the validated drivers (see ``extract_risk_values``)."""
    d = {r["segment"]: tuple(r["drivers"]) for r in drivers.select("segment", "drivers").collect()
         if r["drivers"]}
    return FE.extract_risk_values(seg, Rules(tuple(boundaries), (), d))


def rules_document(seg_result: dict, drivers: DataFrame, signals: list[Signal], risk: dict) -> str:
    """The published rules document (JSON) with its three analyses."""
    rows = [r.asDict(recursive=True) for r in drivers.orderBy("segment").collect()]
    doc = {
        "analysis_a": {k: seg_result[k] for k in ("boundaries", "alpha", "passed", "rounds", "agrees_with_votes",
                                                  "cv_auc", "p_value", "ci_low", "ci_high", "n_permutations",
                                                  "n_bootstrap")},
        "analysis_b": [{"segment": r["segment"], "n": r["n"], "churn_rate": r["churn_rate"],
                        "top_attributes": r["drivers"], "attribute_auc": r["attribute_auc"],
                        "p_value": r["p_value"], "ci_low": r["ci_low"], "ci_high": r["ci_high"],
                        "n_bootstrap_used": r["n_bootstrap"], "n_permutations_used": r["n_permutations"]}
                       for r in rows],
        "subtrack_q": {"risk_attribute_values": {s.attribute: s.value for s in signals},
                       "risk_count_auc": risk["risk_count_auc"], "p_value": risk["p_value"],
                       "top_risk_count": risk["top_risk_count"], "top_risk_count_rate": risk["top_rate"],
                       "ci_low": risk["ci_low"], "ci_high": risk["ci_high"]},
    }
    return json.dumps(doc, default=float)


def discovered_document(spark: SparkSession, data_dir: str, gaps: V.GapSettings = V.GapSettings()) -> str:
    """Find and validate boundaries, drivers and risk signals on the training part, as a rules document."""
    acc = training_accounts(spark, data_dir)
    seg_result = validate_segmentation(spark, data_dir, acc, gaps=gaps)
    boundaries = seg_result["boundaries"]
    seg = acc.withColumn("segment", segment_of("tenure", boundaries))
    drivers = cut_lineage(validate_drivers(spark, data_dir, seg, gaps))
    signals = risk_signals(seg, drivers, boundaries)
    risk = validate_risk_count(spark, data_dir, acc, Rules(tuple(boundaries), tuple(signals)), gaps)
    return rules_document(seg_result, drivers, signals, risk)


def discover_rules(spark: SparkSession, data_dir: str, rules_dir: str | None = None,
                   gaps: V.GapSettings = V.GapSettings()) -> DataFrame:
    """Discover rules and publish them; returns the new document as (rule_id, published_at, doc).

    All runs publish in ``rules_dir``, by default one lasting place in the shared folder, and keep what is there.
    """
    rules_dir = rules_dir or default_rules_dir(spark, data_dir)
    rule_id = publish_document(spark, data_dir, discovered_document(spark, data_dir, gaps), rules_dir)
    return CommitLog(spark, rules_dir).read(rule_id)


def refresh_published_rules(spark: SparkSession, data_dir: str, rules_dir: str | None = None,
                            gaps: V.GapSettings = V.GapSettings()) -> DataFrame:
    """Discover and publish rules, and say for them and for every given usable document how well its segments and
    its signals set churned accounts apart."""
    new = discover_rules(spark, data_dir, rules_dir, gaps)
    given = spark.read.parquet(table_path(data_dir, "rule_docs")).select(*new.columns)
    new_id = new.first()["rule_id"]
    compared = compare_rules(current_accounts(spark, data_dir), usable_rules(given.unionByName(new)))
    return compared.select("rule_id", (F.col("rule_id") == new_id).alias("is_new"), "n_segments", "n_signals",
                           "segment_auc", "signal_auc")
