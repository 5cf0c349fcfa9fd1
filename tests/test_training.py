"""Model export and training helpers on small made-up accounts."""

import numpy as np
from pyspark.sql import functions as F
from churnlens.operators import trees as TR
from churnlens.schema import DOMAINS, REPORT_RULES


def _accounts(spark, n=400, seed=3):
    # Made-up cleaned account rows, with some missing values and an unseen category.
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        tenure = int(rng.integers(0, 73))
        contract = str(rng.choice(DOMAINS["Contract"]))
        internet = str(rng.choice(["DSL", "Fiber optic", "No", "Satellite"]))
        charge = None if i % 53 == 0 else float(np.round(rng.uniform(18, 119), 2))
        p = 0.5 * (contract == "Month-to-month") + 0.2 * (internet == "Fiber optic") + 0.2 * (tenure < 12)
        rows.append((f"{i:04d}-TEST", int(rng.integers(0, 2)), tenure, contract, internet,
                     "Yes" if rng.random() < 0.5 else ("No" if i % 7 else None), charge,
                     float(tenure * (charge or 0.0)), int(rng.random() < p)))
    df = spark.createDataFrame(rows, "customerID string, SeniorCitizen int, tenure int, Contract string, "
                                     "InternetService string, Partner string, MonthlyCharges double, "
                                     "TotalCharges double, label int")
    for c in ["gender", "Dependents", "PhoneService", "MultipleLines", "OnlineSecurity", "OnlineBackup",
              "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies", "PaperlessBilling",
              "PaymentMethod"]:
        df = df.withColumn(c, F.lit(DOMAINS[c][0]))
    return df


def test_batch_tree_scoring_equals_compiled_expression(spark, small_dir):
    from churnlens.plans.accounts import current_accounts
    nodes = spark.read.parquet(small_dir + "/model_nodes.parquet")
    model = TR.load_model(nodes, TR.model_ids(nodes)[-1])
    acc = current_accounts(spark, small_dir)
    batch = TR.margins_by_tree_count(acc, model, REPORT_RULES.boundaries, [10, len(model.trees)])
    for k in (10, len(model.trees)):
        want = TR.score_with_model(acc, model, REPORT_RULES.boundaries, n_trees=k).select(
            "customerID", F.col("churn_prob").alias("want"))
        got = batch.filter(F.col("n_trees") == k).join(want, "customerID")
        assert got.count() == acc.count()
        assert got.agg(F.max(F.abs(F.col("churn_prob") - F.col("want")))).first()[0] < 1e-12


def test_damaged_trees_follow_the_walk_rules():
    N = TR.Node
    # Made-up damaged tree: the root has no threshold (all rows go right, since missing_left is unset),
    # node 2 lost its left child, and leaf 4 has no value.
    tree = {0: N(0, "a", None, 1, 2, None, 1.0, 10.0, None),
            1: N(1, None, None, None, None, None, None, 5.0, 9.0),
            2: N(2, "b", 0.5, None, 4, True, 1.0, 5.0, None),
            4: N(4, None, None, None, None, None, None, 2.0, None)}
    t = TR.normalized_tree(tree)
    model = TR.TreeModel(1, {0: t})
    X = np.array([[0.0, 0.0], [0.0, 1.0], [np.nan, np.nan]])
    m = TR.tree_margins(X, model, ["a", "b"], [1])[:, 0]
    # b < 0.5 or missing goes to the lost left child (0); otherwise the valueless leaf (0)
    assert list(m) == [0.0, 0.0, 0.0]
    assert t[0].feature == "b"
