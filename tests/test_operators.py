"""Operator tests on small hand-built rows, checked against brute force."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.functions.columns import canonical_text, parse_charges, segment_of, uniform_hash
from churnlens.operators import features as FE
from churnlens.operators import metrics as M
from churnlens.operators import reports as R
from churnlens.operators import resample as RS
from churnlens.operators import trees as TR
from churnlens.operators.ordering import ordered_cumulative, top_share
from churnlens.schema import DOMAINS, Rules, Signal
from churnlens.sources import snapshots as snap


def _pairwise_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_segments_are_right_closed_and_accept_no_boundaries(spark):
    df = spark.createDataFrame([(t,) for t in [None, 0, 10, 11, 22, 23, 54, 55, 100]], "tenure int")
    got = [r[0] for r in df.select(segment_of("tenure", [22.5, 10.5, 54.5])).collect()]
    assert got == [None, 0, 0, 1, 1, 2, 2, 3, 3]
    assert [r[0] for r in df.select(segment_of("tenure", [])).collect()] == [None] + [0] * 8
    whole = [r[0] for r in df.select(segment_of("tenure", [10.0])).collect()]
    assert whole[1:4] == [0, 0, 1]


def test_canonical_text_and_charges(spark):
    # made-up dirty values for the test
    rows = [(" female",), ("MALE ",), ("Electronic check",), ("mailed check  ",), ("Satellite",), (None,)]
    df = spark.createDataFrame(rows, "v string")
    gender = [r[0] for r in df.select(canonical_text("v", DOMAINS["gender"])).collect()]
    assert gender[:2] == ["Female", "Male"]
    pay = [r[0] for r in df.select(canonical_text("v", DOMAINS["PaymentMethod"])).collect()]
    assert pay[2:5] == ["Electronic check", "Mailed check", "Satellite"] and pay[5] is None
    svc = spark.createDataFrame([("no internet service",), ("No phone service",)], "v string")
    assert [r[0] for r in svc.select(canonical_text("v", DOMAINS["MultipleLines"] + ["No internet service"]))
            .collect()] == ["No", "No"]
    charges = spark.createDataFrame([(" ",), ("",), ("NaN",), ("n/a",), ("1,234.50",), ("1889.5",), (None,), ("12",)],
                                    "v string")
    assert [r[0] for r in charges.select(parse_charges("v")).collect()] == [0.0, 0.0, 0.0, 0.0, 0.0, 1889.5, 0.0, 12.0]


def _snapshot_row(cid, tenure, as_of, loaded, charge=50.0, churn="No"):
    return (cid, "Male", 0, "No", "No", tenure, "Yes", "No", "DSL", "No", "No", "No", "No", "No", "No",
            "Month-to-month", "Yes", "Mailed check", charge, "100", churn, as_of, loaded)


def test_latest_state_merge_is_order_free_and_idempotent(spark):
    import datetime as dt
    d = dt.date
    ts = dt.datetime
    rows = [
        _snapshot_row("A", 1, d(2025, 1, 31), ts(2025, 2, 1)),
        _snapshot_row("A", 2, d(2025, 2, 28), ts(2025, 3, 1)),
        _snapshot_row("A", 2, d(2025, 2, 28), ts(2025, 3, 5), charge=60.0),   # correction
        _snapshot_row("A", 0, d(2025, 1, 31), ts(2025, 9, 1)),                # late row, older month
        _snapshot_row("B", 5, d(2025, 1, 31), ts(2025, 2, 1)),
        _snapshot_row("B", 5, d(2025, 1, 31), ts(2025, 2, 1)),                # exact repeat
        _snapshot_row("C", None, d(2025, 1, 31), ts(2025, 2, 1)),             # quarantined
        _snapshot_row("D", -1, d(2025, 1, 31), ts(2025, 2, 1)),               # quarantined
    ]
    raw = spark.createDataFrame(rows, snap.SNAPSHOT_SCHEMA)
    clean = snap.clean_snapshots(raw)
    assert clean.count() == 5
    assert snap.quarantined_snapshots(raw).count() == 2
    full = {r["customerID"]: r for r in snap.latest_state(clean).collect()}
    assert full["A"]["MonthlyCharges"] == 60.0 and full["A"]["tenure"] == 2
    first, second = clean.filter("loaded_at < '2025-03-02'"), clean.filter("loaded_at >= '2025-03-02'")
    merged = snap.merge_state(snap.merge_state(snap.merge_state(None, second), first), second)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, snap.latest_state(clean).collect()))


def test_ordered_cumulative_matches_sorting(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([0, 1]), float(rnd.randint(0, 50)), i, rnd.randint(1, 4)) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, v double, k int, w int")
    out = ordered_cumulative(df, "v", ["w"], by=["g"], tiebreak=["k"], n_ranges=8).collect()
    for g in (0, 1):
        exp = sorted([r for r in rows if r[0] == g], key=lambda r: (r[1], r[2]))
        got = sorted([r for r in out if r["g"] == g], key=lambda r: r["_pos"])
        assert [r["k"] for r in got] == [r[2] for r in exp]
        assert [r["cum_w"] for r in got] == list(itertools.accumulate(r[3] for r in exp))


def test_roc_auc_matches_pairwise_definition(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 2), rnd.choice([0.1, 0.2, 0.3, 0.5, 0.9]), rnd.choice([0, 1])) for _ in range(300)]
    df = spark.createDataFrame(rows, "segment int, churn_prob double, label int")
    got = {r["segment"]: r["auc"] for r in M.roc_auc_overall_and_by(df, "segment").collect()}
    for s in (0, 1, 2):
        sub = [r for r in rows if r[0] == s]
        assert got[s] == pytest.approx(_pairwise_auc([r[1] for r in sub], [r[2] for r in sub]))
    assert got[None] == pytest.approx(_pairwise_auc([r[1] for r in rows], [r[2] for r in rows]))
    one_class = spark.createDataFrame([(0.3, 1), (0.4, 1)], "churn_prob double, label int")
    assert M.roc_auc(one_class).first()["auc"] is None


def test_pr_curve_auc_and_threshold_brute_force(spark):
    rnd = random.Random(11)
    rows = [(round(rnd.random(), 2), rnd.choice([0, 0, 1])) for _ in range(500)]
    df = spark.createDataFrame(rows, "churn_prob double, label int")
    P = sum(y for _, y in rows)
    ts = sorted({s for s, _ in rows})
    rec = [sum(y for s, y in rows if s >= t) / P for t in ts]
    prec = [sum(y for s, y in rows if s >= t) / sum(1 for s, _ in rows if s >= t) for t in ts]
    # trapezoids in descending threshold order from the end point (recall 0, precision 1)
    pts = [(0.0, 1.0)] + list(zip(rec[::-1], prec[::-1]))
    area = sum((r2 - r1) * (p1 + p2) / 2 for (r1, p1), (r2, p2) in zip(pts, pts[1:]))
    assert M.pr_auc(M.pr_curve(df)).first()["pr_auc"] == pytest.approx(area)
    r = rec + [0.0]
    m = sum(1 for x in r if x >= 0.5)
    if m < 21:
        expected = 0.5
    else:
        best = min(range(0, m - 20 + 1 if m - 20 + 1 <= len(ts) else len(ts)), key=lambda i: ((r[i + 20] - r[i]) / 20, i))
        expected = ts[best]
    assert M.recall_drop_threshold(df).first()["threshold"] == pytest.approx(expected)


def test_top_share_takes_part_of_tied_values(spark):
    hist = spark.createDataFrame([(5.0, 3), (3.0, 2), (1.0, 10)], "v double, c long")
    top = top_share(hist, "v", "c", 4 / 15).first()
    assert (top["k"], top["top_sum"], top["total_sum"]) == (4, pytest.approx(5 * 3 + 3 * 1), pytest.approx(31))


def test_ranks_of_large_groups_are_exact(spark):
    df = spark.range(20_000).selectExpr("id", "cast(id % 3 > 0 as int) as label", "cast(id * 7919 % 20000 as double) as u")
    ranked = ordered_cumulative(df, "u", by=["label"], n_ranges=16)
    for label, n in ((0, 6667), (1, 13333)):
        ranks = [r["_pos"] for r in ranked.filter(F.col("label") == label).orderBy("u").collect()]
        assert ranks == list(range(n))


def test_loss_concentration_brute_force(spark):
    rnd = random.Random(5)
    losses = [float(rnd.randint(0, 30)) for _ in range(123)] + [None, None]
    df = spark.createDataFrame([(x,) for x in losses], "expected_loss double")
    row = R.loss_concentration_total(df).first()
    vals = sorted([x for x in losses if x is not None], reverse=True)
    k = max(1, round(len(vals) * 0.2))
    assert row["k"] == k and row["top_loss"] == pytest.approx(sum(vals[:k]))
    assert row["share"] == pytest.approx(sum(vals[:k]) / sum(vals))
    empty = spark.createDataFrame([], "expected_loss double")
    assert tuple(R.loss_concentration_total(empty).first()) == (0, 0.0, 0.0, 0.0)


def test_ordering_works_out_a_costly_value_once_a_row(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def costly(x):
        calls.add(1)
        return float(-x)

    df = spark.range(100).select("id", costly("id").alias("v"))
    assert [r.id for r in ordered_cumulative(df, "v", n_ranges=50).orderBy("_pos").collect()] == list(range(99, -1, -1))
    plan = ordered_cumulative(spark.range(100), "id", n_ranges=50)._jdf.queryExecution().optimizedPlan().toString()
    assert calls.value <= 300 and "lambda" not in plan


def test_stratified_split_and_folds_are_exact(spark):
    rows = [(f"c{i:04d}", 1 if i % 7 < 2 else 0) for i in range(1003)]
    df = spark.createDataFrame(rows, "customerID string, label int")
    split = FE.stratified_split(df).collect()
    n1 = sum(1 for _, y in rows if y == 1)
    n0 = len(rows) - n1
    test = [r for r in split if r["part"] == "test"]
    assert len(test) == math.ceil(0.3 * len(rows))
    for lab, n in ((0, n0), (1, n1)):
        k = sum(1 for r in test if r["label"] == lab)
        assert k in (math.floor(0.3 * n), math.floor(0.3 * n) + 1)
    again = FE.stratified_split(df.repartition(5)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, split))
    folds = FE.stratified_folds(df).collect()
    for lab in (0, 1):
        sizes = [sum(1 for r in folds if r["label"] == lab and r["fold"] == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_uniform_hash_is_md5_based(spark):
    df = spark.createDataFrame([(17,)], "k long")
    assert df.select(uniform_hash(42, "a", "k")).first()[0] * 2 ** 32 == 3815867998


def test_critical_counts_known_values():
    table = {i: (s, n) for i, s, n in RS.critical_counts()}
    assert table[50][0] == -1 and table[60][0] == 0
    assert table[100][0] == 1 and table[200][0] == 4 and table[500][0] == 16
    assert table[10][1] == 3 and table[60][1] == 7 and table[500][1] == 34


def test_sequential_p_value_stops_at_sixty_without_exceedances(spark):
    reps = spark.createDataFrame([("t", r, 0) for r in range(1, 501)] + [("u", r, 1) for r in range(1, 501)],
                                 "test string, rep int, exceed int")
    got = {r["test"]: r for r in RS.sequential_p_value(reps, ["test"]).collect()}
    assert got["t"]["n_permutations"] == 60 and got["t"]["p_value"] == 0.0
    assert got["u"]["n_permutations"] == 10 and got["u"]["p_value"] == 1.0


def test_sequential_bootstrap_rules(spark):
    # constant statistics: every width is 0, so the ceiling is met at once
    reps = spark.createDataFrame([("a", r, 0.5) for r in range(1, 501)], "k string, rep int, statistic double")
    ceil = spark.createDataFrame([("a", 0.1)], "k string, ceiling double")
    row = RS.sequential_bootstrap(reps, ceil, ["k"]).first()
    assert row["n_used"] == 40 and row["reason"] == "ceiling"
    # widths never within the ceiling and noisy: runs to the cap or settles, never before 80
    rng = np.random.default_rng(1)
    noisy = spark.createDataFrame([("a", r, float(rng.normal())) for r in range(1, 501)],
                                  "k string, rep int, statistic double")
    tight = spark.createDataFrame([("a", 1e-6)], "k string, ceiling double")
    row = RS.sequential_bootstrap(noisy, tight, ["k"]).first()
    assert row["n_used"] >= 80 and row["reason"] in ("settled", "max_iter")


def test_adaptive_gap_neighbours_and_fallback(spark):
    log = spark.createDataFrame(
        [(i, 100, 0.9 + 0.05 * i, "auc_hanley_mcneil") for i in range(8)]
        + [(100 + i, 50000, 2.5, "auc_hanley_mcneil") for i in range(8)]
        + [(200, 100, 1.0, "proportion_wilson")],
        "seq long, n long, observed_gap double, statistic_type string")
    req = spark.createDataFrame([("auc_hanley_mcneil", 100, 1.3), ("auc_hanley_mcneil", 50000, 1.3),
                                 ("proportion_wilson", 100, 1.1)], "statistic_type string, n long, fallback double")
    got = {(r["statistic_type"], r["n"]): (r["gap"], r["source"]) for r in RS.adaptive_gap(log, req).collect()}
    six = sorted([0.9 + 0.05 * i for i in range(6)])
    assert got[("auc_hanley_mcneil", 100)][0] == pytest.approx(float(np.percentile(six, 90)))
    assert got[("auc_hanley_mcneil", 50000)] == (pytest.approx(2.5), "observed")
    assert got[("proportion_wilson", 100)] == (1.1, "fallback")


def test_tree_scoring_matches_python_traversal(spark):
    nodes = [
        # model 1: tree 0 splits on tenure then on a dummy; tree 1 is a single leaf
        (1, 0, 0, "tenure", 10.0, 1, 2, True, 5.0, 10.0, None),
        (1, 0, 1, None, None, None, None, None, None, 4.0, 0.5),
        (1, 0, 2, "Contract_Month-to-month", 0.5, 3, 4, False, 2.0, 6.0, None),
        (1, 0, 3, None, None, None, None, None, None, 3.0, -0.25),
        (1, 0, 4, None, None, None, None, None, None, 3.0, 0.75),
        (1, 1, 0, None, None, None, None, None, None, 10.0, 0.1),
    ]
    ndf = spark.createDataFrame(nodes, "model_id long, tree_id int, node_id int, feature string, threshold double, "
                                       "left_child int, right_child int, missing_left boolean, gain double, "
                                       "cover double, leaf_value double")
    model = TR.load_model(ndf, 1)
    acc = spark.createDataFrame([("a", 5, "One year"), ("b", 20, "Month-to-month"), ("c", None, None),
                                 ("d", 20, "Two year")], "customerID string, tenure int, Contract string")
    got = {r["customerID"]: r["churn_prob"] for r in TR.score_with_model(acc, model, []).collect()}
    def sig(m):
        return 1 / (1 + math.exp(-m))
    assert got["a"] == pytest.approx(sig(0.5 + 0.1))
    assert got["b"] == pytest.approx(sig(0.75 + 0.1))
    assert got["c"] == pytest.approx(sig(0.5 + 0.1))
    assert got["d"] == pytest.approx(sig(-0.25 + 0.1))
    roots = {r["feature"]: r["n_trees"] for r in TR.root_split_counts(ndf).collect()}
    assert roots == {"tenure": 1, "segment_*": 0}


def test_reports_small_rules(spark):
    rules = Rules((10.5,), (Signal("Contract", "Month-to-month"), Signal("TechSupport", "No")),
                  {0: ("Contract",), 1: ("MonthlyCharges", "TechSupport")})
    rows = [("a", 5, "Month-to-month", "No", 80.0, 1), ("b", 30, "Month-to-month", "No", 20.0, 0),
            ("c", 30, "Two year", None, 100.0, 1), ("d", 2, "One year", "Yes", 60.0, 0)]
    acc = spark.createDataFrame(rows, "customerID string, tenure int, Contract string, TechSupport string, "
                                      "MonthlyCharges double, label int")
    causes = {r["customerID"]: r["cause"] for r in R.core_causes(acc, rules).collect()}
    assert causes == {"a": "Early tenure", "b": "Contract", "c": "compound risk", "d": "Early tenure"}
    scored = R.enrich_scored(acc.withColumn("churn_prob", F.lit(0.5)), rules)
    detail = {r["customerID"]: (r["core_risks"], r["other_risks"]) for r in R.customer_risk_detail(scored, rules).collect()}
    assert detail["a"] == (["Contract"], ["TechSupport"])
    assert detail["b"] == (["TechSupport"], ["Contract"])
    assert detail["c"] == (["MonthlyCharges"], [])
