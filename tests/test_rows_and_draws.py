"""Cleaning, CSV headers, mean losses, bootstrap draws and the grid search on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.functions.columns import canonical_text, parse_charges, trimmed_text
from churnlens.operators import reports, resample
from churnlens.plans import discovery as discovery_jobs, models, validation
from churnlens.plans.accounts import stored_columns
from churnlens.plans.reports import tenure_curve
from churnlens.schema import CUSTOMER_COLUMNS, SNAPSHOT_SCHEMA
from churnlens.sources import snapshots
from churnlens.sources.snapshots import read_customer_csv


def test_all_white_space_is_trimmed(spark):
    df = spark.createDataFrame([("\tYes\n", "\t20.5\r\n"), ("  no ", " 3 ")], "a string, b string")
    rows = df.select(canonical_text("a", ["Yes", "No"]).alias("a"), parse_charges("b").alias("b")).collect()
    assert [tuple(r) for r in rows] == [("Yes", 20.5), ("No", 3.0)]


def test_each_csv_file_has_its_own_header(spark, tmp_path):
    names = list(CUSTOMER_COLUMNS)
    values = {n: "1" for n in names} | {"SeniorCitizen": "0", "tenure": "7"}
    for i, order in enumerate((names, names[::-1])):
        (tmp_path / f"my export+{i}%20.csv").write_text(",".join(order) + "\n" + ",".join(values[n] for n in order) + "\n")
    rows = read_customer_csv(spark, str(tmp_path)).select("SeniorCitizen", "tenure").collect()
    assert [tuple(r) for r in rows] == [(0, 7), (0, 7)]


def test_mean_loss_counts_accounts_without_a_charge(spark):
    scored = spark.createDataFrame([(0, 6.0), (0, None), (1, 3.0)], "segment int, expected_loss double")
    got = {r["segment"]: r["mean_loss"] for r in reports.loss_kpis(scored).collect()}
    assert got == {0: 3.0, 1: 3.0, None: 3.0}


def test_out_of_bag_auc_without_signal_is_a_half(spark):
    rng = np.random.default_rng(0)
    rows = [(k, g, int(p), 4 - int(p)) for k in range(20) for g, p in enumerate(rng.binomial(4, 0.5, 100))]
    cells = spark.createDataFrame(rows, "k int, group int, pos long, neg long")
    draws = resample.group_auc_bootstrap(cells, ["k"], n_reps=50)
    assert draws.agg(F.avg("statistic")).first()[0] == pytest.approx(0.5, abs=0.03)


def test_reports_read_only_the_columns_they_use(spark, small_dir):
    plan = tenure_curve(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "tenure" in plan and "Churn" in plan
    assert "MonthlyCharges" not in plan and "Contract" not in plan


def test_sequential_bootstraps_dont_go_back_to_the_accounts(spark, small_dir):
    rows = [(f"c{i}", i % 4, i % 3, int(i % 7 < i % 4)) for i in range(400)]
    accounts = spark.createDataFrame(rows, "customerID string, segment int, risk_count int, label int")
    for job in (validation.segment_auc_sequential, validation.top_group_sequential):
        found = job(spark, small_dir, accounts, validation.GapSettings(given=1.2, log=False))
        assert "customerID" not in found._jdf.queryExecution().analyzed().toString() and found.count() == 1


def test_code_that_cleans_a_row_can_be_compiled(spark, tmp_path):
    path = str(tmp_path / "snapshots")
    spark.createDataFrame([], SNAPSHOT_SCHEMA).write.parquet(path)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    cleaned = snapshots.normalize_values(snapshots.read_snapshots(session, path)).groupBy("customerID").agg(F.max(snapshots.newest_key()))
    code = cleaned._jdf.queryExecution().debug().codegenToSeq()
    # The JVM runs methods of more than 8,000 bytes without compiling them.
    assert max(code.apply(i)._3().maxMethodCodeSize() for i in range(code.size())) <= 8000


def test_text_that_is_not_spelled_right_is_cleaned(spark):
    df = spark.createDataFrame([("Yes",), (" yes ",), ("\tNO internet service",), (None,), (" other text ",)], "v string")
    domain = ["Yes", "No", "No internet service"]
    assert [r[0] for r in df.select(canonical_text("v", domain)).collect()] == ["Yes", "Yes", "No", None, "other text"]
    assert [r[0] for r in df.select(trimmed_text("v")).collect()] == ["Yes", "yes", "NO internet service", None, "other text"]


def _exported_accounts(spark, path):
    rows = [(f"c{i}", i, 20.0, "100", "Yes" if i % 2 else "No") for i in range(20)]
    given = spark.createDataFrame(rows, "customerID string, tenure int, MonthlyCharges double, TotalCharges string, Churn string")
    given.selectExpr("*", "date'2025-01-31' AS as_of", "timestamp'2025-02-02 00:00:00' AS loaded_at").write.parquet(
        f"{path}/account_snapshots.parquet")
    return str(path)


def test_training_accounts_have_only_the_named_columns(spark, tmp_path):
    columns = ["customerID", "tenure", "label"]
    accounts = discovery_jobs.training_accounts(spark, _exported_accounts(spark, tmp_path), columns)
    assert accounts.columns == columns and accounts.count() == 14


def test_scaled_numbers_need_no_other_columns(spark, tmp_path):
    scaled = models.standardize_numerics(spark, _exported_accounts(spark, tmp_path))
    assert scaled.count() == 20
    assert set(spark.read.parquet(*scaled.inputFiles()).columns) == {"customerID", "tenure", "MonthlyCharges", "TotalCharges", "label"}


def test_all_columns_decide_between_rows_with_equal_dates(spark, tmp_path):
    rows = [("a", "Male", 5), ("a", "Female", 9)]
    spark.createDataFrame(rows, "customerID string, gender string, tenure int").selectExpr(
        "*", "date'2025-01-31' AS as_of", "timestamp'2025-02-02 00:00:00' AS loaded_at").write.parquet(
        str(tmp_path / "account_snapshots.parquet"))
    accounts = stored_columns(spark, str(tmp_path), ["customerID", "tenure"])
    assert [tuple(r) for r in accounts.collect()] == [("a", 5)]


def test_tasks_that_read_exports_get_small_splits(spark, tmp_path):
    spark.createDataFrame([], SNAPSHOT_SCHEMA).write.parquet(str(tmp_path / "exports"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for given, expected in (("128m", str(16 << 20)), ("134217728b", str(16 << 20)), ("1m", "1m"), ("4096", "4096")):
            spark.conf.set("spark.sql.files.maxPartitionBytes", given)
            snapshots.read_snapshots(spark, str(tmp_path / "exports"))
            assert spark.conf.get("spark.sql.files.maxPartitionBytes") == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
