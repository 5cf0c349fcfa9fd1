"""Published rules, the logs behind them, model versions and monthly quality, on small made-up tables."""

import datetime as dt
import json
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from churnlens.plans import monitoring, validation
from churnlens.schema import CUSTOMER_COLUMNS, SNAPSHOT_SCHEMA
from churnlens.sources.snapshots import latest_loads
from churnlens.sources.uploads import parse_uploaded_rows

DAY = dt.datetime(2026, 1, 1)


def document(boundaries, signals, drivers):
    return json.dumps({"analysis_a": {"boundaries": boundaries},
                       "analysis_b": [{"segment": s, "top_attributes": d} for s, d in drivers.items()],
                       "subtrack_q": {"risk_attribute_values": signals}})


def account(customer, tenure=5, month=1, loaded=0, **values):
    row = dict.fromkeys(SNAPSHOT_SCHEMA.fieldNames()) | {
        "customerID": customer, "tenure": tenure, "as_of": dt.date(2026, month, 28), "loaded_at": DAY + dt.timedelta(days=loaded)}
    return tuple((row | values).values())


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture
def folder(spark, tmp_path):
    """Three accounts, and documents of which the second is used: the third is cut off, the fourth has no signals."""
    write(spark, str(tmp_path), "account_snapshots", [
        account("a", 3, Contract="month-to-month ", TechSupport="No", SeniorCitizen=1, MonthlyCharges=90.0, Churn="Yes"),
        account("b", 12, Contract="Two year", TechSupport="No internet service", SeniorCitizen=0, MonthlyCharges=20.0, Churn="No"),
        account("c", 40, Contract=None, TechSupport="Yes", SeniorCitizen=None, MonthlyCharges=None, Churn="No")], SNAPSHOT_SCHEMA)
    good = document([20, 10.0], {"TechSupport": "No", "SeniorCitizen": 1, "Colour": "red", "Contract": "Month-to-month"},
                    {0: ["MonthlyCharges", "Contract"], 1: ["TechSupport"]})
    write(spark, str(tmp_path), "rule_docs", [
        (7, DAY, document([], {}, {})), (8, DAY + dt.timedelta(1), good), (9, DAY + dt.timedelta(2), good[:80]),
        (10, DAY + dt.timedelta(3), json.dumps({"analysis_a": {"boundaries": [1]}, "analysis_b": []}))],
        "rule_id long, published_at timestamp, doc string")
    return str(tmp_path)


def test_later_runs_read_logged_gaps(spark, small_dir, tmp_path):
    gaps = validation.GapSettings(log_dir=str(tmp_path / "gaps"))
    before = validation.calibration_log(spark, small_dir, gaps).count()
    for run in (1, 2):
        row = validation.segment_auc_sequential_ci(spark, small_dir, gaps).first()
        log = validation.calibration_log(spark, small_dir, gaps)
        assert log.count() == before + run and row["source"] == "observed"
    last = log.orderBy(F.desc("seq")).first()
    assert (last["n"], last["ci_width"], last["statistic_type"]) == (row["n"], row["ci_width"], "auc_hanley_mcneil")
    assert last["observed_gap"] == pytest.approx(row["ci_width"] / row["theory_width"])
    quiet = validation.GapSettings(given=2.0, log=False, log_dir=gaps.log_dir)
    row = validation.top_group_sequential_ci(spark, small_dir, quiet).first()
    assert (row["gap"], row["source"]) == (2.0, "given") and row["ceiling"] == pytest.approx(2 * row["theory_width"])
    assert validation.calibration_log(spark, small_dir, gaps).count() == before + 2


def test_only_the_last_load_of_a_month_counts(spark):
    rows = [account("a", 5, 1, 0), account("a", 6, 1, 3), account("a", 7, 1, 3), account("a", 7, 1, 3),  # corrected; a tie; a repeat
            account("a", 8, 2, 1), account("b", 9, 1, 200), account("b", -1, 1, 300)]
    got = latest_loads(spark.createDataFrame(rows, SNAPSHOT_SCHEMA)).select("customerID", "tenure").collect()
    assert sorted(map(tuple, got)) == [("a", 6), ("a", 7), ("a", 8), ("b", 9)]


def test_last_loads_are_found_with_one_shuffle(spark):
    rows = latest_loads(spark.createDataFrame([account("a", 5, 1, 0)], SNAPSHOT_SCHEMA))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("WindowGroupLimit") == 2


def test_monthly_quality_by_pairs(spark):
    rng = np.random.default_rng(3)
    rows = [(dt.date(2026, 1 + i % 3, 1), float(rng.integers(0, 9)) / 8, rng.choice(["Yes", "No", "?"]).item()) for i in range(200)]
    rows += [(dt.date(2026, 5, 1), 0.9, "Yes"), (dt.date(2026, 6, 1), 0.2, None)]
    got = {r.as_of: tuple(r)[1:] for r in monitoring.monthly_quality(
        spark.createDataFrame(rows, "as_of date, churn_prob double, Churn string")).collect()}
    for month in {r[0] for r in rows}:
        known = [(p, c == "Yes") for m, p, c in rows if m == month and c in ("Yes", "No")]
        pairs = [(a, b) for a, x in known for b, y in known if x and not y]
        auc = sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs) if pairs else None
        tp, fn, fp = (sum((p >= 0.5) == h and y == t for p, y in known) for h, t in ((True, True), (False, True), (True, False)))
        want = (sum(m == month for m, _, _ in rows), len(known), np.mean([y for _, y in known]) if known else None,
                np.mean([p for p, _ in known]) if known else None, auc, 5 * tp / (5 * tp + 4 * fn + fp) if tp + fn + fp else 0.0)
        assert got[month] == pytest.approx(want)


def upload(rows, columns=tuple(CUSTOMER_COLUMNS)):
    return "\n".join([",".join(columns), *(",".join(str(r.get(c, "")) for c in columns) for r in rows)])


def test_uploaded_numbers_beyond_their_type_are_null(spark):
    text = upload([{"customerID": "a", "tenure": "99999999999", "SeniorCitizen": 1, "MonthlyCharges": "1e3"},
                   {"customerID": '"b,c"', "tenure": "-2", "SeniorCitizen": "x", "MonthlyCharges": "12.5"}])
    rows = parse_uploaded_rows(spark.createDataFrame([(1, "f", text)], "upload_id long, file_name string, content string"))
    assert [(r.customerID, r.tenure, r.SeniorCitizen, r.MonthlyCharges) for r in rows.orderBy("line_no").collect()] == [
        ("a", None, 1, None), ("b,c", -2, None, 12.5)]


def test_an_uploaded_file_is_split_once_and_not_for_each_of_its_lines(spark):
    uploads = spark.createDataFrame([(1, "f", upload([{"customerID": "a"}]))], "upload_id long, file_name string, content string")
    plan = parse_uploaded_rows(uploads)._jdf.queryExecution().optimizedPlan().toString()
    above, _, below = plan.partition("Generate posexplode")
    assert "content" in below and "content" not in above
