"""Forecasts, drift and lifetime value on small made-up exports."""

import datetime as dt

import numpy as np
import pytest

from churnlens.plans import lifetime, monitoring
from churnlens.schema import DOMAINS, SNAPSHOT_SCHEMA

MONTHS = [dt.date(2025, m, 28) for m in (10, 11, 12)] + [dt.date(2026, 1, 31), dt.date(2026, 2, 28)]


def export(who, month, churn, load=0, **values):
    row = dict.fromkeys(SNAPSHOT_SCHEMA.fieldNames()) | {
        "customerID": who, "tenure": 5, "Contract": "Two year", "MonthlyCharges": 50.0, "Churn": churn, "as_of": MONTHS[month],
        "loaded_at": dt.datetime(2026, 3, 1) + dt.timedelta(days=load)} | values
    return tuple(row[f] for f in SNAPSHOT_SCHEMA.fieldNames())


def exports(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def made_up_exports(months, n=400):
    # Accounts with a monthly contract leave more often.
    rng, rows = np.random.default_rng(6), []
    for month in range(months):
        for i in range(n):
            contract = DOMAINS["Contract"][int(rng.integers(0, 3))]
            left = rng.random() < (0.6 if contract == "Month-to-month" else 0.1)
            if month + 1 < len(MONTHS):
                rows += [export(f"{month}-{i}", month, "No", Contract=contract), export(f"{month}-{i}", month + 1, "Yes" if left else "No", Contract=contract)]
    return rows


def test_drift_of_texts_and_numbers(spark):
    rows = [(MONTHS[0], "a", 1.0), (MONTHS[0], "b", 2.0), (MONTHS[1], "a", None), (MONTHS[1], "c", None), (MONTHS[2], None, 2.0), (MONTHS[2], "d", 9.0)]
    got = monitoring.monthly_drift(spark.createDataFrame(rows, "as_of date, text string, number double"), ["text"], ["number"])
    assert {(r.as_of, r.attribute): tuple(r)[2:] for r in got.collect()} == {
        (MONTHS[1], "text"): (2, 0.0, 0.5, ["c"]), (MONTHS[1], "number"): (2, 1.0, None, []),
        (MONTHS[2], "text"): (2, 0.5, 1.0, ["d"]), (MONTHS[2], "number"): (2, 0.0, 0.5, [])}


def test_lifetime_follows_the_survival_of_the_contract(spark):
    # Of four monthly accounts one leaves at 2 months, and another after 4, when only it and one more are left.
    rows = [("a", "m", 2, 1), ("b", "m", 2, 0), ("c", "m", 4, 1), ("d", "m", 4, 0), ("e", None, 1, 0), ("f", "y", 6, 0), ("g", "z", 3, 1)]
    accounts = spark.createDataFrame([(*r, 10.0) for r in rows], "customerID string, Contract string, tenure int, label int, MonthlyCharges double")
    got = {r.customerID: (r.remaining_months, r.lifetime_value) for r in lifetime.lifetime_value(accounts).collect()}
    assert set(got) == set("bdef")
    assert got["b"] == pytest.approx((2 + 0.5 * 2, 30.0)) and got["d"] == pytest.approx((2.0, 20.0))
    assert got["e"] == (5.0, 50.0) and got["f"] == (0.0, 0.0)
