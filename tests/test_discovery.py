"""Discovery, attribution and streaming operators on small rows built here."""

import itertools
import math
import os
import tempfile
from datetime import date, datetime

import numpy as np

from churnlens.operators import  trees as TR
from churnlens.schema import SNAPSHOT_SCHEMA


def _curve(spark, rates):
    rows = [(t, float(r), 100) for t, r in enumerate(rates)]
    return spark.createDataFrame(rows, "tenure int, rate double, n long")


def _tiny_model():
    # A made-up two-tree model over features a and b.
    N = TR.Node
    t0 = {0: N(0, "a", 0.5, 1, 2, True, 1.0, 10.0, None),
          1: N(1, "b", 0.5, 3, 4, False, 0.5, 6.0, None),
          2: N(2, None, None, None, None, None, None, 4.0, 0.8),
          3: N(3, None, None, None, None, None, None, 2.0, -0.4),
          4: N(4, None, None, None, None, None, None, 4.0, 0.3)}
    t1 = {0: N(0, "b", 0.5, 1, 2, False, 0.7, 10.0, None),
          1: N(1, None, None, None, None, None, None, 7.0, -0.2),
          2: N(2, None, None, None, None, None, None, 3.0, 0.5)}
    return TR.TreeModel(9, {0: t0, 1: t1})


def _cond_value(tree, x, known, fidx, j=0):
    n = tree[j]
    if n.is_leaf:
        return n.leaf_value
    if fidx[n.feature] in known:
        v = x[fidx[n.feature]]
        go = (v < n.threshold) if not np.isnan(v) else n.missing_left
        return _cond_value(tree, x, known, fidx, n.left if go else n.right)
    cl, cr = tree[n.left].cover, tree[n.right].cover
    return (cl * _cond_value(tree, x, known, fidx, n.left) + cr * _cond_value(tree, x, known, fidx, n.right)) / (cl + cr)


def _export_row(cid, tenure, as_of, loaded_at, charge="29.85", contract="Month-to-month"):
    values = {f.name: None for f in SNAPSHOT_SCHEMA.fields}
    values.update(customerID=cid, gender="Female", SeniorCitizen=0, Partner="Yes", Dependents="No", tenure=tenure,
                  PhoneService="No", InternetService="DSL", Contract=contract, MonthlyCharges=29.85,
                  TotalCharges=charge, Churn="No", as_of=as_of, loaded_at=loaded_at)
    return tuple(values[f.name] for f in SNAPSHOT_SCHEMA.fields)


def test_permutation_batches_do_not_change_the_answer(spark):
    from churnlens.plans.discovery import sequential_permutation_test
    # Made-up driver cells for two segments: one with a strong driver, one with none.
    rows = []
    for seg, strong in ((0, True), (1, False)):
        for x0 in range(4):
            pos = (10 + 25 * x0) if strong else 30
            rows.append((seg, float(x0), None, None, float(pos), float(120 - pos)))
    cells = spark.createDataFrame(rows, "segment int, x0 double, x1 double, x2 double, pos double, neg double")
    observed = spark.createDataFrame([(0, 0.70), (1, 0.52)], "segment int, observed double")
    one = sequential_permutation_test(spark, cells, observed, batches=(60,)).orderBy("segment").collect()
    many = sequential_permutation_test(spark, cells, observed, batches=(20, 40, 60)).orderBy("segment").collect()
    assert [(r["n_permutations"], r["n_exceed"], r["p_value"]) for r in one] == \
        [(r["n_permutations"], r["n_exceed"], r["p_value"]) for r in many]
    assert one[0]["p_value"] < 0.05


def test_customer_csv_is_read_by_header_name(spark):
    import pytest
    from churnlens.sources.snapshots import MissingColumnsError, read_customer_csv
    from churnlens.schema import CUSTOMER_COLUMNS
    folder = tempfile.mkdtemp(prefix="csv-test-")
    # Made-up customer file: byte-order mark, reordered columns, a header with a trailing space,
    # an extra Notes column, a blank TotalCharges and a non-numeric tenure.
    cols = list(reversed(CUSTOMER_COLUMNS)) + ["Notes"]
    values = {c: "No" for c in CUSTOMER_COLUMNS}
    values.update(customerID="1234-ABCDE", gender="Male", SeniorCitizen="0", tenure="7", MonthlyCharges="70.5",
                  TotalCharges=" ", Contract="Month-to-month", InternetService="DSL", PaymentMethod="Mailed check")
    header = ",".join(("\ufeff" if i == 0 else "") + (c + " " if c == "gender" else c) for i, c in enumerate(cols))
    line1 = ",".join(values.get(c, "note") for c in cols)
    line2 = line1.replace("1234-ABCDE", "9999-ZZZZZ").replace(",7,", ",x,")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write(header + "\r\n" + line1 + "\r\n" + line2 + "\r\n")
    rows = {r["customerID"]: r for r in read_customer_csv(spark, folder).collect()}
    assert rows["1234-ABCDE"]["tenure"] == 7 and rows["1234-ABCDE"]["MonthlyCharges"] == 70.5
    assert rows["1234-ABCDE"]["gender"] == "Male" and rows["9999-ZZZZZ"]["tenure"] is None
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("customerID,tenure\n1-A,3\n")
    with pytest.raises(MissingColumnsError) as err:
        read_customer_csv(spark, folder)
    assert "Churn" in err.value.missing and "tenure" not in err.value.missing
