"""Feature encoding, ordinal codes, risk values and scopes with fixed values on small made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from churnlens.operators import features as FE
from churnlens.operators import reports
from churnlens.schema import BINARY_COLUMNS, ONE_HOT_COLUMNS, Rules


@pytest.fixture(scope="module")
def accounts(spark):
    """Training rows a to d, and e with a value that training has not seen."""
    rows = [("a", 2, 0, 10.0, "Yes", "One year", 1), ("b", 4, 1, 20.0, "No", "Two year", 0), ("c", 30, 0, 30.0, None, "One year", 0),
            ("d", 60, 0, None, "Yes", None, 1), ("e", 99, 1, 50.0, "Yes", "Weekly", 0)]
    df = spark.createDataFrame(rows, "customerID string, tenure int, SeniorCitizen int, MonthlyCharges double, Partner string, "
                                     "Contract string, label int")
    rest = [c for c in (*BINARY_COLUMNS, *ONE_HOT_COLUMNS) if c not in df.columns]
    return df.withColumn("TotalCharges", F.col("tenure") * 2.0).withColumns({c: F.lit("No") for c in rest})


def test_encoding_is_fitted_on_training_rows_only(spark, accounts, tmp_path):
    fitted = FE.fit_encoding(accounts.filter("customerID < 'e'"), [10.5, 40])
    fitted.save(spark, str(tmp_path / "encoding"))
    encoding = FE.FeatureEncoding.load(spark, str(tmp_path / "encoding"))
    assert encoding == fitted and encoding.vocabulary["Contract"] == ["One year", "Two year"]
    assert encoding.full_features[-3:] == ["segment_0", "segment_1", "segment_2"]
    assert set(encoding.full_features) - set(encoding.base_features) == set(encoding.segment_features)
    got = {}
    for r in encoding.transform_long(accounts).collect():
        got.setdefault(r.customerID, {})[r.feature] = r.value
        assert r.in_base == (not r.feature.startswith("segment_"))
    names = ["tenure", "MonthlyCharges", "Partner", "Contract_One year", "Contract_Two year", "segment_0", "segment_1", "segment_2"]
    assert {k: [v[n] for n in names] for k, v in got.items()} == {
        "a": [2, 10, 1, 1, 0, 1, 0, 0], "b": [4, 20, 0, 0, 1, 1, 0, 0], "c": [30, 30, 0, 1, 0, 0, 1, 0],
        "d": [60, None, 1, 0, 0, 0, 0, 1], "e": [99, 50, 1, 0, 0, 0, 0, 1]}


def test_numbers_are_standardised_with_training_statistics(accounts):
    scale = FE.scaler(accounts.filter("customerID < 'd'"))
    assert scale["MonthlyCharges"] == (20.0, pytest.approx((200 / 3) ** 0.5))
    got = {r.customerID: r for r in FE.standardize(accounts, scale).collect()}
    assert got["e"].MonthlyCharges_z == pytest.approx(30 / (200 / 3) ** 0.5) and got["d"].MonthlyCharges_z is None
    assert got["a"].tenure_z == pytest.approx(-10 / (488 / 3) ** 0.5)


def test_ordinal_codes_are_positions_among_sorted_values(accounts):
    rows = FE.ordinal_encode(accounts.withColumn("segment", (F.col("tenure") > 10).cast("int")), "segment", ["Contract", "Partner"])
    assert {(r.customerID, r.attribute): r.code for r in rows.collect()} == {
        ("a", "Contract"): 0, ("b", "Contract"): 1, ("c", "Contract"): 0, ("d", "Contract"): None, ("e", "Contract"): 1,
        ("a", "Partner"): 1, ("b", "Partner"): 0, ("c", "Partner"): None, ("d", "Partner"): 0, ("e", "Partner"): 0}


def test_risk_values_keep_the_order_of_drivers(accounts):
    # Segment 1 names Contract last, so its value counts, in the place that segment 0 gave the attribute.
    rules = Rules((10.5,), (), {0: ("MonthlyCharges", "Contract"), 1: ("Partner", "Contract")})
    got = [(s.attribute, s.value) for s in FE.extract_risk_values(accounts, rules)]
    assert got == [("Contract", "One year"), ("Partner", "Yes")]


def test_scope_narrows_a_report(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 1), ("d", None)], "customerID string, segment int")
    assert reports.in_scope(df).count() == 4
    assert [r.customerID for r in reports.in_scope(df, [1]).orderBy("customerID").collect()] == ["b", "c"]
    assert reports.in_scope(df, [0, 1], "c").count() == 1 and reports.in_scope(df, [0], "c").count() == 0


def test_split_takes_the_smallest_hashes_where_the_rows_are(spark):
    keys = [f"k{i}" for i in range(400)]
    df = spark.createDataFrame([(k, int(i % 5 == 0)) for i, k in enumerate(keys)], "customerID string, label int")
    split = FE.stratified_split(df)
    assert "Exchange" not in split._jdf.queryExecution().executedPlan().toString()
    first = sorted(keys, key=lambda k: (hashlib.md5(f"42:split:{k}".encode()).hexdigest()[:8], k))
    for label, n in ((0, 96), (1, 24)):
        own = [k for k in first if (keys.index(k) % 5 == 0) == label]
        assert {r.customerID for r in split.filter(f"label = {label} and part = 'test'").collect()} == set(own[:n])


def test_split_is_exact_with_repeated_and_missing_keys(spark):
    df = spark.createDataFrame([(k, i % 2) for i, k in enumerate([None] * 10 + ["a"] * 50 + ["b"] * 40)], "customerID string, label int")
    assert {tuple(r) for r in FE.stratified_split(df).groupBy("label", "part").count().collect()} == {
        (0, "test", 15), (0, "train", 35), (1, "test", 15), (1, "train", 35)}
    single = spark.createDataFrame([(None, 0), ("a", 0), ("b", 0), ("c", 0)], "customerID string, label int")
    assert FE.stratified_split(single, test_frac=0.25).filter("part = 'test'").first().customerID is None
    assert FE.stratified_split(single.limit(0)).count() == 0
