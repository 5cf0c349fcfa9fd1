"""Report jobs over the current accounts (no churn score needed).

Each job reads the exports from ``data_dir``, builds the current accounts and
runs one report with the report rule set. SQL constants beside each job state
the same result in DuckDB SQL over the raw tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import reports as R
from churnlens.operators.metrics import wald_se
from churnlens.plans.accounts import current_accounts, with_current
from churnlens.schema import REPORT_RULES

RULES = REPORT_RULES
#: What the segments, risk signals and churn rates of the rules are made from.
RULE_COLUMNS = ["customerID", "tenure", *[s.attribute for s in RULES.signals], "label"]

# segment and risk_count of the report rules, as SQL over the current rows
SEGMENT_SQL = "(CAST(tenure > 10.5 AS INT) + CAST(tenure > 22.5 AS INT) + CAST(tenure > 54.5 AS INT))"
RISK_COUNT_SQL = ("(coalesce(CAST(InternetService = 'Fiber optic' AS INT), 0)"
                  " + coalesce(CAST(OnlineSecurity = 'No' AS INT), 0)"
                  " + coalesce(CAST(Contract = 'Month-to-month' AS INT), 0))")
WITH_SEGMENTS_SQL = f"seg AS (SELECT *, {SEGMENT_SQL} AS segment, {RISK_COUNT_SQL} AS risk_count FROM current)"


def tenure_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and account count at each tenure month."""
    return R.tenure_curve(current_accounts(spark, data_dir, ["tenure", "label"]))


TENURE_CURVE_SQL = with_current(
    "SELECT tenure, count(*) AS n, avg(label) AS churn_rate FROM current GROUP BY tenure")


def factor_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and count under seven overlapping risk conditions."""
    return R.factor_rates(current_accounts(
        spark, data_dir, ["SeniorCitizen", "InternetService", "OnlineSecurity", "TechSupport", "Contract",
                          "PaperlessBilling", "PaymentMethod", "label"]))


FACTOR_RATES_SQL = with_current("""
, f AS (
  SELECT 'PaymentMethod = Electronic check' AS factor, 0 AS o, count(*) FILTER (WHERE PaymentMethod = 'Electronic check') AS n, avg(label) FILTER (WHERE PaymentMethod = 'Electronic check') AS r FROM current
  UNION ALL SELECT 'Contract = Month-to-month', 1, count(*) FILTER (WHERE Contract = 'Month-to-month'), avg(label) FILTER (WHERE Contract = 'Month-to-month') FROM current
  UNION ALL SELECT 'InternetService = Fiber optic', 2, count(*) FILTER (WHERE InternetService = 'Fiber optic'), avg(label) FILTER (WHERE InternetService = 'Fiber optic') FROM current
  UNION ALL SELECT 'SeniorCitizen = 1', 3, count(*) FILTER (WHERE SeniorCitizen = 1), avg(label) FILTER (WHERE SeniorCitizen = 1) FROM current
  UNION ALL SELECT 'PaperlessBilling = Yes', 4, count(*) FILTER (WHERE PaperlessBilling = 'Yes'), avg(label) FILTER (WHERE PaperlessBilling = 'Yes') FROM current
  UNION ALL SELECT 'OnlineSecurity = No', 5, count(*) FILTER (WHERE OnlineSecurity = 'No'), avg(label) FILTER (WHERE OnlineSecurity = 'No') FROM current
  UNION ALL SELECT 'TechSupport = No', 6, count(*) FILTER (WHERE TechSupport = 'No'), avg(label) FILTER (WHERE TechSupport = 'No') FROM current)
SELECT factor, n, r AS churn_rate, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, o) AS INT) AS rank FROM f
""")


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account count and churn rate per lifecycle segment, with names."""
    return R.segment_profile(current_accounts(spark, data_dir, ["tenure", "label"]), RULES)


SEGMENT_PROFILE_SQL = with_current(f""", {WITH_SEGMENTS_SQL}
SELECT segment, 'Segment ' || CAST(segment + 1 AS VARCHAR) AS segment_name, count(*) AS n, avg(label) AS churn_rate
FROM seg GROUP BY segment""")


def risk_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account count and churn rate per number of risk signals held."""
    return R.risk_count_distribution(current_accounts(spark, data_dir, RULE_COLUMNS), RULES)


RISK_COUNT_DISTRIBUTION_SQL = with_current(f""", {WITH_SEGMENTS_SQL}
SELECT risk_count, count(*) AS n, avg(label) AS churn_rate FROM seg GROUP BY risk_count""")


def top_group_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate of accounts holding all three signals over the overall rate."""
    return R.top_group_lift(current_accounts(spark, data_dir, RULE_COLUMNS), RULES, top=3)


TOP_GROUP_LIFT_SQL = with_current(f""", {WITH_SEGMENTS_SQL}
, g AS (SELECT avg(label) FILTER (WHERE risk_count = 3) AS top_rate, avg(label) AS overall_rate FROM seg)
SELECT 3 AS top_risk_count, top_rate, overall_rate,
       CASE WHEN top_rate IS NULL OR overall_rate IS NULL OR overall_rate = 0 THEN 0.0 ELSE top_rate / overall_rate END AS lift
FROM g""")


def segment_attribute_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and count per value of six attributes within each segment."""
    return R.segment_attribute_breakdown(current_accounts(spark, data_dir, ["tenure", *R.BREAKDOWN_ATTRIBUTES, "label"]), RULES)


SEGMENT_ATTRIBUTE_BREAKDOWN_SQL = with_current(f""", {WITH_SEGMENTS_SQL}
, l AS (
  SELECT segment, label, 'Contract' AS attribute, Contract AS value FROM seg
  UNION ALL SELECT segment, label, 'InternetService', InternetService FROM seg
  UNION ALL SELECT segment, label, 'PaymentMethod', PaymentMethod FROM seg
  UNION ALL SELECT segment, label, 'OnlineSecurity', OnlineSecurity FROM seg
  UNION ALL SELECT segment, label, 'TechSupport', TechSupport FROM seg
  UNION ALL SELECT segment, label, 'PaperlessBilling', PaperlessBilling FROM seg)
, g AS (SELECT segment, attribute, value, count(*) AS n, avg(label) AS churn_rate FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY segment, attribute ORDER BY churn_rate DESC, value) AS INT) AS rank FROM g""")


def holder_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate of holders vs non-holders of six attribute values."""
    return R.holder_contrast(current_accounts(spark, data_dir, [*[a for a, _ in R.CONTRAST_PAIRS], "label"]))


def _contrast_row(a: str, v: str) -> str:
    held = f"coalesce({a} = '{v}', false)"
    return (f"SELECT '{a}' AS attribute, '{v}' AS value, avg(label) FILTER (WHERE {held}) AS holder_rate, "
            f"avg(label) FILTER (WHERE NOT {held}) AS other_rate FROM current")


HOLDER_CONTRAST_SQL = with_current(
    ", p AS (" + " UNION ALL ".join(_contrast_row(a, v) for a, v in R.CONTRAST_PAIRS) + ")\n"
    "SELECT *, 100.0 * (holder_rate - other_rate) AS gap_points FROM p")


def false_negative_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue lost per missed churner."""
    return R.false_negative_cost(current_accounts(spark, data_dir, ["tenure", "MonthlyCharges", "label"]))


FALSE_NEGATIVE_COST_SQL = with_current("""
, g AS (SELECT avg(tenure) FILTER (WHERE label = 0) AS mean_tenure_stayed,
               avg(tenure) FILTER (WHERE label = 1) AS mean_tenure_churned,
               avg(MonthlyCharges) FILTER (WHERE label = 1) AS mean_charge_churned FROM current)
SELECT *, (mean_tenure_stayed - mean_tenure_churned) * mean_charge_churned AS cost FROM g""")


def core_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main churn cause of every account."""
    return R.core_causes(current_accounts(spark, data_dir, RULE_COLUMNS), RULES)


CAUSE_SQL = ("CASE WHEN segment = 0 AND risk_count <= 2 THEN 'Early tenure' "
             "WHEN InternetService = 'Fiber optic' THEN 'InternetService' "
             "WHEN OnlineSecurity = 'No' THEN 'OnlineSecurity' "
             "WHEN Contract = 'Month-to-month' THEN 'Contract' ELSE 'compound risk' END")

CORE_CAUSE_SQL = with_current(f""", {WITH_SEGMENTS_SQL}
SELECT customerID, segment, risk_count, {CAUSE_SQL} AS cause FROM seg""")


def high_charge_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts at or above the 70th percentile of monthly charges."""
    return R.high_charge_flag(current_accounts(spark, data_dir, ["customerID", "MonthlyCharges"]))


HIGH_CHARGE_FLAG_SQL = with_current("""
, t AS (SELECT quantile_cont(MonthlyCharges, 0.7) AS threshold FROM current WHERE MonthlyCharges IS NOT NULL)
SELECT customerID, threshold, CASE WHEN MonthlyCharges >= threshold THEN 'High' ELSE 'Low' END AS high_charge
FROM current, t""")


def rate_standard_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wald standard error of churn rates per segment and per signal count."""
    acc = R.with_segments(current_accounts(spark, data_dir, RULE_COLUMNS), RULES)
    parts = []
    for grouping in ("segment", "risk_count"):
        g = acc.groupBy(F.col(grouping).alias("group")).agg(F.count(F.lit(1)).alias("n"),
                                                           F.avg(F.col("label").cast("double")).alias("rate"))
        parts.append(g.select(F.lit(grouping).alias("grouping"), "group", "n", "rate"))
    out = parts[0].unionByName(parts[1])
    se = wald_se(F.col("rate"), F.col("n"))
    return out.select("grouping", "group", "n", "rate", se.alias("se"), (3.92 * se).alias("theory_width"))


RATE_STANDARD_ERROR_SQL = with_current(f""", {WITH_SEGMENTS_SQL}
, g AS (SELECT 'segment' AS grouping, segment AS "group", count(*) AS n, avg(label) AS rate FROM seg GROUP BY segment
        UNION ALL SELECT 'risk_count', risk_count, count(*), avg(label) FROM seg GROUP BY risk_count)
SELECT grouping, "group", n, rate, sqrt(rate * (1 - rate) / n) AS se, 3.92 * sqrt(rate * (1 - rate) / n) AS theory_width FROM g""")


def rate_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample variance of per-group churn rates, for segments and signal counts."""
    acc = R.with_segments(current_accounts(spark, data_dir, RULE_COLUMNS), RULES)
    parts = []
    for grouping in ("segment", "risk_count"):
        rates = acc.groupBy(grouping).agg(F.avg(F.col("label").cast("double")).alias("rate"))
        parts.append(rates.agg(F.lit(grouping).alias("grouping"), F.count(F.lit(1)).alias("n_groups"),
                               F.var_samp("rate").alias("variance")))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("variance", F.when(F.col("n_groups") >= 2, F.col("variance")))


RATE_VARIANCE_SQL = with_current(f""", {WITH_SEGMENTS_SQL}
, a AS (SELECT segment, avg(label) AS rate FROM seg GROUP BY segment)
, b AS (SELECT risk_count, avg(label) AS rate FROM seg GROUP BY risk_count)
SELECT 'segment' AS grouping, count(*) AS n_groups, CASE WHEN count(*) >= 2 THEN var_samp(rate) END AS variance FROM a
UNION ALL SELECT 'risk_count', count(*), CASE WHEN count(*) >= 2 THEN var_samp(rate) END FROM b""")


def top_signals_by_risk_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-held risk signals among accounts with each signal count."""
    acc = R.with_segments(current_accounts(spark, data_dir, RULE_COLUMNS), RULES)
    return R.top_signals_by_risk_count(acc, RULES)


TOP_SIGNALS_BY_RISK_COUNT_SQL = with_current(f""", {WITH_SEGMENTS_SQL}
, s AS (SELECT risk_count, 'InternetService' AS attribute, 0 AS o, avg(coalesce(CAST(InternetService = 'Fiber optic' AS INT), 0)) AS share FROM seg GROUP BY risk_count
        UNION ALL SELECT risk_count, 'OnlineSecurity', 1, avg(coalesce(CAST(OnlineSecurity = 'No' AS INT), 0)) FROM seg GROUP BY risk_count
        UNION ALL SELECT risk_count, 'Contract', 2, avg(coalesce(CAST(Contract = 'Month-to-month' AS INT), 0)) FROM seg GROUP BY risk_count)
, r AS (SELECT risk_count, CAST(row_number() OVER (PARTITION BY risk_count ORDER BY share DESC, o) AS INT) AS rank, attribute, share FROM s WHERE share > 0)
SELECT * FROM r WHERE rank <= 3""")


def risk_attribute_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holders and churn rate of each signal in each segment, with totals."""
    acc = R.with_segments(current_accounts(spark, data_dir, RULE_COLUMNS), RULES)
    return R.risk_attribute_by_segment(acc, RULES)


def _signal_cells_sql() -> str:
    sigs = [("InternetService", "Fiber optic"), ("OnlineSecurity", "No"), ("Contract", "Month-to-month")]
    cells = " UNION ALL ".join(
        f"SELECT '{a}' AS attribute, s.segment, count(seg.customerID) AS n, avg(seg.label) AS churn_rate "
        f"FROM (SELECT unnest(range(4)) AS segment) s LEFT JOIN seg ON seg.segment = s.segment AND seg.{a} = '{v}' "
        f"GROUP BY s.segment" for a, v in sigs)
    totals = " UNION ALL ".join(
        f"SELECT '{a}', NULL, count(*) FILTER (WHERE {a} = '{v}'), "
        f"coalesce(avg(label) FILTER (WHERE {a} = '{v}'), 0.0) FROM seg" for a, v in sigs)
    return f"{cells} UNION ALL {totals}"


RISK_ATTRIBUTE_BY_SEGMENT_SQL = with_current(f""", {WITH_SEGMENTS_SQL}
SELECT attribute, CAST(segment AS INT) AS segment, n, churn_rate FROM ({_signal_cells_sql()})""")


def customer_risk_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's held signals split into core risks of its segment and other risks."""
    acc = current_accounts(spark, data_dir, [*RULE_COLUMNS, "MonthlyCharges"])
    flags = R.high_charge_flag(acc).select("customerID", "high_charge")
    return R.customer_risk_detail(R.with_segments(acc, RULES).join(flags, "customerID"), RULES)


# segment drivers of the report rules, as a DuckDB list per segment
_DRIVERS_SQL = "CASE segment " + " ".join(
    f"WHEN {s} THEN [{', '.join(repr(a) for a in d)}]" for s, d in RULES.drivers.items()) + " ELSE [] END"

CUSTOMER_RISK_DETAIL_SQL = with_current(f""", {WITH_SEGMENTS_SQL}
, t AS (SELECT quantile_cont(MonthlyCharges, 0.7) AS thr FROM current WHERE MonthlyCharges IS NOT NULL)
, h AS (SELECT customerID, segment, {_DRIVERS_SQL} AS drivers,
               list_filter(['InternetService', 'OnlineSecurity', 'Contract'],
                           lambda x, i: [coalesce(InternetService = 'Fiber optic', false), coalesce(OnlineSecurity = 'No', false),
                                      coalesce(Contract = 'Month-to-month', false)][i]) AS held,
               coalesce(MonthlyCharges >= thr, false) AS high FROM seg, t)
SELECT customerID, segment,
       list_concat(list_filter(held, lambda x: list_contains(drivers, x)),
                   CASE WHEN list_contains(drivers, 'MonthlyCharges') AND high THEN ['MonthlyCharges'] ELSE [] END) AS core_risks,
       list_filter(held, lambda x: NOT list_contains(drivers, x)) AS other_risks
FROM h""")
