"""Revenue-at-risk and churn reports over current or scored accounts.

Each report is one pass of conditional aggregates over the account rows
(partial aggregation before the shuffle), followed by work on the handful of
result rows. Inputs:

* accounts: current account rows (``label`` and the raw attributes);
* scored: accounts with ``segment``, ``risk_count``, ``churn_prob``,
  ``expected_loss`` and ``high_charge`` added by ``enrich_scored``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import risk_count, segment_name, segment_of, signal_flags
from churnlens.operators.ordering import top_share
from churnlens.schema import Rules, Signal

# Overlapping risk conditions of the overview page, in display order.
FACTORS: list[tuple[str, str]] = [
    ("PaymentMethod = Electronic check", "PaymentMethod = 'Electronic check'"),
    ("Contract = Month-to-month", "Contract = 'Month-to-month'"),
    ("InternetService = Fiber optic", "InternetService = 'Fiber optic'"),
    ("SeniorCitizen = 1", "SeniorCitizen = 1"),
    ("PaperlessBilling = Yes", "PaperlessBilling = 'Yes'"),
    ("OnlineSecurity = No", "OnlineSecurity = 'No'"),
    ("TechSupport = No", "TechSupport = 'No'"),
]

# Attribute-value pairs compared between holders and non-holders.
CONTRAST_PAIRS: list[tuple[str, str]] = [
    ("Contract", "Month-to-month"), ("OnlineSecurity", "No"), ("TechSupport", "No"),
    ("PaymentMethod", "Electronic check"), ("InternetService", "Fiber optic"),
    ("PaperlessBilling", "Yes"),
]

# Attributes broken down within each segment.
BREAKDOWN_ATTRIBUTES = ["Contract", "InternetService", "PaymentMethod",
                        "OnlineSecurity", "TechSupport", "PaperlessBilling"]

# Probability bands, left-closed: [0, .2), [.2, .4), [.4, .6), [.6, .8), [.8, 1.01).
BAND_EDGES = [0.0, 0.2, 0.4, 0.6, 0.8, 1.01]

# Signal-count buckets, largest first; risk_count 0 belongs to none.
SIGNAL_BUCKETS: list[tuple[str, int, int | None]] = [
    ("6+", 6, None), ("5", 5, 5), ("4", 4, 4), ("3", 3, 3), ("1-2", 1, 2)]


def _rate(col: str = "label") -> Column:
    return F.avg(F.col(col).cast("double"))


def _flag_names(signals: Sequence[Signal]) -> list[str]:
    return [f"_sig{i}" for i in range(len(signals))]


def with_segments(accounts: DataFrame, rules: Rules) -> DataFrame:
    """Add ``segment`` and ``risk_count`` from the rules."""
    return accounts.withColumns({
        "segment": segment_of("tenure", rules.boundaries),
        "risk_count": risk_count(rules.signals),
    })


def charge_percentile(accounts: DataFrame, q: float = 0.7, col: str = "MonthlyCharges") -> Column:
    """Linearly interpolated percentile of a charge over all rows (nulls ignored),
    as a scalar subquery column, so it stays in the same plan as its use.

    Values are counted first (a partial aggregation), so the exact percentile
    runs over distinct values with their frequencies only.
    """
    hist = accounts.filter(F.col(col).isNotNull() & ~F.isnan(col)).groupBy(col).count()
    return hist.agg(F.percentile(F.col(col), F.lit(q), F.col("count")).alias("p")).scalar()


def high_charge_flag(accounts: DataFrame, q: float = 0.7) -> DataFrame:
    """customerID, threshold, high_charge ('High' at or above the percentile)."""
    t = charge_percentile(accounts, q)
    flag = F.when(F.col("MonthlyCharges") >= F.col("threshold"), F.lit("High")).otherwise(F.lit("Low"))
    return accounts.select("customerID", "MonthlyCharges", t.alias("threshold")).select(
        "customerID", "threshold", flag.alias("high_charge"))


def enrich_scored(accounts: DataFrame, rules: Rules, prob: str = "churn_prob",
                  q: float = 0.7) -> DataFrame:
    """Add segment, risk_count, expected_loss and high_charge to scored accounts.

    ``expected_loss`` is the monthly revenue at risk, MonthlyCharges x score.
    The high-charge cut is the q-th percentile over all the given accounts,
    computed before any scope filter.
    """
    return with_high_charge(with_segments(accounts, rules).withColumn(
        "expected_loss", F.col("MonthlyCharges") * F.col(prob)), q)


def with_high_charge(accounts: DataFrame, q: float = 0.7) -> DataFrame:
    """Add ``high_charge``: 'High' at or above the q-th percentile of all given accounts, else 'Low'."""
    high = F.col("MonthlyCharges") >= charge_percentile(accounts, q)
    return accounts.withColumn("high_charge", F.when(high, F.lit("High")).otherwise(F.lit("Low")))


def overview_stats(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    return scored.agg(
        F.count(F.lit(1)).alias("total"),
        F.coalesce(F.sum("label"), F.lit(0)).cast("long").alias("churned"),
        F.coalesce(F.sum(1 - F.col("label")), F.lit(0)).cast("long").alias("retained"),
        _rate().alias("churn_rate"),
        F.count_if(F.col("churn_prob") >= threshold).alias("n_at_risk"))


def tenure_curve(accounts: DataFrame) -> DataFrame:
    return (accounts.groupBy("tenure")
            .agg(F.count(F.lit(1)).alias("n"), _rate().alias("churn_rate")))


def factor_rates(accounts: DataFrame, factors: Sequence[tuple[str, str]] = FACTORS) -> DataFrame:
    """Rate and count under overlapping conditions (SQL predicates) in one pass;
    rank 1 = highest rate, ties in the order given."""
    aggs = []
    for i, (_, cond) in enumerate(factors):
        held = F.coalesce(F.expr(cond), F.lit(False))
        aggs += [F.count_if(held).alias(f"n{i}"), F.avg(F.when(held, F.col("label"))).alias(f"r{i}")]
    wide = accounts.agg(*aggs)
    stack = ", ".join(f"'{name}', {i}, n{i}, r{i}" for i, (name, _) in enumerate(factors))
    long = wide.selectExpr(f"stack({len(factors)}, {stack}) AS (factor, _ord, n, churn_rate)")
    w = Window.orderBy(F.desc_nulls_last("churn_rate"), "_ord")
    return long.select("factor", F.col("n").cast("long").alias("n"), "churn_rate",
                       F.row_number().over(w).alias("rank"))


def segment_profile(accounts: DataFrame, rules: Rules) -> DataFrame:
    seg = accounts.withColumn("segment", segment_of("tenure", rules.boundaries))
    return (seg.groupBy("segment").agg(F.count(F.lit(1)).alias("n"), _rate().alias("churn_rate"))
            .select("segment", segment_name("segment").alias("segment_name"), "n", "churn_rate"))


def risk_count_distribution(accounts: DataFrame, rules: Rules) -> DataFrame:
    rc = accounts.withColumn("risk_count", risk_count(rules.signals))
    return rc.groupBy("risk_count").agg(F.count(F.lit(1)).alias("n"), _rate().alias("churn_rate"))


def top_group_lift(accounts: DataFrame, rules: Rules, top: int = 3) -> DataFrame:
    """Churn rate at risk_count = top over the overall rate; 0 if undefined."""
    rc = risk_count(rules.signals)
    g = accounts.agg(F.avg(F.when(rc == top, F.col("label"))).alias("top_rate"),
                     _rate().alias("overall_rate"))
    defined = F.col("top_rate").isNotNull() & (F.col("overall_rate") > 0)
    lift = F.when(defined, F.col("top_rate") / F.col("overall_rate")).otherwise(F.lit(0.0))
    return g.select(F.lit(top).alias("top_risk_count"), "top_rate", "overall_rate", lift.alias("lift"))


def probability_bands(scored: DataFrame, edges: Sequence[float] = BAND_EDGES) -> DataFrame:
    """Count and mean loss per left-closed band; empty bands kept."""
    p = F.col("churn_prob")
    band = None
    for i in range(len(edges) - 1):
        cond = (p >= edges[i]) & (p < edges[i + 1])
        band = F.when(cond, F.lit(i)) if band is None else band.when(cond, F.lit(i))
    counts = (scored.withColumn("band", band).filter(F.col("band").isNotNull())
              .groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.avg("expected_loss").alias("mean_loss")))
    spark = scored.sparkSession
    grid = spark.range(len(edges) - 1).select(F.col("id").cast("int").alias("band"))
    return (grid.join(F.broadcast(counts), "band", "left")
            .select("band", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "mean_loss"))


def loss_by_segment(scored: DataFrame) -> DataFrame:
    g = scored.groupBy("segment").agg(F.count(F.lit(1)).alias("n"),
                                      F.coalesce(F.sum("expected_loss"), F.lit(0.0)).alias("loss"))
    total = F.sum("loss").over(Window.partitionBy())
    share = F.when(total != 0, F.col("loss") / total).otherwise(F.lit(0.0))
    return g.select("segment", "n", "loss", share.alias("share"))


def max_loss_segment(by_segment: DataFrame) -> DataFrame:
    return by_segment.orderBy(F.desc("loss"), F.asc("segment")).limit(1).select("segment", "loss")


def _stacked(wide: DataFrame, rows: Sequence[tuple[str, int]], fields: Sequence[str],
             names: Sequence[str]) -> DataFrame:
    parts = ", ".join(f"'{name}', {order}, " + ", ".join(f"{f}{order}" for f in fields)
                      for name, order in rows)
    cols = ", ".join(["attribute", "_ord"] + list(names))
    return wide.selectExpr(f"stack({len(rows)}, {parts}) AS ({cols})")


def loss_by_risk_attribute(scored: DataFrame, rules: Rules) -> DataFrame:
    """Holders, loss and rate per signal and for high charges; rank 1 = largest loss."""
    flags = signal_flags(rules.signals)
    groups = [(s.attribute, f == 1) for s, f in zip(rules.signals, flags)]
    groups.append(("MonthlyCharges", F.coalesce(F.col("high_charge") == "High", F.lit(False))))
    aggs = []
    for i, (_, held) in enumerate(groups):
        aggs += [F.count_if(held).alias(f"n{i}"),
                 F.coalesce(F.sum(F.when(held, F.col("expected_loss"))), F.lit(0.0)).alias(f"l{i}"),
                 F.coalesce(F.avg(F.when(held, F.col("label").cast("double"))), F.lit(0.0)).alias(f"r{i}")]
    wide = scored.agg(*aggs)
    long = _stacked(wide, [(name, i) for i, (name, _) in enumerate(groups)], ["n", "l", "r"],
                    ["n", "loss", "churn_rate"])
    w = Window.orderBy(F.desc("loss"), "_ord")
    return long.select("attribute", F.col("n").cast("long").alias("n"), "loss", "churn_rate",
                       F.row_number().over(w).alias("rank"))


def top_contributors(by_attribute: DataFrame, top: int = 3) -> DataFrame:
    return by_attribute.filter(F.col("rank") <= top).select("rank", "attribute", "loss")


def risk_attribute_by_segment(scored: DataFrame, rules: Rules) -> DataFrame:
    """Holders and their rate per signal x segment, plus each signal's total row."""
    flags = signal_flags(rules.signals)
    aggs = []
    for i, f in enumerate(flags):
        aggs += [F.count_if(f == 1).alias(f"n{i}"), F.avg(F.when(f == 1, F.col("label"))).alias(f"r{i}")]
    per = scored.groupBy("segment").agg(*aggs)
    names = [(s.attribute, i) for i, s in enumerate(rules.signals)]
    long = (per.select("segment", *[F.col(f"n{i}") for i in range(len(flags))],
                       *[F.col(f"r{i}") for i in range(len(flags))])
            .selectExpr("segment", f"stack({len(names)}, " + ", ".join(
                f"'{a}', {i}, n{i}, r{i}" for a, i in names) + ") AS (attribute, _ord, n, churn_rate)"))
    spark = scored.sparkSession
    grid = spark.createDataFrame([(a, i, s) for a, i in names for s in range(rules.n_segments)],
                                 "attribute string, _ord int, segment int")
    cells = (grid.join(long.filter(F.col("segment").isNotNull()), ["attribute", "_ord", "segment"], "left")
             .select("attribute", "segment", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                     F.when(F.coalesce(F.col("n"), F.lit(0)) > 0, F.col("churn_rate")).alias("churn_rate")))
    tot_aggs = []
    for i, f in enumerate(flags):
        tot_aggs += [F.count_if(f == 1).alias(f"n{i}"),
                     F.coalesce(F.avg(F.when(f == 1, F.col("label").cast("double"))), F.lit(0.0)).alias(f"r{i}")]
    totals = _stacked(scored.agg(*tot_aggs), names, ["n", "r"], ["n", "churn_rate"]).select(
        "attribute", F.lit(None).cast("int").alias("segment"), F.col("n").cast("long").alias("n"), "churn_rate")
    return cells.unionByName(totals)


def loss_by_signal_bucket(scored: DataFrame, rules: Rules, top: int = 3) -> DataFrame:
    """Per signal-count bucket: count, rate, loss, share of all loss, top signals."""
    bucket = None
    for i, (name, lo, hi) in enumerate(SIGNAL_BUCKETS):
        cond = (F.col("risk_count") >= lo) if hi is None else F.col("risk_count").between(lo, hi)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    flags = signal_flags(rules.signals)
    b = scored.withColumn("bucket", bucket)
    total = scored.agg(F.coalesce(F.sum("expected_loss"), F.lit(0.0)).alias("t")).first()["t"]
    g = (b.filter(F.col("bucket").isNotNull()).groupBy("bucket")
         .agg(F.count(F.lit(1)).alias("n"), _rate().alias("churn_rate"),
              F.coalesce(F.sum("expected_loss"), F.lit(0.0)).alias("loss"),
              *[F.avg(f.cast("double")).alias(f"s{i}") for i, f in enumerate(flags)]))
    shares = F.array(*[F.struct((-F.col(f"s{i}")).alias("k"), F.lit(i).alias("o"),
                                F.lit(s.attribute).alias("a")) for i, s in enumerate(rules.signals)])
    top_signals = F.transform(F.slice(F.array_sort(shares), 1, top), lambda x: x["a"])
    share = F.when(F.lit(total) != 0, F.col("loss") / F.lit(total)).otherwise(F.lit(0.0))
    return g.select("bucket", "n", "churn_rate", "loss", share.alias("share"),
                    top_signals.alias("top_signals"))


def segment_attribute_breakdown(accounts: DataFrame, rules: Rules,
                                attributes: Sequence[str] = BREAKDOWN_ATTRIBUTES) -> DataFrame:
    """Rate and count per value of each attribute within each segment, all segments at once."""
    seg = accounts.withColumn("segment", segment_of("tenure", rules.boundaries))
    long = seg.select("segment", "label", F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes
    ])).alias("kv")).select("segment", "label", "kv.attribute", "kv.value")
    g = (long.filter(F.col("value").isNotNull()).groupBy("segment", "attribute", "value")
         .agg(F.count(F.lit(1)).alias("n"), _rate().alias("churn_rate")))
    w = Window.partitionBy("segment", "attribute").orderBy(F.desc("churn_rate"), "value")
    return g.withColumn("rank", F.row_number().over(w))


def holder_contrast(accounts: DataFrame, pairs: Sequence[tuple[str, str]] = CONTRAST_PAIRS) -> DataFrame:
    """Churn rate of holders vs non-holders per attribute value (null = not held)."""
    aggs = []
    for i, (a, v) in enumerate(pairs):
        held = F.coalesce(F.col(a) == F.lit(v), F.lit(False))
        aggs += [F.avg(F.when(held, F.col("label"))).alias(f"h{i}"),
                 F.avg(F.when(~held, F.col("label"))).alias(f"o{i}")]
    wide = accounts.agg(*aggs)
    stack = ", ".join(f"'{a}', '{v}', h{i}, o{i}" for i, (a, v) in enumerate(pairs))
    long = wide.selectExpr(f"stack({len(pairs)}, {stack}) AS (attribute, value, holder_rate, other_rate)")
    return long.withColumn("gap_points", 100.0 * (F.col("holder_rate") - F.col("other_rate")))


def loss_concentration(scored: DataFrame, frac: float = 0.2, by: Sequence[str] = ()) -> DataFrame:
    """Share of expected loss in the top k = max(1, round_half_even(n * frac)) rows.

    Works on the histogram of distinct loss values, so the top-k cut never
    sorts the rows. Returns by + k, top_loss, total_loss, share.
    """
    hist = scored.filter(F.col("expected_loss").isNotNull()).groupBy(*by, "expected_loss").agg(F.count("*").alias("cnt"))
    top = top_share(hist, "expected_loss", "cnt", frac, by=by)
    share = F.when(F.col("total_sum") != 0, F.col("top_sum") / F.col("total_sum"))
    return top.select(*by, "k", F.col("top_sum").alias("top_loss"), F.col("total_sum").alias("total_loss"), share.alias("share"))


def loss_concentration_total(scored: DataFrame, frac: float = 0.2) -> DataFrame:
    """One-row loss concentration; an input without losses gives k 0 and share 0."""
    res = loss_concentration(scored, frac).withColumn("_one", F.lit(1))
    one = scored.sparkSession.range(1).select(F.lit(1).alias("_one"))
    j = one.join(res, "_one", "left")
    empty = F.col("k").isNull()
    return j.select(F.coalesce(F.col("k"), F.lit(0)).cast("long").alias("k"),
                    F.coalesce(F.col("top_loss"), F.lit(0.0)).alias("top_loss"),
                    F.coalesce(F.col("total_loss"), F.lit(0.0)).alias("total_loss"),
                    F.when(empty, F.lit(0.0)).otherwise(F.col("share")).alias("share"))


def loss_kpis(scored: DataFrame, frac: float = 0.2) -> DataFrame:
    """Total, mean and top-fifth loss for every segment and overall ('all' = null segment).
    The mean is over all accounts; one without a charge adds no loss."""
    total = F.coalesce(F.sum("expected_loss"), F.lit(0.0))
    sums = [total.alias("total_loss"), F.try_divide(total, F.count("*")).alias("mean_loss")]
    per, overall = scored.groupBy("segment").agg(*sums), scored.agg(*sums)
    conc_seg = loss_concentration(scored.filter(F.col("segment").isNotNull()), frac, by=["segment"])
    conc_all = loss_concentration(scored, frac)
    grand = F.sum(F.when(F.col("segment").isNull(), F.col("total_loss"))).over(Window.partitionBy())
    seg_rows = per.filter(F.col("segment").isNotNull()).join(
        conc_seg.select("segment", F.col("share").alias("top_fifth_share")), "segment", "left")
    all_row = overall.withColumn("_j", F.lit(1)).join(
        conc_all.select(F.lit(1).alias("_j"), F.col("share").alias("top_fifth_share")), "_j", "left").drop("_j")
    rows = seg_rows.unionByName(all_row.withColumn("segment", F.lit(None).cast("int")))
    share = F.when(grand != 0, F.col("total_loss") / grand)
    return rows.select("segment", "total_loss", "mean_loss", "top_fifth_share", share.alias("share_of_all"))


def false_negative_cost(accounts: DataFrame) -> DataFrame:
    g = accounts.agg(F.avg(F.when(F.col("label") == 0, F.col("tenure"))).alias("mean_tenure_stayed"),
                     F.avg(F.when(F.col("label") == 1, F.col("tenure"))).alias("mean_tenure_churned"),
                     F.avg(F.when(F.col("label") == 1, F.col("MonthlyCharges"))).alias("mean_charge_churned"))
    cost = (F.col("mean_tenure_stayed") - F.col("mean_tenure_churned")) * F.col("mean_charge_churned")
    return g.withColumn("cost", cost)


def segment_economics(scored: DataFrame, high: float = 0.5) -> DataFrame:
    """Per segment: size, high-risk count, means over the whole segment, loss, remaining months."""
    g = scored.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col("churn_prob") >= high).alias("n_high"),
        F.avg("MonthlyCharges").alias("avg_charge"), F.avg("tenure").alias("avg_tenure"),
        F.avg("churn_prob").alias("avg_prob"),
        F.coalesce(F.sum("expected_loss"), F.lit(0.0)).alias("total_loss"),
        F.max("tenure").alias("_max_t"))
    remaining = F.max("_max_t").over(Window.partitionBy()) - F.col("avg_tenure")
    return g.select("segment", "n_total", "n_high", "avg_charge", "avg_tenure", "avg_prob",
                    "total_loss", remaining.cast("double").alias("remaining"))


def top_signals_by_risk_count(scored: DataFrame, rules: Rules, top: int = 3) -> DataFrame:
    """Most-held signals per risk_count; zero shares dropped; ties by priority."""
    flags = signal_flags(rules.signals)
    g = scored.groupBy("risk_count").agg(*[F.avg(f.cast("double")).alias(f"s{i}") for i, f in enumerate(flags)])
    names = [(s.attribute, i) for i, s in enumerate(rules.signals)]
    long = g.selectExpr("risk_count", f"stack({len(names)}, " + ", ".join(
        f"'{a}', {i}, s{i}" for a, i in names) + ") AS (attribute, _ord, share)")
    w = Window.partitionBy("risk_count").orderBy(F.desc("share"), "_ord")
    return (long.filter(F.col("share") > 0).withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= top).select("risk_count", "rank", "attribute", "share"))


def core_cause(accounts: DataFrame, rules: Rules, early_segment: int = 0, max_count: int = 2) -> Column:
    """Main churn cause: 'Early tenure' in the first segment with few signals,
    else the best-priority held signal's attribute, else 'compound risk'."""
    flags = signal_flags(rules.signals)
    first_held = F.coalesce(*[F.when(f == 1, F.lit(s.attribute)) for s, f in zip(rules.signals, flags)],
                            F.lit("compound risk"))
    return (F.when((F.col("segment") == early_segment) & (F.col("risk_count") <= max_count),
                   F.lit("Early tenure")).otherwise(first_held))


def core_causes(accounts: DataFrame, rules: Rules) -> DataFrame:
    seg = with_segments(accounts, rules)
    return seg.select("customerID", "segment", "risk_count", core_cause(seg, rules).alias("cause"))


def priority_customers(scored: DataFrame, rules: Rules, n: int = 30) -> DataFrame:
    """Top n accounts by expected loss (nulls last, ties by customerID)."""
    top = scored.orderBy(F.desc_nulls_last("expected_loss"), F.asc("customerID")).limit(n)
    w = Window.orderBy(F.desc_nulls_last("expected_loss"), F.asc("customerID"))
    return top.select(F.row_number().over(w).alias("rank"), "customerID",
                      segment_name("segment").alias("segment_name"), "expected_loss",
                      core_cause(top, rules).alias("cause"))


def highest_risk_customers(scored: DataFrame, n: int = 300) -> DataFrame:
    """Top n by churn_prob overall (segment null) and within each segment."""
    order = [F.desc_nulls_last("churn_prob"), F.asc("customerID")]
    overall = scored.orderBy(*order).limit(n)
    w_all = Window.orderBy(*order)
    all_rows = overall.select(F.lit(None).cast("int").alias("segment"),
                              F.row_number().over(w_all).alias("rank"), "customerID", "churn_prob")
    w = Window.partitionBy("segment").orderBy(*order)
    per = (scored.filter(F.col("segment").isNotNull()).withColumn("rank", F.row_number().over(w))
           .filter(F.col("rank") <= n).select("segment", "rank", "customerID", "churn_prob"))
    return all_rows.unionByName(per)


def target_customers(scored: DataFrame, prob: float = 0.5) -> DataFrame:
    return scored.filter(F.col("churn_prob") >= prob).select("customerID", "segment", "churn_prob",
                                                             "expected_loss")


def customer_risk_detail(scored: DataFrame, rules: Rules) -> DataFrame:
    """Held signals split into core risks (drivers of the account's segment) and others."""
    core, other = risk_lists(rules)
    return scored.select("customerID", "segment", core.alias("core_risks"), other.alias("other_risks"))


def _texts(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def risk_lists(rules: Rules) -> tuple[Column, Column]:
    """Attributes of the held signals: the drivers of the account's segment, then a high charge if it is one of
    them; and the others. Both in the order of the signals, over rows with ``segment`` and ``high_charge``."""
    drivers = _texts([])
    for segment, names in rules.drivers.items():
        drivers = F.when(F.col("segment") == segment, _texts(names)).otherwise(drivers)
    held = F.filter(F.array(*[F.when(f == 1, F.lit(s.attribute)) for s, f in zip(rules.signals, signal_flags(rules.signals))])
                    .cast("array<string>"), lambda x: x.isNotNull())
    high = F.array_contains(drivers, "MonthlyCharges") & (F.col("high_charge") == "High")
    return (F.concat(F.array_intersect(held, drivers), F.when(high, _texts(["MonthlyCharges"])).otherwise(_texts([]))),
            F.array_except(held, drivers))


def campaign_roi(economics: DataFrame, offers: DataFrame, default_conversion: float = 0.3) -> DataFrame:
    """Return of each offer per segment it targets (all segments when its segment is null)."""
    econ = economics.filter(F.col("n_total") > 0)
    # An offer without a segment applies to every segment: expand it over the
    # (few) segments present so the join is an equi-join on segment.
    segments = sorted(r["segment"] for r in econ.select("segment").distinct().collect()
                      if r["segment"] is not None)
    o = offers.select("offer_id", "cost_type", "cost_value",
                      F.coalesce(F.col("conversion_rate"), F.lit(default_conversion)).alias("conversion"),
                      F.explode(F.when(F.col("segment").isNull(),
                                       F.array(*[F.lit(x) for x in segments]).cast("array<int>"))
                                .otherwise(F.array(F.col("segment")))).alias("segment"))
    j = econ.join(F.broadcast(o), "segment", "inner")
    unit = F.when(F.col("cost_type") == "fixed", F.col("cost_value")).otherwise(
        F.col("cost_value") / 100.0 * F.col("avg_charge"))
    ltv = F.col("avg_charge") * F.col("remaining")
    n = F.col("n_high")
    j = j.withColumns({"_unit": unit, "ltv": ltv, "n": n.cast("long")})
    j = j.withColumns({"saved": F.col("n") * F.col("conversion") * F.col("ltv"),
                       "cost": F.col("n") * F.col("_unit")})
    j = j.withColumn("net", F.col("saved") - F.col("cost"))
    roi = F.when(F.col("cost") > 0, 100.0 * F.col("net") / F.col("cost"))
    breakeven = F.when(F.col("ltv") > 0, F.col("_unit") / F.col("ltv"))
    return j.select("offer_id", "segment", "n", "ltv", "saved", "cost", "net", roi.alias("roi"),
                    breakeven.alias("breakeven"), "conversion")


def campaign_totals(roi: DataFrame) -> DataFrame:
    g = roi.groupBy("offer_id").agg(
        F.sum("n").cast("long").alias("n"), F.sum("cost").alias("cost"), F.sum("saved").alias("saved"),
        F.sum("net").alias("net"),
        F.sort_array(F.collect_list(F.when(F.col("breakeven") <= F.col("conversion"), F.col("segment"))))
        .alias("breakeven_segments"))
    roi_col = F.when(F.col("cost") > 0, 100.0 * F.col("net") / F.col("cost"))
    return g.select("offer_id", "n", "cost", "saved", "net", roi_col.alias("roi"), "breakeven_segments")


def in_scope(df: DataFrame, segments: Sequence[int] | None = None, customer: str | None = None) -> DataFrame:
    """Narrow a table to some segments and/or one customer (filters reach the scan when they can)."""
    out = df
    if segments is not None:
        out = out.filter(F.col("segment").isin(*[int(s) for s in segments]))
    if customer is not None:
        out = out.filter(F.col("customerID") == F.lit(customer))
    return out
