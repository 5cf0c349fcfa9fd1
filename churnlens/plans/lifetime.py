"""What retained accounts are still worth, from how long accounts like them stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.plans.accounts import current_accounts, with_current


def remaining_months(accounts: DataFrame, group: str = "Contract") -> DataFrame:
    """(group, tenure, remaining_months): the months that an account with this tenure can still be expected to stay,
    up to the largest tenure of all accounts.

    Each group has a product-limit survival curve. Accounts are counted by group and tenure first, so the curves
    are computed on a table that has a row for each month of tenure, however many accounts there are.
    """
    counts = accounts.groupBy(group, "tenure").agg(F.count("*").alias("n"), F.sum("label").alias("gone"))
    curve = Window.partitionBy(group).orderBy("tenure")
    later = curve.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = counts.withColumn("at_risk", F.sum("n").over(later))
    # Only behind a group's last tenure can nobody be left, so the sum of logarithms never meets a zero before.
    log_stays = F.when(F.col("gone") < F.col("at_risk"), F.log1p(-F.col("gone") / F.col("at_risk")))
    stays = F.when(F.col("gone") < F.col("at_risk"), F.exp(F.sum(log_stays).over(curve))).otherwise(0.0)
    last = accounts.agg(F.max("tenure")).scalar()
    until = F.coalesce(F.lead("tenure").over(curve), last) - F.col("tenure")
    steps = at_risk.withColumns({"stays": stays, "until": until, "most": last - F.col("tenure")})
    months = F.sum(F.col("stays") * F.col("until")).over(later) / F.nullif("stays", F.lit(0.0))
    return steps.select(group, "tenure", F.least(months, F.col("most").cast("double")).alias("remaining_months"))


def lifetime_value(accounts: DataFrame, group: str = "Contract") -> DataFrame:
    """Expected months and revenue to come of every retained account. The curves are joined by group and tenure,
    with a null group like any other; being small, they mostly travel to the accounts."""
    months = remaining_months(accounts, group).withColumnsRenamed({group: "_group", "tenure": "_tenure"})
    kept = accounts.filter("label = 0").join(months, F.col(group).eqNullSafe(F.col("_group")) & (F.col("tenure") == F.col("_tenure")))
    return kept.select("customerID", group, "tenure", "remaining_months",
                       (F.col("MonthlyCharges") * F.col("remaining_months")).alias("lifetime_value"))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months and revenue still to come from every retained account, by the survival of its contract type."""
    return lifetime_value(current_accounts(spark, data_dir, ["customerID", "Contract", "tenure", "MonthlyCharges", "label"]))


# Every survival probability as a product over all earlier tenures, and every sum month by month.
CUSTOMER_LIFETIME_VALUE_SQL = with_current("""
, c AS (SELECT Contract, tenure, count(*) AS n, sum(label) AS gone FROM current GROUP BY ALL)
, h AS (SELECT a.Contract, a.tenure, 1 - any_value(a.gone) / sum(b.n) AS stays
        FROM c a JOIN c b ON a.Contract IS NOT DISTINCT FROM b.Contract AND b.tenure >= a.tenure GROUP BY a.Contract, a.tenure)
, m AS (SELECT c.Contract, c.tenure, unnest(range(c.tenure, (SELECT max(tenure) FROM current))) AS u FROM c)
, p AS (SELECT m.Contract, m.tenure, u, coalesce(product(h.stays), 1) AS stays
        FROM m LEFT JOIN h ON m.Contract IS NOT DISTINCT FROM h.Contract AND h.tenure > m.tenure AND h.tenure <= u GROUP BY ALL)
, r AS (SELECT Contract, tenure, sum(stays) AS months FROM p GROUP BY ALL)
SELECT customerID, current.Contract, current.tenure, coalesce(months, 0.0) AS remaining_months,
       MonthlyCharges * coalesce(months, 0.0) AS lifetime_value
FROM current LEFT JOIN r ON current.Contract IS NOT DISTINCT FROM r.Contract AND current.tenure = r.tenure
WHERE label = 0""")
