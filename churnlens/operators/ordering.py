"""Global order without a single-partition window.

Ranks, running sums, and lag/lead over a whole table (or over a few large
groups) would otherwise need a window with no partition key, or with a key
that few values share, which runs in few tasks. Instead rows are cut into value
ranges by approximate quantiles of all rows, so that no range holds many rows
whatever their groups. Each range is totalled, the small table of range totals
gets exclusive prefix offsets, and the exact window runs inside each range in
parallel. Lag and lead across ranges become equi-joins on the global position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ranges(df: DataFrame) -> int:
    """As many value ranges as the session has shuffle partitions: the setting that follows the size of the data."""
    return max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _with_range(df: DataFrame, n: int) -> DataFrame:
    """Add ``_range``: how many of the n - 1 ascending ``_bounds`` lie below ``_okey``.

    Halving finds it in few comparisons. Each step is a column of its own, so a costly key is worked out once a row.
    """
    df = df.withColumn("_range", F.lit(0))
    for i in reversed(range((n - 1).bit_length())):
        passed = F.get("_bounds", F.col("_range") + (2 ** i - 1)) < F.col("_okey")
        df = df.withColumn("_range", F.col("_range") + F.when(passed, 2 ** i).otherwise(0))
    return df.drop("_bounds")


def ordered_cumulative(df: DataFrame, order_col: str, sum_cols: Sequence[str] = (),
                       by: Sequence[str] = (), descending: bool = False,
                       tiebreak: Sequence[str] = (), n_ranges: int | None = None,
                       pos_col: str = "_pos") -> DataFrame:
    """Add a 0-based position in (order_col, *tiebreak) order within ``by``, the number of rows ``total_rows``
    of the group, and for each of ``sum_cols`` the inclusive running sum ``cum_<c>`` and the sum ``total_<c>``.

    ``order_col`` must be numeric; ``descending`` orders it from the largest.
    The result is exact; the ranges only decide how the work is spread.
    """
    n = n_ranges or _ranges(df)
    key = F.col("_okey")
    base = df.withColumn("_okey", (-F.col(order_col) if descending else F.col(order_col)).cast("double"))
    # One row of bounds for all groups, so no join brings the rows of a group together.
    bounds = base.agg(F.percentile_approx(key, [i / n for i in range(1, n)], 100 * n)).scalar()
    base = _with_range(base.withColumn("_bounds", bounds), n)
    groups = [*by, "_range"]
    sums = base.groupBy(*groups).agg(F.count("*").alias("_n_rows"), *[F.sum(c).alias(f"_n_{c}") for c in sum_cols])
    group = Window.partitionBy(*by)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(groups)],
        *[F.coalesce(F.sum(f"_n_{c}").over(before), F.lit(0)).alias(f"_before_{c}") for c in ("rows", *sum_cols)],
        *[F.sum(f"_n_{c}").over(group).alias(f"total_{c}") for c in ("rows", *sum_cols)])
    same = F.lit(True)
    for i, c in enumerate(groups):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    inside = Window.partitionBy(*groups).orderBy(key, *tiebreak)
    running = inside.rowsBetween(Window.unboundedPreceding, 0)
    placed = base.withColumn(pos_col, F.row_number().over(inside) - 1).withColumns(
        {f"cum_{c}": F.sum(c).over(running) for c in sum_cols})
    # The offsets are so few that Spark, which looks at their size, can mostly send them to the rows.
    added = {pos_col: F.col(pos_col) + F.col("_before_rows")} | {
        f"cum_{c}": F.col(f"cum_{c}") + F.col(f"_before_{c}") for c in sum_cols}
    return placed.join(offsets, same).withColumns(added).drop(
        "_okey", "_range", *[f"_g{i}" for i in range(len(groups))], *[f"_before_{c}" for c in ("rows", *sum_cols)])


def shifted(df: DataFrame, pos_col: str, by: Sequence[str], offset: int,
            cols: Sequence[str], prefix: str) -> DataFrame:
    """Attach ``cols`` of the row ``offset`` positions later (lead) as ``prefix + col``."""
    other = df.select(*by, (F.col(pos_col) - offset).alias(pos_col),
                      *[F.col(c).alias(prefix + c) for c in cols])
    return df.join(other, list(by) + [pos_col], "left")


def top_share(hist: DataFrame, value_col: str, count_col: str, frac: float, by: Sequence[str] = ()) -> DataFrame:
    """Sum of the k = max(1, round_half_even(n * frac)) largest of n values, from a (value, count) histogram per group.

    Only the part of the value that straddles the k-th position is counted,
    so ties at the cut never change the sum. Returns ``by``, ``k``, ``top_sum`` and ``total_sum``; a group
    without values has no row, and neither has an empty histogram.
    """
    cum = ordered_cumulative(hist.withColumn("_vc", F.col(value_col) * F.col(count_col)), value_col, [count_col, "_vc"],
                             by=by, descending=True)
    k = F.greatest(F.lit(1), F.bround(F.col(f"total_{count_col}") * F.lit(frac), 0)).cast("long")
    before = F.col(f"cum_{count_col}") - F.col(count_col)
    take = F.greatest(F.lit(0), F.least(F.col(count_col), k - before))
    part = F.when(take == F.col(count_col), F.col("_vc")).otherwise(take * F.col(value_col))
    return cum.groupBy(*by).agg(F.max(k).alias("k"), F.sum(part).alias("top_sum"),
                                F.max("total__vc").alias("total_sum")).filter("k is not null")
