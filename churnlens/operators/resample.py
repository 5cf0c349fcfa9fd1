"""Permutation tests, bootstraps and their sequential stopping rules.

A replicate is a row, not a loop iteration: resampling produces a table of
``(keys, rep, statistic)`` and the stopping rules are window queries on it.

Draws work on count tables, not rows. After one Spark aggregation of the
accounts into (group, positives, negatives) cells, a permutation of the
labels is a multivariate hypergeometric draw of the positives over the
groups, and a bootstrap resample is a binomial/Poisson draw per cell, so
the cost of a replicate does not grow with the number of accounts. The draws
run on executors (one small pandas group per test) and are seeded per
replicate, so the batch size never changes the answer.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.schema import SEED

# Sequential permutation test defaults.
P_THRESHOLD = 0.05
CONFIDENCE = 0.95
CHECK_EVERY = 10
MAX_PERMUTATIONS = 500
# Sequential bootstrap defaults.
MAX_BOOTSTRAP = 500
MIN_VALID = 30
CEILING_PATIENCE = 2
STABILITY_WINDOW = 5
STABILITY_THRESHOLD = 0.05
Z_WIDTH = 3.92


def _binom_cdf(k: int, n: int, p: float) -> float:
    return sum(math.comb(n, j) * p ** j * (1 - p) ** (n - j) for j in range(0, k + 1))


def critical_counts(max_iter: int = MAX_PERMUTATIONS, check_every: int = CHECK_EVERY,
                    p_threshold: float = P_THRESHOLD, confidence: float = CONFIDENCE) -> list[tuple[int, int, int]]:
    """(i, largest k that stops as significant or -1, smallest k that stops as not significant).

    With k exceedances in i draws and X ~ Binomial(i, p_threshold), the test
    stops when P(X <= k) or P(X >= k) is below 1 - confidence.
    """
    alpha = 1 - confidence
    out = []
    for i in range(check_every, max_iter + 1, check_every):
        sig = -1
        for k in range(0, i + 1):
            if _binom_cdf(k, i, p_threshold) < alpha:
                sig = k
            else:
                break
        non = i + 1
        for k in range(0, i + 1):
            upper = 1.0 - (_binom_cdf(k - 1, i, p_threshold) if k > 0 else 0.0)
            if upper < alpha:
                non = k
                break
        out.append((i, sig, non))
    return out


def sequential_p_value(reps: DataFrame, keys: Sequence[str], max_iter: int = MAX_PERMUTATIONS,
                       check_every: int = CHECK_EVERY, p_threshold: float = P_THRESHOLD,
                       confidence: float = CONFIDENCE) -> DataFrame:
    """Sequential permutation p-value on any table of (keys, rep, exceed).

    ``exceed`` is 1 when the permuted statistic is >= the observed one. Every
    ``check_every`` draws the running count k is compared with the critical
    counts; the first stopping draw ends the test, else the last checked draw
    up to ``max_iter``. p = k / i with no +1 correction.
    Returns keys + n_permutations, n_exceed, p_value, stopped.
    """
    crit = reps.sparkSession.createDataFrame(
        critical_counts(max_iter, check_every, p_threshold, confidence), "rep int, k_sig int, k_non int")
    w = Window.partitionBy(*keys).orderBy("rep").rowsBetween(Window.unboundedPreceding, 0)
    run = (reps.filter(F.col("rep") <= max_iter)
           .withColumn("k", F.sum(F.col("exceed").cast("long")).over(w)))
    checks = run.join(F.broadcast(crit), "rep", "inner")
    stop = (F.col("k") <= F.col("k_sig")) | (F.col("k") >= F.col("k_non"))
    first_stop = checks.filter(stop).groupBy(*keys).agg(F.min(F.struct("rep", "k")).alias("_s"))
    last = checks.groupBy(*keys).agg(F.max(F.struct("rep", "k")).alias("_l"))
    j = last.join(first_stop, list(keys), "left")
    pick = F.coalesce(F.col("_s"), F.col("_l"))
    return j.select(*keys, pick["rep"].cast("int").alias("n_permutations"),
                    pick["k"].cast("int").alias("n_exceed"),
                    (pick["k"] / pick["rep"]).alias("p_value"), F.col("_s").isNotNull().alias("stopped"))


def _seed_for(*parts) -> int:
    digest = hashlib.md5(":".join(str(p) for p in parts).encode()).hexdigest()
    return int(digest[:15], 16)


# --- statistics on count cells ------------------------------------------------

def auc_from_cells(score: np.ndarray, pos: np.ndarray, neg: np.ndarray) -> float:
    """Exact ROC AUC of grouped rows: cells of (score, positives, negatives), ties half."""
    P, N = pos.sum(), neg.sum()
    if P <= 0 or N <= 0:
        return float("nan")
    order = np.argsort(score, kind="stable")
    s, p, n = score[order], pos[order], neg[order]
    uniq, inv = np.unique(s, return_inverse=True)
    pu = np.bincount(inv, weights=p, minlength=len(uniq))
    nu = np.bincount(inv, weights=n, minlength=len(uniq))
    below = np.cumsum(nu) - nu
    return float((pu * (below + nu / 2.0)).sum() / (P * N))


def rate_variance(pos: np.ndarray, n: np.ndarray) -> float:
    """Unweighted sample variance of the per-group rates (groups with rows)."""
    ok = n > 0
    rates = pos[ok] / n[ok]
    return float(np.var(rates, ddof=1)) if rates.size >= 2 else float("nan")


def group_cv_auc(pos_fold: np.ndarray, neg_fold: np.ndarray) -> float:
    """Mean k-fold AUC of a classifier whose only input is the group.

    ``pos_fold``/``neg_fold`` are (folds x groups) counts. The model fitted on
    the other folds scores a group by its training churn rate (what a fully
    grown forest on one discrete input converges to); groups unseen in
    training get the overall training rate. Folds with one class are skipped.
    """
    aucs = []
    tot_p, tot_n = pos_fold.sum(axis=0), neg_fold.sum(axis=0)
    for f in range(pos_fold.shape[0]):
        tp, tn = tot_p - pos_fold[f], tot_n - neg_fold[f]
        size = tp + tn
        overall = tp.sum() / max(size.sum(), 1)
        rate = np.where(size > 0, tp / np.maximum(size, 1), overall)
        a = auc_from_cells(rate, pos_fold[f].astype(float), neg_fold[f].astype(float))
        if not math.isnan(a):
            aucs.append(a)
    return float(np.mean(aucs)) if aucs else float("nan")


def _stratified_fold_counts(rng, pos: np.ndarray, neg: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Random class-balanced folds drawn on counts: fold f takes P_f of the
    positives (sizes differ by at most one), spread over groups at random."""
    out = []
    for counts in (pos, neg):
        total = int(counts.sum())
        sizes = [total // k + (1 if f < total % k else 0) for f in range(k)]
        rng.shuffle(sizes)
        remaining = counts.astype(np.int64).copy()
        rows = []
        for s in sizes:
            d = rng.multivariate_hypergeometric(remaining, s) if remaining.sum() > 0 else np.zeros_like(remaining)
            remaining -= d
            rows.append(d)
        out.append(np.array(rows))
    return out[0], out[1]


# --- permutation tests on count tables ---------------------------------------

def permutation_statistics(cells: DataFrame, keys: Sequence[str], statistic: str, n_reps: int = MAX_PERMUTATIONS,
                           seed: int = SEED, folds: int = 5) -> DataFrame:
    """Permuted statistics per test: (keys, rep, statistic).

    ``cells`` holds one row per test and group: keys, ``group``, ``n``,
    ``pos``. A permutation of all labels of a test is a multivariate
    hypergeometric draw of its positives over its groups. ``statistic`` is
    'rate_variance' or 'group_cv_auc' (folds drawn again for every shuffle).
    """
    key_list = list(keys)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("group")
        n = pdf["n"].to_numpy(np.int64)
        pos = pdf["pos"].to_numpy(np.int64)
        key_vals = [pdf[k].iloc[0] for k in key_list]
        stats = np.empty(n_reps)
        for r in range(n_reps):
            rng = np.random.default_rng(_seed_for(seed, "perm", *key_vals, r + 1))
            p = rng.multivariate_hypergeometric(n, int(pos.sum())) if n.sum() > 0 else pos
            if statistic == "rate_variance":
                stats[r] = rate_variance(p, n)
            else:
                pf, nf = _stratified_fold_counts(rng, p, n - p, folds)
                stats[r] = group_cv_auc(pf, nf)
        out = pd.DataFrame({"rep": np.arange(1, n_reps + 1, dtype=np.int32), "statistic": stats})
        for k, v in zip(key_list, key_vals):
            out[k] = v
        return out[key_list + ["rep", "statistic"]]

    schema = ", ".join([f"{k} {t}" for k, t in cells.select(*key_list).dtypes] + ["rep int", "statistic double"])
    return cells.groupBy(*key_list).applyInPandas(run, schema)


def observed_fold_statistic(fold_cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """group_cv_auc of the observed folds: fold_cells has keys, fold, group, pos, neg."""
    key_list = list(keys)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        groups = np.sort(pdf["group"].unique())
        folds = np.sort(pdf["fold"].unique())
        gi = {g: i for i, g in enumerate(groups)}
        fi = {f: i for i, f in enumerate(folds)}
        pf = np.zeros((len(folds), len(groups)))
        nf = np.zeros((len(folds), len(groups)))
        for row in pdf.itertuples(index=False):
            pf[fi[row.fold], gi[row.group]] += row.pos
            nf[fi[row.fold], gi[row.group]] += row.neg
        out = pd.DataFrame({k: [pdf[k].iloc[0]] for k in key_list})
        out["observed"] = group_cv_auc(pf, nf)
        return out

    schema = ", ".join([f"{k} {t}" for k, t in fold_cells.select(*key_list).dtypes] + ["observed double"])
    return fold_cells.groupBy(*key_list).applyInPandas(run, schema)


def permutation_test(observed: DataFrame, permuted: DataFrame, keys: Sequence[str], **kw) -> DataFrame:
    """Join observed statistics to permuted ones and run the sequential p-value.

    A null observed statistic (e.g. fewer than two groups) gives a null p.
    """
    j = permuted.join(observed, list(keys), "inner").withColumn(
        "exceed", F.coalesce((F.col("statistic") >= F.col("observed")).cast("int"), F.lit(0)))
    res = sequential_p_value(j, keys, **kw)
    out = observed.join(res, list(keys), "left")
    defined = F.col("observed").isNotNull() & ~F.isnan("observed")
    return out.select(*keys, "observed", "n_permutations", "n_exceed",
                      F.when(defined, F.col("p_value")).alias("p_value"))


# --- bootstraps on count tables ------------------------------------------------

def proportion_bootstrap(groups: DataFrame, keys: Sequence[str], n_reps: int = 300, seed: int = SEED) -> DataFrame:
    """Resampled rates of groups given (keys, n, pos): a resample of n rows
    with replacement holds Binomial(n, pos / n) positives. (keys, rep, statistic)."""
    key_list = list(keys)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for rec in pdf.itertuples(index=False):
            kv = [getattr(rec, k) for k in key_list]
            n, pos = int(rec.n), int(rec.pos)
            for r in range(n_reps):
                rng = np.random.default_rng(_seed_for(seed, "boot", *kv, r + 1))
                rows.append(kv + [r + 1, rng.binomial(n, pos / n) / n if n > 0 else float("nan")])
        return pd.DataFrame(rows, columns=key_list + ["rep", "statistic"])

    schema = ", ".join([f"{k} {t}" for k, t in groups.select(*key_list).dtypes] + ["rep int", "statistic double"])
    return groups.groupBy(*key_list).applyInPandas(run, schema)


#: Probabilities that a row of a bootstrap sample is drawn once, twice, ...; more than twelve times never matters.
_TIMES = np.arange(1, 13)
_TIMES_P = np.array([1 / math.factorial(int(t)) for t in _TIMES])
_TIMES_P = _TIMES_P / _TIMES_P.sum()


def bootstrap_split(rng: np.random.Generator, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """In-bag weight and out-of-bag rows of cells with `counts` rows. Each row is either out of the bag,
    with probability 1/e, or drawn once or more."""
    counts = counts.astype(np.int64)
    out = rng.binomial(counts, math.exp(-1))
    return rng.multinomial(counts - out, _TIMES_P) @ _TIMES, out


def group_auc_bootstrap(cells: DataFrame, keys: Sequence[str], n_reps: int = 300, seed: int = SEED,
                        min_oob: int = 10) -> DataFrame:
    """Out-of-bag AUC of the group-rate classifier per bootstrap draw.

    Each row gets a Poisson(1) weight; those with 0 are out of the bag. The classifier is fitted on the in-bag
    weights (group churn rate) and scores the out-of-bag rows. A draw with
    fewer than ``min_oob`` out-of-bag rows, or one class on either side, is
    skipped (null statistic). ``cells``: keys, group, pos, neg.
    """
    key_list = list(keys)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("group")
        pos = pdf["pos"].to_numpy(np.int64)
        neg = pdf["neg"].to_numpy(np.int64)
        kv = [pdf[k].iloc[0] for k in key_list]
        stats = []
        for r in range(n_reps):
            rng = np.random.default_rng(_seed_for(seed, "oob", *kv, r + 1))
            (wp, op), (wn, on) = bootstrap_split(rng, pos), bootstrap_split(rng, neg)
            if op.sum() + on.sum() < min_oob or op.sum() == 0 or on.sum() == 0 or wp.sum() == 0 or wn.sum() == 0:
                stats.append(float("nan"))
                continue
            size = wp + wn
            overall = wp.sum() / size.sum()
            rate = np.where(size > 0, wp / np.maximum(size, 1), overall)
            stats.append(auc_from_cells(rate, op.astype(float), on.astype(float)))
        out = pd.DataFrame({"rep": np.arange(1, n_reps + 1, dtype=np.int32), "statistic": stats})
        for k, v in zip(key_list, kv):
            out[k] = v
        out.loc[out["statistic"].isna(), "statistic"] = None
        return out[key_list + ["rep", "statistic"]]

    schema = ", ".join([f"{k} {t}" for k, t in cells.select(*key_list).dtypes] + ["rep int", "statistic double"])
    return cells.groupBy(*key_list).applyInPandas(run, schema)


def percentile_interval(reps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean and 2.5 / 97.5 linearly interpolated percentiles of the valid draws."""
    valid = reps.filter(F.col("statistic").isNotNull() & ~F.isnan("statistic"))
    return valid.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_valid"), F.avg("statistic").alias("mean"),
        F.percentile("statistic", F.lit(0.025)).alias("ci_low"),
        F.percentile("statistic", F.lit(0.975)).alias("ci_high"))


def sequential_bootstrap(reps: DataFrame, ceilings: DataFrame, keys: Sequence[str],
                         max_iter: int = MAX_BOOTSTRAP, check_every: int = CHECK_EVERY,
                         min_valid: int = MIN_VALID, patience: int = CEILING_PATIENCE,
                         window: int = STABILITY_WINDOW, threshold: float = STABILITY_THRESHOLD) -> DataFrame:
    """Sequential bootstrap stop on a replicate table (keys, rep, statistic; null = skipped draw).

    A checkpoint is a draw i with i % check_every == 0 whose own draw is valid
    and with at least ``min_valid`` valid draws so far; its interval is the
    2.5 / 97.5 percentile of those draws. Stop at the first checkpoint where
    the width has been within the key's ``ceiling`` (from ``ceilings``) at
    ``patience`` consecutive checkpoints, or where the last ``window``
    relative width changes are all below ``threshold`` (changes from a zero
    width are ignored, at least one must remain). Otherwise the last
    checkpoint up to ``max_iter`` is used. Returns keys + n_used, ci_low,
    ci_high, ci_width, ceiling, reason, history (array of (i, width)).
    """
    r = reps.filter(F.col("rep") <= max_iter)
    valid = F.col("statistic").isNotNull() & ~F.isnan("statistic")
    # each draw contributes to every checkpoint at or after it
    first_cp = (F.ceil(F.col("rep") / check_every) * check_every).cast("int")
    spread = r.withColumn("i", F.explode(F.sequence(first_cp, F.lit(max_iter), F.lit(check_every))))
    agg = spread.groupBy(*keys, "i").agg(
        F.count_if(valid).alias("n_valid"),
        F.max(F.when((F.col("rep") == F.col("i")) & valid, F.lit(1)).otherwise(F.lit(0))).alias("own_valid"),
        F.percentile(F.when(valid, F.col("statistic")), F.lit(0.025)).alias("ci_low"),
        F.percentile(F.when(valid, F.col("statistic")), F.lit(0.975)).alias("ci_high"))
    cps = agg.filter((F.col("own_valid") == 1) & (F.col("n_valid") >= min_valid)).withColumn(
        "ci_width", F.col("ci_high") - F.col("ci_low"))
    cps = cps.join(ceilings, list(keys), "left")
    w = Window.partitionBy(*keys).orderBy("i")
    prev = F.lag("ci_width").over(w)
    cps = cps.withColumn("_change", F.when(prev > 0, F.abs(F.col("ci_width") - prev) / prev))
    cps = cps.withColumn("_has_prev", prev.isNotNull())
    within = (F.col("ci_width") <= F.col("ceiling")).cast("int")
    cps = cps.withColumn("_within", within)
    w_pat = w.rowsBetween(-(patience - 1), 0)
    w_win = w.rowsBetween(-(window - 1), 0)
    ceiling_hit = (F.count(F.lit(1)).over(w_pat) == patience) & (F.min("_within").over(w_pat) == 1)
    n_changes = F.sum(F.col("_has_prev").cast("int")).over(w_win)
    n_kept = F.count("_change").over(w_win)
    all_small = F.coalesce(F.max("_change").over(w_win) < threshold, F.lit(False))
    settled = (n_changes == window) & (n_kept >= 1) & all_small
    cps = cps.withColumn("_ceil", F.coalesce(ceiling_hit, F.lit(False))).withColumn("_settled", settled)
    stops = cps.filter(F.col("_ceil") | F.col("_settled")).groupBy(*keys).agg(F.min("i").alias("_stop"))
    hist = cps.groupBy(*keys).agg(
        F.max("i").alias("_last"),
        F.sort_array(F.collect_list(F.struct(F.col("i").alias("n"), F.col("ci_width").alias("width"))))
        .alias("_hist"))
    pick = hist.join(stops, list(keys), "left").withColumn("n_used", F.coalesce("_stop", "_last"))
    chosen = cps.join(pick.select(*keys, "n_used", "_hist", "_stop"), list(keys)).filter(F.col("i") == F.col("n_used"))
    reason = (F.when(F.col("_stop").isNull(), F.lit("max_iter"))
              .when(F.col("_ceil"), F.lit("ceiling")).otherwise(F.lit("settled")))
    history = F.filter(F.col("_hist"), lambda x: x["n"] <= F.col("n_used"))
    return chosen.select(*keys, F.col("n_used").cast("int").alias("n_used"), "ci_low", "ci_high", "ci_width",
                         "ceiling", reason.alias("reason"), history.alias("history"))


def gap_observations(results: DataFrame, statistic_type: Column | str) -> DataFrame:
    """Log rows of observed interval width over theory width (3.92 x SE).

    ``results`` has n, point_estimate, ci_width and theory_width; the gap is
    null when the theory width is not positive.
    """
    st = F.lit(statistic_type) if isinstance(statistic_type, str) else statistic_type
    gap = F.when(F.col("theory_width") > 0, F.col("ci_width") / F.col("theory_width"))
    return results.select(F.col("n").cast("long").alias("n"), "point_estimate", "ci_width", "theory_width",
                          gap.alias("observed_gap"), st.alias("statistic_type"))


def log_rows(log: DataFrame, observations: DataFrame, logged_at: Column | None = None) -> DataFrame:
    """The observations as rows that continue the ``seq`` numbers of the log."""
    start = log.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("m")).first()["m"]
    w = Window.orderBy("statistic_type", "n")
    new = observations.withColumn("seq", start + F.row_number().over(w)).withColumn(
        "logged_at", logged_at if logged_at is not None else F.current_timestamp())
    return new.select(*log.columns)


def adaptive_gap(log: DataFrame, requests: DataFrame, min_observations: int = 8,
                 n_neighbors: int = 6, q: float = 0.9) -> DataFrame:
    """Structural gap per request (statistic_type, n, fallback).

    Usable rows: the same statistic type (exact text) and a non-null gap;
    with fewer than ``min_observations`` the fallback is used. Otherwise the
    q-th percentile (linear) of the gaps of the ``n_neighbors`` usable rows
    nearest in n, ties by smaller seq. Returns statistic_type, n, gap, source.
    """
    usable = log.filter(F.col("observed_gap").isNotNull()).select(
        "statistic_type", F.col("n").alias("_ln"), "seq", "observed_gap")
    counts = usable.groupBy("statistic_type").agg(F.count(F.lit(1)).alias("_k"))
    near = requests.join(usable, "statistic_type", "inner")
    w = Window.partitionBy("statistic_type", "n").orderBy(F.abs(F.col("_ln") - F.col("n")), "seq")
    top = near.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= n_neighbors)
    obs = top.groupBy("statistic_type", "n").agg(F.percentile("observed_gap", F.lit(q)).alias("_gap"))
    j = requests.join(counts, "statistic_type", "left").join(obs, ["statistic_type", "n"], "left")
    enough = F.coalesce(F.col("_k"), F.lit(0)) >= min_observations
    return j.select("statistic_type", F.col("n").cast("long").alias("n"),
                    F.when(enough, F.col("_gap")).otherwise(F.col("fallback")).alias("gap"),
                    F.when(enough, F.lit("observed")).otherwise(F.lit("fallback")).alias("source"))
