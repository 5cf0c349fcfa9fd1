"""Account jobs: clean the exports and keep the current-state table.

Each job takes the folder holding the tables and returns a DataFrame; jobs
that must persist their result write it under a fresh folder of the shared
location named by ``spark.checkpoint.dir`` and return the written table.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from churnlens.schema import CLEAN_COLUMNS, DOMAINS, SNAPSHOT_SCHEMA
from churnlens.session import run_dir, stored
from churnlens.sources import snapshots as snap


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def current_accounts(spark: SparkSession, data_dir: str, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Current state of every account, computed from all exports. A job that names the ``columns`` it
    needs reads and shuffles no others."""
    raw = snap.read_snapshots(spark, table_path(data_dir, "account_snapshots"))
    return snap.current_state(raw, columns)


def stored_accounts(spark: SparkSession, data_dir: str, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Current state of every account, picked once and kept in the shared folder, for jobs that read it several times."""
    return stored(current_accounts(spark, data_dir, columns), "current_accounts")


def stored_columns(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """The named columns of ``stored_accounts``. All columns still decide between rows of an account with equal dates."""
    return stored(current_accounts(spark, data_dir).select(*columns), "current_accounts")


def clean_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned exports and the quarantine of rows without usable tenure."""
    raw = snap.read_snapshots(spark, table_path(data_dir, "account_snapshots"))
    out = snap.write_clean_snapshots(raw, run_dir(spark, "clean_snapshots"))
    return spark.read.parquet(out.cleaned_path)


def latest_account_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cleaned exports into a keyed current-state table and return its newest version."""
    raw = snap.read_snapshots(spark, table_path(data_dir, "account_snapshots"))
    state = snap.StateTable(spark, run_dir(spark, "latest_account_state"))
    state.merge(snap.normalize_values(raw).filter(snap.usable_tenure()))
    return state.read().select(*CLEAN_COLUMNS)


# --- reference SQL (DuckDB) -------------------------------------------------

_WHITE_SPACE_SQL = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _canonical_sql(col: str, domain: list[str]) -> str:
    t = f"trim(replace({col}, chr(160), ' '), {_WHITE_SPACE_SQL})"
    whens = " ".join(
        f"WHEN lower({t}) = '{v.lower()}' THEN "
        f"'{'No' if v in ('No internet service', 'No phone service') else v}'"
        for v in domain)
    return f"CASE {whens} ELSE {t} END AS {col}"


def _clean_select_sql() -> str:
    cols = []
    for f in SNAPSHOT_SCHEMA.fields:
        n = f.name
        if n in DOMAINS:
            cols.append(_canonical_sql(n, DOMAINS[n]))
        elif n == "TotalCharges":
            t = f"trim(replace(TotalCharges, chr(160), ' '), {_WHITE_SPACE_SQL})"
            cols.append(f"CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') "
                        f"THEN CAST({t} AS DOUBLE) ELSE 0.0 END AS TotalCharges")
        elif n == "customerID":
            cols.append(f"trim(replace(customerID, chr(160), ' '), {_WHITE_SPACE_SQL}) AS customerID")
        else:
            cols.append(n)
    return ",\n       ".join(cols)


# Cleaned rows: canonical values, TotalCharges as double, label, usable tenure, distinct.
CLEAN_SNAPSHOTS_SQL = f"""
SELECT DISTINCT *, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS label
FROM (SELECT {_clean_select_sql()}
      FROM account_snapshots)
WHERE tenure IS NOT NULL AND tenure >= 0
"""

_REST = [c for c in CLEAN_COLUMNS if c not in ("customerID", "as_of", "loaded_at")]

# Current state: per account the newest as_of, then loaded_at (full ties by the other columns).
CURRENT_ACCOUNTS_SQL = f"""
SELECT * FROM ({CLEAN_SNAPSHOTS_SQL}) c
QUALIFY row_number() OVER (
  PARTITION BY customerID
  ORDER BY as_of DESC, loaded_at DESC, {", ".join(f"{c} DESC NULLS LAST" for c in _REST)}) = 1
"""


def with_current(sql_body: str) -> str:
    """Prefix a query over ``current`` with the current-accounts CTE."""
    return f"WITH current AS ({CURRENT_ACCOUNTS_SQL})\n{sql_body}"
