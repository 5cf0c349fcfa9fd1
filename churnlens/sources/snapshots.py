"""Account snapshot exports: read, clean, quarantine and keep the current state.

The exports repeat each account once per month, carry exact repeats and
corrections, and collect unmatched records under one placeholder account.
The current state keeps one row per account: the latest ``as_of`` and, among
those, the latest ``loaded_at``. The pick is an associative, commutative and
idempotent ``max`` over a struct, so it runs as a partial aggregation (a hot
account is reduced map-side before the shuffle) and merging new rows into an
existing state equals recomputing from all rows.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.columns import canonical_text, churn_label, parse_charges, trimmed_text
from churnlens.schema import CLEAN_COLUMNS, DOMAINS, SNAPSHOT_SCHEMA
from churnlens.session import read_in_small_splits
from churnlens.sources.commits import complete_folders

QUARANTINE_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields] + ["reason"]

# Schema of a cleaned row: TotalCharges is a number and ``label`` is added.
CLEAN_SCHEMA = T.StructType(
    [T.StructField(f.name, T.DoubleType()) if f.name == "TotalCharges" else f for f in SNAPSHOT_SCHEMA.fields]
    + [T.StructField("label", T.IntegerType())])


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read raw exports with the fixed schema; columns are matched by name. The tasks of the session read small splits
    from then on, since most jobs sort the exports by account."""
    read_in_small_splits(spark)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)


def normalize_values(raw: DataFrame) -> DataFrame:
    """Clean every value without dropping rows; adds ``label``.

    Text is trimmed (no-break spaces count as spaces) and matched
    case-insensitively onto its column's domain spelling; service placeholders
    collapse to 'No'; TotalCharges becomes a double (0 unless a plain number).
    """
    cols = []
    for f in SNAPSHOT_SCHEMA.fields:
        name = f.name
        if name in DOMAINS:
            cols.append(canonical_text(name, DOMAINS[name]).alias(name))
        elif name == "TotalCharges":
            cols.append(parse_charges(name).alias(name))
        elif name == "customerID":
            cols.append(trimmed_text(name).alias(name))
        else:
            cols.append(F.col(name))
    out = raw.select(*cols)
    return out.withColumn("label", churn_label("Churn"))


def usable_tenure() -> F.Column:
    return F.col("tenure").isNotNull() & (F.col("tenure") >= 0)


def quarantine_reason() -> F.Column:
    return (F.when(F.col("tenure").isNull(), F.lit("tenure is null"))
            .when(F.col("tenure") < 0, F.lit("tenure is negative")))


def clean_snapshots(raw: DataFrame) -> DataFrame:
    """Cleaned, labelled, distinct rows with a usable tenure."""
    return (normalize_values(raw)
            .filter(usable_tenure())
            .dropDuplicates()
            .select(*CLEAN_COLUMNS))


def quarantined_snapshots(raw: DataFrame) -> DataFrame:
    """Rows without a usable tenure (null or negative), with the reason."""
    norm = normalize_values(raw)
    return (norm.filter(~usable_tenure())
            .withColumn("reason", quarantine_reason())
            .select(*QUARANTINE_COLUMNS))


@dataclass
class CleanOutput:
    cleaned_path: str
    quarantine_path: str


def write_clean_snapshots(raw: DataFrame, out_dir: str) -> CleanOutput:
    """Write the cleaned table and the quarantine table under ``out_dir``.

    Each reads the source with its own filter on ``tenure``, which reaches the
    Parquet scan; a cache of the whole history would cost more than the second scan.
    """
    out = CleanOutput(os.path.join(out_dir, "cleaned"), os.path.join(out_dir, "quarantine"))
    clean_snapshots(raw).write.mode("overwrite").parquet(out.cleaned_path)
    quarantined_snapshots(raw).write.mode("overwrite").parquet(out.quarantine_path)
    return out


def newest_key(columns: Sequence[str] = CLEAN_COLUMNS) -> F.Column:
    """Ordering struct of a cleaned row; the newest row of an account is its max. After the two dates
    come the other columns, so that full ties resolve the same way on every run."""
    return F.struct("as_of", "loaded_at", *[c for c in columns if c not in ("customerID", "as_of", "loaded_at")])


def latest_loads(raw: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Cleaned rows of every month: per account and month those that were loaded last, so that a correction
    replaces what it corrects. Different rows that were loaded at the same time all stay, repeats count once.

    Rows are read and shuffled once. Earlier loads are left out before the shuffle as far as a task sees them, so
    the many rows of one busy account don't meet in one task. Rows without an account or date are left out.
    """
    rows = normalize_values(raw).filter(usable_tenure()).dropna(subset=["customerID", "as_of", "loaded_at"])
    loads = Window.partitionBy("customerID", "as_of").orderBy(F.desc("loaded_at"))
    last = rows.withColumn("_load", F.rank().over(loads)).filter("_load = 1").drop("_load")
    return last.dropDuplicates().select(*columns)


def latest_state(cleaned: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """One row per customerID: newest ``as_of``, then newest ``loaded_at``.

    A correction (same month, later load) replaces the row it corrects; a late
    row for an older month never replaces a newer month.
    """
    picked = cleaned.groupBy("customerID").agg(F.max(newest_key(columns)).alias("_row"))
    return picked.select("customerID", "_row.*").select(*columns)


def current_state(raw: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Newest cleaned row per account straight from raw exports, with the named columns.

    Exact repeats cannot change a max, so no separate de-duplication (and
    no extra shuffle) is needed before the pick. Other columns than the named
    ones are neither read nor shuffled.
    """
    return latest_state(normalize_values(raw).filter(usable_tenure()), columns)


def merge_state(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert cleaned rows into a current-state table.

    Equal to ``latest_state`` over all rows ever merged, in any order and
    with any repetition, because the pick is a max.
    """
    rows = updates.select(*CLEAN_COLUMNS)
    if current is not None:
        rows = current.select(*CLEAN_COLUMNS).unionByName(rows)
    return latest_state(rows)


class StateTable:
    """A keyed current-state table stored as numbered versions of Parquet.

    Each merge writes a complete new version beside the old ones; readers
    take the newest committed version (a ``_SUCCESS`` marker is written last).
    Writing version ``v`` twice replaces it, so a replayed merge is harmless.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _version_path(self, version: int) -> str:
        return os.path.join(self.path, f"version={version:012d}")

    def versions(self) -> list[int]:
        return [int(v) for v in complete_folders(self.spark, self.path, "version=")]

    def read(self) -> DataFrame | None:
        versions = self.versions()
        if not versions:
            return None
        return self.spark.read.parquet(self._version_path(versions[-1]))

    def merge(self, updates: DataFrame, version: int | None = None) -> int:
        """Merge ``updates`` into the newest version and commit a new one."""
        versions = self.versions()
        if version is None:
            version = (versions[-1] + 1) if versions else 1
        base_versions = [v for v in versions if v < version]
        current = (self.spark.read.parquet(self._version_path(base_versions[-1]))
                   if base_versions else None)
        merged = merge_state(current, updates)
        merged.write.mode("overwrite").parquet(self._version_path(version))
        return version


class MissingColumnsError(ValueError):
    """A customer file lacks required columns; ``missing`` lists them in schema order."""

    def __init__(self, missing: list[str]):
        super().__init__(f"missing required columns: {', '.join(missing)}")
        self.missing = missing


def read_customer_csv(spark: SparkSession, path: str, required: list[str] | None = None) -> DataFrame:
    """Read headed customer CSV files and cast their columns by name.

    Every column is read as text (no inference), header names are trimmed
    and a leading byte-order mark is dropped, so column order and extra
    columns do not matter. Files without one of the required columns are
    rejected with the list of what is missing. Numbers are cast only when
    they are plain numbers; other columns of the snapshot schema that the
    file lacks (such as load metadata) are null.
    """
    required = required or [c for c in CLEAN_COLUMNS if c not in ("as_of", "loaded_at", "label")]
    # The first line of a file starts its first block. File paths come percent-encoded.
    lines = spark.read.text(path).select("value", F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias("file"),
                                         F.monotonically_increasing_id().alias("at"))
    headers = lines.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    files = [r["files"] for r in headers.groupBy("header").agg(F.collect_list("file").alias("files")).collect()]
    parts = [_read_alike(spark, f, required) for f in files or [path]]
    return reduce(DataFrame.unionByName, parts)


def _read_alike(spark: SparkSession, files: str | list[str], required: list[str]) -> DataFrame:
    """CSV files that share one header."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(files)
    renamed = raw.toDF(*[c.replace("\ufeff", "").strip() for c in raw.columns])
    missing = [c for c in required if c not in renamed.columns]
    if missing:
        raise MissingColumnsError(missing)
    cols = []
    for f in SNAPSHOT_SCHEMA.fields:
        if f.name not in renamed.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, (T.IntegerType, T.DoubleType)):
            text = trimmed_text(f.name)
            pattern = r"^-?[0-9]+$" if isinstance(f.dataType, T.IntegerType) else r"^-?[0-9]+(\.[0-9]+)?$"
            cols.append(F.when(text.rlike(pattern), text.cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return renamed.select(*cols)
