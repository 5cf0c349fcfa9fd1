"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SPLIT_CONF = "spark.sql.files.maxPartitionBytes"
#: Most bytes of account files that a task reads. Accounts take about twenty times as much memory as in Parquet.
SPLIT_BYTES = 16 << 20
# Local-mode fallback folders, one per Spark context.
_LOCAL_DIRS: dict[int, str] = {}


def build_session(app_name: str = "churnlens", master: str | None = None,
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    AQE is enabled so shuffle partition counts and join strategies are
    re-planned at runtime; skew-join splitting is on for hot keys.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Larger generated methods, such as those of tree models, would run without being compiled.
               .config("spark.sql.codegen.hugeMethodLimit", "8000")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    return builder.getOrCreate()


def read_in_small_splits(spark: SparkSession) -> None:
    """From now on no task of the session reads more than SPLIT_BYTES of files. Tasks that sort or group what they read
    then need the same small memory for tables of any size, and don't spill. A smaller setting stays."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)i?b?", spark.conf.get(SPLIT_CONF).strip().lower()).groups()
    if int(number) << 10 * " kmgtp".index(unit or " ") > SPLIT_BYTES:
        spark.conf.set(SPLIT_CONF, str(SPLIT_BYTES))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh local
    folder is created once per Spark context and reused by later calls. On a
    cluster the setting is required.
    """
    conf = spark.sparkContext.getConf()
    path = spark.conf.get(CHECKPOINT_CONF, None) or conf.get(CHECKPOINT_CONF, None)
    if path:
        return path
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    key = id(spark.sparkContext)
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="churnlens-")
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_DIRS[key], "rdd"))
    return _LOCAL_DIRS[key]


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return os.path.join(shared_dir(spark), name, uuid.uuid4().hex)


def stored(df, name: str):
    """``df``, written once to the shared folder and read back: later steps don't repeat its work,
    and the loss of an executor doesn't lose it."""
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df):
    """Cut a long lineage with a reliable checkpoint in the shared folder."""
    spark = df.sparkSession
    shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_dir(spark), "rdd"))
    return df.checkpoint(eager=True)
