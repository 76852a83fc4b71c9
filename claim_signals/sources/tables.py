"""Reading input tables and choosing where job outputs are written.

Outputs always go to a fresh directory under the shared folder the cluster
names in ``spark.checkpoint.dir``; a snapshot is never written over the path
it was read from.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, optionally under a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(os.path.join(data_dir, f"{name}.parquet"))


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only a local-mode session without one gets a private temporary folder,
    which is then also registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="claim-signals-")
    sc.setCheckpointDir(root)
    return root


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder and read back: steps that use it share one computation,
    and a lost executor does not repeat what came before it."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


TABLE_ROOT = "spark.claimSignals.tables"
HISTORY = "version string, part string, path string"


def _home(spark: SparkSession, table: str) -> str:
    return f"{spark.conf.get(TABLE_ROOT, f'{storage_root(spark)}/tables').rstrip('/')}/{table}"


def _folders(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder of each part of a stored table's latest version; none if nothing was published."""
    try:
        history = spark.read.schema(HISTORY).parquet(f"{_home(spark, table)}/history")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    latest = history.join(history.agg(F.max("version").alias("version")), "version")
    return {r["part"]: r["path"] for r in latest.collect()}  # one row per part, such as a month


def _write_version(df: DataFrame, table: str, by: Sequence[str], kept: dict[str, str]) -> DataFrame:
    """Write ``df``, then name its folders and those in ``kept`` as the table's latest version."""
    spark, home = df.sparkSession, _home(df.sparkSession, table)
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    path, folders = f"{home}/versions/{version}", dict(kept)
    if by:
        # Rows are gathered by part first, a large part in several files of the advisory size.
        parts = df.withColumn("_part", F.col(by[0]).cast("string")).hint("rebalance", F.col("_part"))
        parts.sortWithinPartitions("_part", *by).write.partitionBy("_part").parquet(path)
        written = spark.read.schema("_part string").parquet(path).distinct().collect()
        folders |= {r["_part"]: f"{path}/_part={r['_part']}" for r in written}
    if not folders:
        df.write.parquet(f"{path}/all")
        folders = {"": f"{path}/all"}
    rows = [(version, part, folder) for part, folder in folders.items()]
    spark.createDataFrame(rows, HISTORY).coalesce(1).write.mode("append").parquet(f"{home}/history")
    return current(spark, table)


def publish(df: DataFrame, table: str, by: Sequence[str] = ()) -> DataFrame:
    """Make ``df`` the current content of a stored table, and return it read back.

    Each version is written whole to a folder of its own before the table's
    history names it, so readers of the version before are not disturbed.
    Tables stand in the folder that ``spark.claimSignals.tables`` names. With
    ``by``, each value of its first column, which must be few and never null,
    has a folder to itself, and files are sorted by all of them.
    """
    return _write_version(df, table, by, {})


def publish_parts(df: DataFrame, table: str, by: Sequence[str], replaced: Iterable[str]) -> DataFrame:
    """A new version of a table published with ``by``: ``df`` in place of the parts ``replaced``, all others with the files they have."""
    replaced = set(replaced)
    return _write_version(df, table, by, {part: path for part, path in _folders(df.sparkSession, table).items() if part and part not in replaced})


def is_published(spark: SparkSession, table: str) -> bool:
    return bool(_folders(spark, table))


def current(spark: SparkSession, table: str) -> DataFrame:
    """The latest published version of a stored table."""
    folders = _folders(spark, table)
    if not folders:
        raise LookupError(f"no version of {table} has been published")
    return spark.read.parquet(*folders.values())


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of a job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{storage_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
