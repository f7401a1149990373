"""Versioned tables in a shared folder.

Parquet folders have no transactions, so a table here is a sequence of
immutable versions.  Replacing a table writes a new version folder and then
appends one row to the commit log; readers follow the newest commit.  Tables
that are published together share one file of the log, so readers see all of
them or none.  A run that fails half way therefore leaves the previous versions
readable, and nothing is ever overwritten or deleted in place.

The root folder comes from ``gridlens.warehouse.dir`` or, failing that, from
the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_DDL = "table_name string, version string, paths array<string>, committed_at timestamp_ntz, run_id string"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints of this session.

    Taken from ``gridlens.warehouse.dir`` or the cluster's ``spark.checkpoint.dir``.
    Only a session with a local master and neither setting gets a fresh
    temporary folder of its own, because there every task runs on this machine.
    """
    root = spark.conf.get("gridlens.warehouse.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    ck = sc.getConf().get("spark.checkpoint.dir", None)
    if ck:
        return ck.rstrip("/") + "/gridlens"
    ck = sc.getCheckpointDir()
    if ck:
        return ck.rstrip("/") + "/gridlens"
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-") + "/checkpoints")
        return sc.getCheckpointDir().rstrip("/") + "/gridlens"
    raise RuntimeError("set spark.checkpoint.dir (or gridlens.warehouse.dir) to a folder every executor can reach")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: the shared folder holds the checkpoints."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps neither repeat its work nor guess its size: Spark takes the size
    of the files and broadcasts the table in a join only if it is small.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/steps/{new_version()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_version() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{now}-{uuid.uuid4().hex[:8]}"


def read_log(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Rows of a log that is appended to, none if nothing was written yet."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)


class Warehouse:
    """Named, versioned parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or new_version()
        self.pending: list[tuple[str, list[str]]] = []

    @classmethod
    def for_session(cls, spark: SparkSession, run_id: str | None = None) -> Warehouse:
        return cls(spark, shared_root(spark) + "/warehouse", run_id)

    @property
    def commit_log(self) -> str:
        """The append-only log of committed versions of all tables."""
        return f"{self.root}/_commits"

    def version_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/{version}"

    def write_version(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
                      version: str | None = None) -> str:
        """Write ``df`` as a new, not yet committed version and return its folder."""
        path = self.version_path(name, version or new_version())
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def commit(self, name: str, paths: list[str], version: str | None = None) -> None:
        """Make ``paths`` the current contents of ``name``."""
        self.commit_many([(name, paths)])

    def commit_many(self, tables: list[tuple[str, list[str]]]) -> None:
        """Publish several tables after all of them were written.

        All commits stand in one file, which appears whole or not at all, so a
        failure at any point leaves every table at its previous version.
        """
        if not tables:
            return
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(name, paths[0].rstrip("/").rsplit("/", 1)[-1], paths, now, self.run_id) for name, paths in tables]
        self.spark.createDataFrame(rows, COMMIT_DDL).coalesce(1).write.mode("append").parquet(self.commit_log)

    def stage(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write a new version without publishing it; :meth:`publish` commits all staged tables.

        Returns the written rows, so later steps of the same run can build on them.
        """
        path = self.write_version(df, name, partition_by)
        self.pending.append((name, [path]))
        return self.spark.read.parquet(path)

    def publish(self) -> None:
        """Commit every staged table together; readers see all of them or none."""
        self.commit_many(self.pending)
        self.pending = []

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        path = self.write_version(df, name, partition_by)
        self.commit(name, [path])
        return self.spark.read.parquet(path)

    def commits(self, name: str) -> DataFrame:
        return read_log(self.spark, self.commit_log, COMMIT_DDL).where(F.col("table_name") == name)

    def current_paths(self, name: str) -> list[str] | None:
        """Folders of the newest committed version, or None if never committed."""
        latest = (
            self.commits(name)
            .orderBy(F.col("committed_at").desc(), F.col("version").desc())
            .select("paths")
            .first()
        )
        return list(latest["paths"]) if latest else None

    def exists(self, name: str) -> bool:
        return self.current_paths(name) is not None

    def read(self, name: str) -> DataFrame:
        paths = self.current_paths(name)
        if paths is None:
            raise KeyError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(*paths)
