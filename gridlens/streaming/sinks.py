"""Idempotent micro-batch sinks: a table that batches update, and a log with one committed folder per batch id.

``foreachBatch`` may run a batch twice (after a stop between the sink's write
and Spark's own commit of the batch).  In the log each call writes a new attempt folder
and then records ``(batch_id, folder)`` in the sink's batch log; readers take
the newest attempt of every batch id, so a repeated batch replaces its earlier
attempt instead of being counted twice.  An attempt that stopped before its
log entry is never read.  Nothing is deleted or overwritten.
"""

from __future__ import annotations

import datetime as dt
import uuid

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LOG_DDL = "batch_id bigint, path string, committed_at timestamp_ntz"


DAYS_DDL = "day string, path string"


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The table under ``path``, or None if nothing was written there yet; other faults are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class MergedTable:
    """A stored table that batches update, late rows included.

    Rows are kept in one folder per day.  A batch rewrites the days it touches,
    merged with what was stored for them, and then lists the current folder of
    every day.  So a batch costs the same however many came before.  A batch that
    runs again after its list was written changes nothing; one that stopped
    earlier starts from the list before it.  One stream writes to a table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, combine: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.schema, self.combine = spark, root.rstrip("/"), schema, combine

    def _listed(self, batch_id: int) -> dict[str, str]:
        listed = read_if_present(self.spark, f"{self.root}/_days/batch={batch_id}", DAYS_DDL)
        return {r["day"]: r["path"] for r in listed.collect()} if listed else {}

    def _newest(self) -> dict[str, str]:
        listed = read_if_present(self.spark, f"{self.root}/_days", f"{DAYS_DDL}, batch bigint")
        newest = listed.agg(F.max("batch")).first()[0] if listed else None
        return {} if newest is None else self._listed(newest)

    def _read(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Combine a batch's rows (with a ``datetime``) with those stored for the same days."""
        if self._listed(batch_id):
            return
        days = self._listed(batch_id - 1) or self._newest()
        day = F.coalesce(F.to_date("datetime").cast("string"), F.lit("none"))
        touched = [r["day"] for r in rows.select(day.alias("day")).distinct().collect()]
        stored = self._read([days[d] for d in touched if d in days])
        merged = self.combine(stored.unionByName(rows)).withColumn("day", day)
        path = f"{self.root}/batch={batch_id}/{uuid.uuid4().hex}"
        merged.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(path)
        days |= {d: f"{path}/day={d}" for d in touched}
        if days:
            listed = self.spark.createDataFrame(sorted(days.items()), DAYS_DDL)
            listed.coalesce(1).write.mode("append").parquet(f"{self.root}/_days/batch={batch_id}")

    def read(self) -> DataFrame:
        """The table after the newest batch."""
        return self._read(sorted(self._newest().values()))


class BatchLog:
    """Append-only, batch-keyed storage of a stream's per-batch output."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_batches"

    def write(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> str:
        path = f"{self.root}/batch={batch_id}/attempt={uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entry = self.spark.createDataFrame([(int(batch_id), path, now)], LOG_DDL)
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return path

    def committed(self) -> list[tuple[int, str]]:
        """(batch_id, folder) of the newest attempt of each committed batch."""
        log = read_if_present(self.spark, self.log_path, LOG_DDL)
        if log is None:
            return []
        newest = Window.partitionBy("batch_id").orderBy(F.col("committed_at").desc(), F.col("path").desc())
        rows = log.withColumn("_r", F.row_number().over(newest)).where("_r = 1").orderBy("batch_id").collect()
        return [(r["batch_id"], r["path"]) for r in rows]

    def read(self, schema: str) -> DataFrame:
        """Every committed batch's rows, with its ``batch_id``."""
        parts = self.committed()
        if not parts:
            return self.spark.createDataFrame([], f"{schema}, batch_id bigint")
        frames = [
            self.spark.read.schema(schema).parquet(path).withColumn("batch_id", F.lit(bid).cast("bigint"))
            for bid, path in parts
        ]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
