"""Storing the steps of long computations."""

from __future__ import annotations

from pyspark.sql import DataFrame


def kept(frame: DataFrame) -> DataFrame:
    """`frame`, stored in the session's checkpoint folder.

    The executors' shuffle files of earlier steps go first. Spark deletes them once the driver's JVM has collected the
    plans that made them, which would otherwise wait until its heap is full.
    """
    frame.sparkSession.sparkContext._jvm.System.gc()
    return frame.checkpoint()
