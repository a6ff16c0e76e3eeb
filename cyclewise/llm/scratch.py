"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cyclewise.sinks.store import checkpoint_root


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    What follows starts from finished files: a lost executor costs only its own tasks, ids drawn
    before the write stay the same, and the planner knows the table's true size.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def use_small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand at most so many rows at once to Python workers, unless the session says how many.

    Spark's own number is meant for narrow rows. So many whole texts take up more memory, both in
    the worker and in the executor, than everything that is computed from them.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if setting not in spark.conf.getAll:
        spark.conf.set(setting, rows)
