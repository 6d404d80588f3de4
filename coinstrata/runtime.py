"""Spark session setup, shared scratch storage and checkpointing."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinstrata.sources.filesystem import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# These reduce fixed per-query overhead by about a third without affecting query plans.
LOW_OVERHEAD_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

SESSION_SETTINGS = {
    **LOW_OVERHEAD_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, so per-operator codegen is faster for them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. Any other session also works.

    In local mode, shuffle partitions default to one per core unless explicitly configured.
    """
    builder = SparkSession.builder.appName("coinstrata")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if is_local(spark) and spark.conf.get(_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _create_temp_folder(spark: SparkSession, parent: str) -> str:
    folder = ManagedFolder(spark, f"{parent}/coinstrata-")
    folder.remove_at_exit()
    return folder.location


def shared_folder(spark: SparkSession) -> str:
    """The working folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session that names none gets a temporary folder; a cluster must name its own.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = _create_temp_folder(spark, f"file:{tempfile.gettempdir()}")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    return _create_temp_folder(spark, shared_folder(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect aggregate metrics in the same pass, avoiding extra jobs."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run independent actions in a thread pool so that small jobs do not block each other.

    Waits for all actions to finish before raising the first error.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, which is smaller than a checkpoint and allows column pruning."""
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(columns).limit(0)
