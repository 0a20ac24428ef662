"""Spark session setup and helpers for the shared directory that holds intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import inline

from dealsync.functions.expressions import collection_literal

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # ICU case mappings take seconds to load, and the JVM's give the same results here.
    "spark.sql.icu.caseMappings.enabled": "false",
    # One sync generates more classes than the default codegen cache holds; later syncs reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(config_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("dealsync")
    return builder.config(
        map={**_SESSION_CONFIG, **(config_overrides or {})}
    ).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="dealsync-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Row]:
    """Checkpoint ``rows`` and compute ``aggregates`` over them in the same pass.

    The metrics are observed in the job's final stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    metric_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    checkpointed_df = checkpoint(rows.observe(observation, *metric_exprs))
    return checkpointed_df, Row(**observation.get)


def ensure_repeatable_read(rows: DataFrame) -> DataFrame:
    """Return a DataFrame that yields the same rows on every read.

    File scans are already repeatable because Spark lists the files once. Any other source, such as
    a live database, is read once and checkpointed.
    """
    return rows if count_input_files(rows) else checkpoint(rows)


def count_input_files(rows: DataFrame) -> int:
    """Count the input files of ``rows`` without transferring their paths from the JVM to Python."""
    return len(rows._jdf.inputFiles())


def list_input_files(rows: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``rows``. The paths never leave the JVM."""
    spark = rows.sparkSession
    uris = spark._jvm.scala.runtime.ScalaRunTime.genericWrapArray(
        rows._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows without starting Python workers."""
    rows = list(rows)
    df = spark.range(0, 1, 1, 1).select(
        inline(collection_literal(rows, f"array<struct<{schema}>>"))
    )
    return df if rows else df.limit(0)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
