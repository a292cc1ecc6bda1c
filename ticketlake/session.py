"""Spark session setup, the shared working directory and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Settings that only take effect at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark delete the checkpoints of finished micro-batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A micro-batch generates more classes than the default cache size of 100, forcing recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression triples the time it takes to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply only when the cluster configuration does not set a value.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle for the downstream operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, and generated code for 37 columns easily exceeds this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Without a limit, a stream starts one task per new file just to look up its size.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

MAX_PARALLEL_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The library also works with any existing session."""
    builder = SparkSession.builder.appName("ticketlake").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SETTINGS.items():
        if not spark_conf.contains(key) and key not in (settings or {}):
            spark.conf.set(key, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="ticketlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for one run's tables and streaming checkpoints."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def run_in_parallel(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
