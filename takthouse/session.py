"""Helpers for Spark session setup, shared scratch storage and concurrent job execution."""

import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path
from typing import TypeVar

from pyspark import SparkContext, SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from takthouse.errors import WarehouseError

T = TypeVar("T")

# Performance tuning only; none of these settings affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the one given to spark-submit."""
    builder = SparkSession.builder.appName("takthouse").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path under `spark.checkpoint.dir`, which all executors share and which outlives any of them.

    Only a session on a single machine may leave that setting out, and then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise WarehouseError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="takthouse-"))
        checkpoint_dir = context.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to scratch storage and read it back, so downstream consumers do not recompute it."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, whether or not it is installed there."""
    _ship_to_context(spark.sparkContext)


@cache
def _ship_to_context(context: SparkContext) -> None:
    package_dir = Path(__file__).parent
    if package_dir.is_dir():
        archive = (
            Path(SparkFiles.getRootDirectory())
            / f"{package_dir.name}-{uuid.uuid4().hex}"
        )
        context.addPyFile(
            shutil.make_archive(
                str(archive), "zip", package_dir.parent, package_dir.name
            )
        )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently and return their results in submission order."""
    return list(iter_concurrent_results(spark, jobs))


def iter_concurrent_results(
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> Iterator[T]:
    """Run independent jobs concurrently and yield their results in submission order.

    Exceptions also propagate in submission order, once all jobs have finished, so a failure never interrupts the rest.
    """
    jobs = list(jobs)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(job)) for job in jobs
        ]:
            yield future.result()
