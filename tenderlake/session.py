"""Session settings and concurrent job submission."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, as_completed
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

RUNTIME_SETTINGS = {
    # Let AQE split skewed join partitions, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Hot keys compress well, so the default thresholds can miss a key holding a third of a table.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # Use a shuffled hash join to avoid a sort when all build partitions are small at run time.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The input text compresses about 20x, so use smaller partitions than the default.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Given that compression ratio, only tiny tables are broadcast based on file size; larger ones need
# runtime statistics. The adaptive threshold defaults to the static one, so they are set together.
BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session for the jobs; the master and resources come from spark-submit or settings."""
    builder = SparkSession.builder.appName(app_name)
    return configure(
        builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that the joins rely on, preserving any user overrides."""
    overrides = {
        name
        for name in RUNTIME_SETTINGS | BROADCAST_SETTINGS
        if spark.conf.get(name, None)
    }
    broadcast_settings = (
        BROADCAST_SETTINGS if overrides.isdisjoint(BROADCAST_SETTINGS) else {}
    )
    for name, value in (RUNTIME_SETTINGS | broadcast_settings).items():
        if name not in overrides:
            spark.conf.set(name, value)
    return spark


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group.

    Pending actions are cancelled after the first failure.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            for future in as_completed(futures):
                future.result()
        finally:
            pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run zero-argument callables through `map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
