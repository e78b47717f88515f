"""Spark session creation and configuration helpers."""

import inspect
import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import wraps
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tickmark.sources import folders

# Target on-disk input size per shuffle partition, and the maximum partition count per stage.
INPUT_BYTES_PER_PARTITION = 32 << 20
MAX_PARTITIONS = 200_000

# Spark 4.1 can wrongly skip the shuffle after a union whose inputs were re-planned at run time.
REQUIRED = {"spark.sql.unionOutputPartitioning": "false"}

# Default config for these jobs. Cluster and spark-submit settings take precedence.
DEFAULTS = REQUIRED | {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Ledgers compress 10x or more, so each task should read fewer bytes than Spark's default.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.maxPartitionNum": str(MAX_PARTITIONS),
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # One sketch per account and year fits in memory. More groups trigger sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

# Broadcast threshold for measured sizes. Spark's default is lower because it relies on estimates.
BROADCAST_BYTES = 64 << 20

# Names of the job parameters that hold input paths.
INPUTS = ["gl", "tb", "feed", "legacy", "books"]


def create(name: str, inputs: Sequence[str] = ()) -> SparkSession:
    """Get or create a session tuned for the inputs. Master and resources come from spark-submit."""
    spark = SparkSession.builder.appName(name).getOrCreate()
    set_defaults(
        spark, DEFAULTS | (derive_shuffle_config(spark, inputs) if inputs else {})
    )
    return spark


def set_defaults(spark: SparkSession, values: Mapping[str, str]) -> list[str]:
    """Set the config keys that have no explicit value, and return those keys."""
    missing_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, values[key])
    return missing_keys


@contextmanager
def defaults(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Apply `set_defaults` for the duration of a `with` block."""
    applied_keys = set_defaults(spark, values)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override config values for the duration of a `with` block, even if set explicitly."""
    with defaults(spark, values):
        previous_values = {key: spark.conf.get(key) for key in values}
        try:
            for key, value in values.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_values.items():
                spark.conf.set(key, value)


def tuned(job: Callable) -> Callable:
    """Decorate a batch job to run with the config from `create`. Only `REQUIRED` stays set."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> Any:
        bound_args = inspect.signature(job).bind(spark, *args, **kwargs).arguments
        inputs = [bound_args[name] for name in INPUTS if name in bound_args]
        set_defaults(spark, REQUIRED)
        with defaults(spark, DEFAULTS | derive_shuffle_config(spark, inputs)):
            return job(spark, *args, **kwargs)

    return wrapper


def derive_shuffle_config(spark: SparkSession, inputs: Sequence[str]) -> dict[str, str]:
    """Derive the shuffle partition config from the input size and the number of cores."""
    total_bytes = sum(folders.size_in_bytes(spark, path) for path in inputs)
    num_partitions = estimate_partition_count(
        spark, total_bytes, INPUT_BYTES_PER_PARTITION
    )
    return {"spark.sql.shuffle.partitions": str(num_partitions)}


def estimate_partition_count(spark: SparkSession, size: int, per_partition: int) -> int:
    """Estimate the partitions needed for `size`, rounded up to a multiple of the core count."""
    num_partitions = min(math.ceil(size / per_partition), MAX_PARTITIONS)
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(num_partitions / cores), 1)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the configured threshold in bytes, or `BROADCAST_BYTES`. Negative means disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    if threshold is None:
        return BROADCAST_BYTES
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run Spark actions concurrently, waiting for all to finish before returning or raising."""
    with ThreadPoolExecutor(len(actions)) as pool:
        make_inheritable = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, make_inheritable(action))
            for action in actions
        ]
    return [future.result() for future in futures]
