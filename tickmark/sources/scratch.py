"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickmark.sources import folders

# Paths created so far within the innermost `released` block.
_created_paths: ContextVar[list[str]] = ContextVar("made")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder accessible to all executors. It is deleted on application exit."""
    folder = folders.join_path(
        _get_checkpoint_root(spark), f"tickmark-{purpose}-{uuid.uuid4().hex}"
    )
    folders.create_temp_folder(spark, folder)
    _created_paths.get([]).append(folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame for reuse. The files are deleted on application exit."""
    _get_checkpoint_root(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    )
    if checkpoint_path.isDefined():
        folders.delete_on_exit(rows.sparkSession, checkpoint_path.get())
        _created_paths.get([]).append(checkpoint_path.get())
    return checkpointed_df


@contextmanager
def released(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders, tables and checkpoints created in the block when it exits."""
    paths = []
    token = _created_paths.set(paths)
    try:
        yield
    finally:
        _created_paths.reset(token)
        for path in paths:
            folders.remove_temp_folder(spark, path)


def table(rows: DataFrame) -> DataFrame:
    """Materialize the rows as a temporary Parquet table and return a DataFrame that reads it.

    A checkpoint inherits the planner's size estimate, which grows unbounded in iterative joins.
    A table resets the estimate to its actual size, is smaller and supports column pruning.
    """
    spark = rows.sparkSession
    path = folders.join_path(new_folder(spark, "step"), "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    materialize: Callable[[DataFrame], DataFrame], rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize rows with `checkpoint` or `table`, computing SQL aggregates in the same pass."""
    observation = Observation()
    metric_cols = [F.expr(f"{expr} as {name}") for name, expr in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def _get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="tickmark-")
        folders.delete_on_exit(spark, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root
